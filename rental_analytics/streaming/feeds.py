"""Structured Streaming jobs over the rental and payment feeds.

The rental jobs read the feed as a file stream and do their work in
``foreachBatch``, because the state they keep (current rentals, and a
lifecycle table with global tiers) is a whole table rather than a
per-key aggregate.  Exactly-once results come from three properties:

* the stream checkpoint records which files each batch consumed, so a
  restart resumes after the last committed batch;
* every write is named by the batch id (``v<batch id + 1>``), and a version
  that is already complete is not written again, so a replayed batch
  changes nothing;
* merging is idempotent (latest version per rental wins), so state never
  depends on how rows fall into batches.

No watermark is used: late rows must be folded in, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rental_analytics.model import LIFECYCLE_INCREMENTAL_SCHEMA, MONEY_SUM, SCHEMAS, TAKINGS_SCHEMA
from rental_analytics.plans import incremental as inc
from rental_analytics.session import work_path
from rental_analytics.sources.changelog import new_rows
from rental_analytics.sources.ingest import merge_rental_feed, read_rental_state
from rental_analytics.sources.storage import path_exists, read_snapshot, version_name, versions, write_snapshot
from rental_analytics.sources.tables import Tables, load_tables


def rental_feed_glob(path: str) -> str:
    """Glob of the rental feed files in a tables folder (a file stream
    source takes a folder or a glob, not a single file)."""
    return f"{path.rstrip('/')}/rental*.parquet"


def rental_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The rental feed under ``source`` as a stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS["rental"]).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(stream: DataFrame, handler, checkpoint: str, trigger: str | None, name: str, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.outputMode(mode)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def start_rental_state_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    trigger: str | None = None, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the current-state rental table at ``table`` up to date from the
    feed under ``source``.  ``trigger`` is a processing-time interval such as
    ``"1 hour"``; without it all available files are processed and the
    query stops."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rental_feed(batch.sparkSession, table, batch, number=batch_id + 1)

    return _start(rental_stream(spark, source, files_per_batch), merge, checkpoint, trigger, "rental_state")


def start_payment_log_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: str | None = None, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Take the payment feed under ``source`` into the table of payments at
    ``table`` (see ``read_appended``), a version per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS["payment"]).option("latestFirst", "false")
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
    add = lambda batch, batch_id: write_snapshot(batch, table, batch_id + 1) and None
    return _start(reader.parquet(source), add, checkpoint, trigger, "payment_log")


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete current-state rental table; empty before any rental."""
    state = read_rental_state(spark, table)
    return spark.createDataFrame([], SCHEMAS["rental"]) if state is None else state


def start_lifecycle_stream(
    t: Tables, source: str, folder: str, checkpoint: str,
    trigger: str | None = None, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the incremental lifecycle table at ``folder/lifecycle`` current
    from the rental feed under ``source``; the other tables come from ``t``,
    opened anew for each batch.

    Each batch's rows are stored under ``folder/history/<batch>`` and merged
    into the current rentals under ``folder/rentals``; the customers named by
    them, or by payment files that arrived since, are rebuilt and every row is
    re-tiered, then written as the snapshot of that batch.
    """
    spark = t.spark
    history = f"{folder.rstrip('/')}/history"
    table = f"{folder.rstrip('/')}/lifecycle"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        number = batch_id + 1
        if number in versions(session, table):
            return
        target = f"{history}/{version_name(number)}"
        if not path_exists(session, f"{target}/_SUCCESS"):
            batch.select(*SCHEMAS["rental"].fieldNames()).write.mode("overwrite").parquet(target)
        stored = session.read.schema(SCHEMAS["rental"]).parquet(target)
        current = merge_rental_feed(session, f"{folder.rstrip('/')}/rentals", stored, number)
        state = t.reopened().replace(rental=current, current_rental=current)
        before = read_rental_state(session, f"{folder.rstrip('/')}/rentals", number - 1)
        named = current if before is None else current.unionByName(before)
        paid = new_rows(state, "payment", f"{table}/payment_files", number)
        inc.write_refreshed(state, table, number, inc.customers_of_new_rows(named, stored, paid))

    return _start(rental_stream(spark, source, files_per_batch), refresh, checkpoint, trigger, "customer_lifecycle")


def start_takings_stream(
    t: Tables, source: str, table: str, checkpoint: str, trigger: str | None = None, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the takings per staff member and day at ``table`` current from the
    payment feed under ``source``.

    The stream's state holds every payment id, so that a payment repeated after
    years still counts once, and the total of each day; late payments are added
    to their day.  With many payments, choose Spark's RocksDB state store.
    """
    reader = t.spark.readStream.schema(SCHEMAS["payment"]).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    takings = (
        reader.parquet(source)
        .dropDuplicates(["payment_id"])
        .groupBy("staff_id", F.to_date("payment_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("takings"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id + 1 not in versions(batch.sparkSession, table):
            staff = t.reopened().staff.select("staff_id", "store_id")
            write_snapshot(batch.join(staff, "staff_id", "left").select(*TAKINGS_SCHEMA.fieldNames()), table, batch_id + 1)

    return _start(takings, write, checkpoint, trigger, "daily_takings", "complete")


def daily_takings_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Stream the payment feed of ``path`` into a fresh table of daily takings
    (all available files, then stop) and return the table."""
    folder = work_path(spark, "daily_takings_stream")
    source = f"{path.rstrip('/')}/payment*.parquet"
    start_takings_stream(load_tables(spark, path), source, f"{folder}/takings", f"{folder}/checkpoint").awaitTermination()
    stored = read_snapshot(spark, f"{folder}/takings", TAKINGS_SCHEMA)
    return spark.createDataFrame([], TAKINGS_SCHEMA) if stored is None else stored


def lifecycle_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete lifecycle snapshot kept by the stream."""
    return read_snapshot(spark, f"{folder.rstrip('/')}/lifecycle", LIFECYCLE_INCREMENTAL_SCHEMA)


def rental_state_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Stream the rental feed of ``path`` into a fresh current-state table
    (all available files, then stop) and return the table."""
    from rental_analytics.session import work_path

    folder = work_path(spark, "rental_state_stream")
    query = start_rental_state_stream(spark, rental_feed_glob(path), f"{folder}/state", f"{folder}/checkpoint")
    query.awaitTermination()
    return current_state(spark, f"{folder}/state")


def customer_lifecycle_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Stream the rental feed of ``path`` into a fresh lifecycle table (all
    available files, then stop) and return the table."""
    from rental_analytics.session import work_path
    from rental_analytics.sources.tables import load_tables

    folder = work_path(spark, "customer_lifecycle_stream")
    query = start_lifecycle_stream(
        load_tables(spark, path), rental_feed_glob(path), folder, f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return lifecycle_table(spark, folder)
