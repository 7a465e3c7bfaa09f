"""Unpaid rentals, kept from the rental and payment feeds read as streams.

A payment may be read long after it was made and then takes its rental off the
list, so nothing can be forgotten after a time: the rentals' current state and
the payments' first dates are tables that both streams merge into, and the list
is what the two say together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rental_analytics.functions.dates import MICROS_PER_DAY, micros_between
from rental_analytics.model import SCHEMAS
from rental_analytics.session import work_path
from rental_analytics.sources.storage import read_appended, write_snapshot
from rental_analytics.streaming.feeds import current_state, rental_feed_glob, start_rental_state_stream

FIRST_PAYMENTS = "rental_id bigint, first_paid timestamp_ntz, last_seen timestamp_ntz"


def start_first_payments_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: str | None = None, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the first and the last payment date of each rental under ``table``:
    one small summary per micro-batch, named by its id, so a replay adds nothing."""
    reader = spark.readStream.schema(SCHEMAS["payment"]).option("latestFirst", "false")
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader

    def add(batch: DataFrame, batch_id: int) -> None:
        dates = batch.groupBy("rental_id").agg(F.min("payment_date").alias("first_paid"), F.max("payment_date").alias("last_seen"))
        write_snapshot(dates, table, batch_id + 1)

    writer = reader.parquet(source).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).queryName("first_payments")
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def unpaid_rentals(spark: SparkSession, rentals_table: str, payments_table: str, days: int = 14) -> DataFrame:
    """Rentals without any payment dated up to ``days`` days after their rental
    date, once either feed has reached a later moment."""
    rented = current_state(spark, rentals_table).select("rental_id", "customer_id", "rental_date")
    summaries = read_appended(spark, payments_table, spark.createDataFrame([], FIRST_PAYMENTS).schema)
    # Versions of a rental that were replaced since may have had a later date.
    latest = [frame.agg(F.max(c)).first()[0] for frame, c in ((rented, "rental_date"), (summaries, "last_seen"))]
    latest = max((moment for moment in latest if moment is not None), default=None)
    paid = summaries.groupBy("rental_id").agg(F.min("first_paid").alias("first_paid"))
    within = lambda moment: micros_between("rental_date", moment) <= days * MICROS_PER_DAY
    due = rented.filter(~within(F.lit(latest).cast("timestamp_ntz")))
    return due.join(paid, "rental_id", "left").filter(F.col("first_paid").isNull() | ~within("first_paid")).drop("first_paid")


def unpaid_rentals_stream_job(spark: SparkSession, path: str) -> DataFrame:
    """Stream both feeds of ``path`` (all available files, then stop) and list
    the rentals unpaid 14 days after their rental date."""
    folder = work_path(spark, "unpaid_rentals_stream")
    started = [
        start_rental_state_stream(spark, rental_feed_glob(path), f"{folder}/rentals", f"{folder}/rentals-checkpoint"),
        start_first_payments_stream(spark, f"{path.rstrip('/')}/payment*.parquet", f"{folder}/payments", f"{folder}/payments-checkpoint"),
    ]
    for query in started:
        query.awaitTermination()
    return unpaid_rentals(spark, f"{folder}/rentals", f"{folder}/payments")
