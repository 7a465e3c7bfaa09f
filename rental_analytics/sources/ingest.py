"""Loading the feeds: payments with a quarantine, rentals merged into a
current-state table.

Both write versioned or partitioned Parquet under a folder given by the
caller and compute each input row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.model import SCHEMAS
from rental_analytics.session import work_path
from rental_analytics.sources.feeds import PAYMENT_COLUMNS, RENTAL_COLUMNS, current_rentals, unique_payments
from rental_analytics.sources.storage import list_folders, version_name, versions
from rental_analytics.sources.tables import Tables, load_tables

CLEAN = "clean"
QUARANTINE = "quarantine"


def payment_problems(t: Tables, payment: DataFrame | None = None) -> DataFrame:
    """Unique payments with ``problems``: the names of the rules each breaks
    (NULL amount, unknown rental, customer or staff member)."""
    pay = payment if payment is not None else unique_payments(t.payment)
    known_rentals = t.rental.select("rental_id").distinct().withColumn("_rental", F.lit(True))
    known_customers = t.patron.select("customer_id").withColumn("_customer", F.lit(True))
    known_staff = t.staff.select("staff_id").withColumn("_staff", F.lit(True))
    flagged = (
        pay.join(known_rentals, "rental_id", "left")
        .join(known_customers, "customer_id", "left")
        .join(known_staff, "staff_id", "left")
    )
    problems = F.filter(
        F.array(
            F.when(F.col("amount").isNull(), F.lit("amount:not_null")),
            F.when(F.col("_customer").isNull(), F.lit("customer_id:foreign_key")),
            F.when(F.col("_rental").isNull(), F.lit("rental_id:foreign_key")),
            F.when(F.col("_staff").isNull(), F.lit("staff_id:foreign_key")),
        ),
        lambda x: x.isNotNull(),
    )
    return flagged.select(*PAYMENT_COLUMNS, problems.alias("problems"))


def ingest_payments(t: Tables, target: str) -> tuple[DataFrame, DataFrame]:
    """Load payments once per payment_id into a new ``target``: good rows under
    ``status=clean``, rows breaking a rule under ``status=quarantine`` with
    their problems.  One pass writes both.  Returns (clean, quarantine) as
    stored."""
    checked = payment_problems(t).withColumn(
        "status", F.when(F.size("problems") == 0, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    )
    checked.write.partitionBy("status").parquet(target)
    spark = t.spark
    stored = spark.read.schema(checked.schema).parquet(target)
    clean = stored.filter(F.col("status") == CLEAN).select(
        *[F.col(f.name).cast(f.dataType) for f in SCHEMAS["payment"].fields]
    )
    quarantine = stored.filter(F.col("status") == QUARANTINE).drop("status")
    return clean, quarantine


def payment_feed_ingest_job(spark: SparkSession, path: str) -> DataFrame:
    """Ingest the payment feed into a fresh folder; return the clean rows."""
    clean, _ = ingest_payments(load_tables(spark, path), work_path(spark, "payment_ingest"))
    return clean


#: Rentals per range of the current-state table: ids ``r * 2**bits`` to
#: ``(r + 1) * 2**bits - 1`` share a folder.
RANGE_BITS = 20


def _range_paths(spark: SparkSession, table: str, upto: int | None = None) -> dict[int, str]:
    """The folder holding each id range in the newest complete version that
    wrote it (versions up to ``upto``)."""
    latest: dict[int, str] = {}
    for number in versions(spark, table):
        if upto is not None and number > upto:
            break
        folder = f"{table.rstrip('/')}/{version_name(number)}"
        for name in list_folders(spark, folder):
            if name.startswith("range="):
                latest[int(name.split("=", 1)[1])] = f"{folder}/{name}"
    return latest


def read_rental_state(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame | None:
    """The current-state rental table (None before the first merge)."""
    paths = _range_paths(spark, table, upto)
    if not paths:
        return None
    return spark.read.schema(SCHEMAS["rental"]).parquet(*[paths[r] for r in sorted(paths)])


def merge_rental_feed(
    spark: SparkSession, table: str, batch: DataFrame, number: int | None = None, range_bits: int = RANGE_BITS
) -> DataFrame:
    """Merge a batch of rental feed rows into the current-state table at
    ``table``; the latest recorded version of each rental wins.

    The table is kept in ranges of rental ids.  A merge reads and rewrites
    only the ranges the batch touches, as a new version (number ``number``,
    a stream batch id say, or the next one); new rentals carry new ids, so an
    hourly batch touches the newest ranges and those of a few late updates.
    Merging is idempotent and order-independent, and an already complete
    version is not written again.  Returns the table after the merge.
    """
    if number is None:
        found = versions(spark, table)
        number = (found[-1] + 1) if found else 1
    target = f"{table.rstrip('/')}/{version_name(number)}"
    if number in versions(spark, table):
        return read_rental_state(spark, table)
    rows = batch.select(*RENTAL_COLUMNS).withColumn("range", F.shiftright("rental_id", range_bits))
    # Which ranges a batch touches is file-level metadata, like partition pruning.
    touched = sorted(r for (r,) in rows.select("range").distinct().collect())
    previous = _range_paths(spark, table, number - 1)
    old_paths = [previous[r] for r in touched if r in previous]
    merged_input = rows.drop("range")
    if old_paths:
        old = spark.read.schema(SCHEMAS["rental"]).parquet(*old_paths)
        merged_input = old.unionByName(merged_input)
    merged = current_rentals(merged_input).withColumn("range", F.shiftright("rental_id", range_bits))
    merged.repartition("range").write.mode("overwrite").partitionBy("range").parquet(target)
    state = read_rental_state(spark, table)
    return spark.createDataFrame([], SCHEMAS["rental"]) if state is None else state


def rental_feed_upsert_job(spark: SparkSession, path: str) -> DataFrame:
    """Merge the whole rental feed into a fresh current-state table."""
    return merge_rental_feed(spark, work_path(spark, "rental_current"), load_tables(spark, path).rental)
