"""Customers' visits to the stores, rebuilt from what they did there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_analytics.functions.dates import MICROS_PER_SECOND, floor_div, wall_micros
from rental_analytics.model import MONEY_SUM
from rental_analytics.plans.relations import payments, rentals
from rental_analytics.sources.tables import Tables, load_tables

KINDS = ("rentals", "returns", "payments")


def store_events(t: Tables) -> DataFrame:
    """Every rental, return and payment with its moment, kind, customer, store
    (that of the staff member; NULL if unknown) and amount."""
    rented = rentals(t, ["rental_id", "customer_id", "staff_id", "rental_date", "return_date"])
    entry = lambda kind, moment: F.struct(F.lit(kind).alias("kind"), F.col(moment).alias("moment"))
    handled = rented.select("customer_id", "staff_id", F.explode(F.array(entry("rentals", "rental_date"), entry("returns", "return_date"))).alias("e"))
    handled = handled.select("customer_id", "staff_id", "e.*", F.lit(None).cast(MONEY_SUM).alias("amount")).filter("moment IS NOT NULL")
    paid = payments(t, ["payment_id", "customer_id", "staff_id", "payment_date", "amount"]).select(
        "customer_id", "staff_id", F.lit("payments").alias("kind"), F.col("payment_date").alias("moment"), F.col("amount").cast(MONEY_SUM)
    )
    return handled.union(paid).join(t.staff.select("staff_id", "store_id"), "staff_id", "left")


def customer_visits(t: Tables, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: the longest run of a customer's events in one store
    where each comes less than ``gap_minutes`` after the one before.

    Events are summed per slot of that length first.  Those in one slot always
    belong together, and only those of the next slot can follow on, so a window
    orders a customer's slots, never the many events of a busy one.
    """
    gap = gap_minutes * 60 * MICROS_PER_SECOND
    keys = ["customer_id", "store_id"]
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS]
    slots = store_events(t).groupBy(*keys, floor_div(wall_micros("moment"), gap).alias("slot")).agg(
        F.min("moment").alias("started_at"), F.max("moment").alias("ended_at"), *counts, F.sum("amount").alias("paid")
    )
    order = Window.partitionBy(*keys).orderBy("slot")
    before = F.lag("ended_at").over(order)
    opens = F.coalesce(wall_micros("started_at") - wall_micros(F.col("before")) >= gap, F.lit(True)).cast("int")
    visits = slots.withColumn("before", before).withColumn("opens", opens).withColumn("visit", F.sum("opens").over(order))
    return visits.groupBy(*keys, "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(kind).alias(kind) for kind in KINDS],
        F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_SUM).alias("paid"),
    ).drop("visit")


def customer_visits_job(spark: SparkSession, path: str) -> DataFrame:
    """Every visit, with what the customer did and paid."""
    return customer_visits(load_tables(spark, path))
