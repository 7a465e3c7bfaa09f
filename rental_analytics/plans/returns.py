"""How long copies stay out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_analytics.functions.dates import MICROS_PER_DAY, floor_div, micros_between
from rental_analytics.plans.relations import rentals
from rental_analytics.sources.tables import Tables, load_tables


def return_time_curves(t: Tables, until: str) -> DataFrame:
    """Per loan period of the film and day on which copies came back: the share
    of copies ``still_out`` after that day, by the product-limit estimate.

    Rentals still open at ``until`` count as out up to then, so recent loans
    neither shorten nor lengthen the curve.  Rentals returned before they began
    are left out.  Rentals are counted per day first; the running sums see one
    row for each day, however many rentals there are.
    """
    when = F.lit(until).cast("timestamp_ntz")
    rented = rentals(t, ["rental_id", "inventory_id", "rental_date", "return_date"]).filter(
        (F.col("rental_date") < when) & (F.col("return_date").isNull() | (F.col("return_date") >= F.col("rental_date")))
    )
    back = F.coalesce(F.col("return_date") <= when, F.lit(False))
    day = floor_div(micros_between("rental_date", F.when(back, F.col("return_date")).otherwise(when)), MICROS_PER_DAY).cast("int")
    per_day = (
        rented.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(t.film.select("film_id", "rental_duration"), "film_id")
        .groupBy("rental_duration", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("rentals"), F.count_if(back).alias("returned"))
    )
    days = Window.partitionBy("rental_duration").orderBy("day")
    at_risk = F.sum("rentals").over(days.rowsBetween(0, Window.unboundedFollowing))
    still_out = F.product(1 - F.col("returned") / F.col("at_risk")).over(days.rowsBetween(Window.unboundedPreceding, 0))
    return (
        per_day.withColumn("at_risk", at_risk)
        .withColumn("still_out", still_out)
        .filter("returned > 0")
        .select("rental_duration", "day", "at_risk", "returned", "still_out")
    )


def return_time_curves_job(spark: SparkSession, path: str) -> DataFrame:
    """Return-time curves of all rentals up to the start of 2007."""
    return return_time_curves(load_tables(spark, path), "2007-01-01 00:00:00")
