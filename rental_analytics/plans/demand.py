"""Forecasting how often each film will be rented in each store.

A single copy's recent rentals say little, since most copies go out only a few
times a quarter, while the business as a whole grows steadily.  So the two are
kept apart: a film's share of all rentals in a store comes from its whole past,
older periods counting less, and the number of rentals to share out comes from
the latest periods of all films together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.functions.dates import MICROS_PER_DAY, floor_div, micros_between
from rental_analytics.plans.relations import rentals
from rental_analytics.session import checkpointed
from rental_analytics.sources.tables import Tables, load_tables

#: How much each period counts towards a film's share, relative to the one after it.
DECAY = 0.7


def rentals_by_period(t: Tables, cutoff: str, days: int) -> DataFrame:
    """Rentals per film, store and period of ``days`` days, counted back from
    ``cutoff`` (-1 is the period from it on, 0 the last before it).

    Rentals are counted per copy before they meet the copies, so a busy film
    is spread over its copies and periods."""
    length = days * MICROS_PER_DAY
    before = micros_between("rental_date", F.lit(cutoff).cast("timestamp_ntz"))
    dated = rentals(t, ["rental_id", "inventory_id", "rental_date"]).withColumn("before", before).filter(F.col("before") > -length)
    per_copy = dated.groupBy("inventory_id", floor_div(F.col("before") - 1, length).alias("period")).agg(F.count(F.lit(1)).alias("rentals"))
    return (
        per_copy.join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .groupBy("film_id", "store_id", "period")
        .agg(F.sum("rentals").alias("rentals"))
    )


def expected_rentals(totals: DataFrame) -> float:
    """All rentals expected in the next period: those of the latest one, grown
    as the latest two have over the two before them."""
    latest, two, two_earlier = totals.agg(
        *[F.coalesce(F.sum(F.when(F.col("period").isin(periods), F.col("total"))), F.lit(0)) for periods in ([0], [0, 1], [1, 2])]
    ).first()
    return latest * two / two_earlier if two_earlier else float(latest)


def film_demand(t: Tables, cutoff: str, days: int = 90) -> DataFrame:
    """Per film and store with copies: ``forecast``, the rentals expected in the
    ``days`` days from ``cutoff`` on, and ``actual``, those there were.

    The forecast uses rentals dated before the cutoff only.  Films never rented
    by then are forecast 0.
    """
    counts = checkpointed(rentals_by_period(t, cutoff, days))
    # One row per period, however many films and rentals there are.
    totals = checkpointed(counts.filter("period >= 0").groupBy("period").agg(F.sum("rentals").alias("total")))
    weighted = totals.withColumn("weight", F.pow(F.lit(DECAY), F.col("period")))
    all_weights = weighted.agg(F.sum("weight")).first()[0] or 1.0
    scale = expected_rentals(totals) / all_weights
    demand = counts.join(weighted, "period", "left").groupBy("film_id", "store_id").agg(
        F.sum(F.col("weight") * F.col("rentals") / F.col("total")).alias("share"),
        F.sum(F.when(F.col("period") == -1, F.col("rentals"))).alias("actual"),
    )
    return t.inventory.select("film_id", "store_id").distinct().join(demand, ["film_id", "store_id"], "left").select(
        "film_id", "store_id",
        F.round(F.coalesce("share", F.lit(0.0)) * scale, 6).alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
    )


def film_demand_forecast_job(spark: SparkSession, path: str) -> DataFrame:
    """Expected and actual rentals per film and store for the 90 days from 2006-10-01."""
    return film_demand(load_tables(spark, path), "2006-10-01 00:00:00")
