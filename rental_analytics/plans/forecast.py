"""Forecasting what each customer will bring in.

A customer's rate is the revenue per period so far, drawn slightly towards that
of all customers.  How the next period compares with the rate depends on how
long ago the customer came last and for how long they have been renting, so
customers are grouped by both, and each group's factor is learned from earlier
periods, whose outcome is known: it is the factor with the least total error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.functions.dates import MICROS_PER_DAY, floor_div, micros_between
from rental_analytics.model import MONEY_SUM
from rental_analytics.plans.relations import payments, rentals
from rental_analytics.session import checkpointed
from rental_analytics.sources.tables import Tables, load_tables

#: Periods of an average customer that are added to every customer's own.
PRIOR_PERIODS = 0.5

#: Earlier periods, each forecast from what came before it, that factors are learned from.
TRAINING_PERIODS = 4


def revenue_by_period(t: Tables, cutoff: Column, days: int) -> DataFrame:
    """Per customer and period of ``days`` days, counted back from ``cutoff``
    (-1 is the one after it, 0 the last before it): ``actual``, all payments for
    the period's rentals, ``known``, those dated before the cutoff, and the
    period's first rental as ``age``, in periods before the cutoff."""
    length = days * MICROS_PER_DAY
    known = F.sum(F.when(F.col("payment_date") < cutoff, F.col("amount")))
    paid = payments(t, ["payment_id", "rental_id", "amount", "payment_date"]).groupBy("rental_id").agg(
        F.sum("amount").alias("amount"), known.alias("known")
    )
    until = rentals(t, ["rental_id", "customer_id", "rental_date"]).withColumn("before", micros_between("rental_date", cutoff))
    return (
        until.filter(F.col("before") > -length)
        .join(paid, "rental_id", "left")
        .groupBy("customer_id", floor_div(F.col("before") - 1, length).alias("period"))
        .agg(F.sum("amount").alias("actual"), F.sum("known").alias("known"), (F.max("before") / length).alias("age"))
    )


def _examples(histories: DataFrame, periods: int) -> DataFrame:
    """Each customer as seen ``back`` periods before the cutoff, for every
    ``back`` up to ``periods`` at which they had rented."""
    past = F.filter("history", lambda h: h["period"] >= F.col("back"))
    total = lambda entries, name: F.aggregate(entries, F.lit(0.0), lambda sum_, h: sum_ + F.coalesce(h[name].cast("double"), F.lit(0.0)))
    seen = histories.withColumn("back", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(periods).cast("long")))).withColumn("past", past)
    following = F.filter("history", lambda h: h["period"] == F.col("back") - 1)
    return seen.filter(F.size("past") > 0).select(
        "customer_id", "back", total(F.col("past"), "known").alias("revenue"), total(following, "known").alias("next"),
        F.greatest(F.array_max(F.transform("past", lambda h: h["age"])) - F.col("back"), F.lit(1.0)).alias("age"),
        (F.array_min(F.transform("past", lambda h: h["period"])) - F.col("back")).alias("idle"),
        F.array_max(F.transform(following, lambda h: h["actual"])).alias("actual"),
    )


def value_forecast(t: Tables, cutoff: str, days: int = 90) -> DataFrame:
    """Per customer with a rental before ``cutoff``: ``forecast``, the expected
    payments for their rentals in the ``days`` days from then on, and ``actual``,
    what these rentals have brought in (0.00 without any).

    The forecast uses rentals and payments dated before the cutoff only.
    """
    when = F.lit(cutoff).cast("timestamp_ntz")
    entry = F.struct("period", "actual", "known", "age")
    # A history has one entry per period, however many rentals a customer has.
    histories = revenue_by_period(t, when, days).groupBy("customer_id").agg(F.collect_list(entry).alias("history"))
    examples = checkpointed(_examples(histories, TRAINING_PERIODS))
    revenue, periods = examples.filter("back = 0").agg(F.sum("revenue"), F.sum("age")).first()
    usual = max(revenue or 0.0, 0.01) / (periods or 1.0)
    rate = (F.col("revenue") + PRIOR_PERIODS * usual) / (F.col("age") + PRIOR_PERIODS)
    rated = examples.withColumn("rate", rate).withColumn("idle", F.least("idle", F.lit(2))).withColumn(
        "tenure", F.least(F.floor(F.log2(F.col("age") + 1)), F.lit(3))
    )
    # The error of all forecasts is least at the median of next / rate, weighted by rate.
    weight = F.greatest(F.round(100 * F.col("rate")), F.lit(1)).cast("long")
    factors = rated.filter("back > 0").groupBy("idle", "tenure").agg(
        F.percentile(F.round(F.col("next") / F.col("rate"), 2), 0.5, weight).alias("factor")
    )
    return rated.filter("back = 0").join(factors, ["idle", "tenure"], "left").select(
        "customer_id",
        F.greatest(F.col("rate") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)).alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast(MONEY_SUM).alias("actual"),
    )


def customer_value_forecast_job(spark: SparkSession, path: str) -> DataFrame:
    """Expected and actual revenue of each customer for the 90 days from 2006-10-01."""
    return value_forecast(load_tables(spark, path), "2006-10-01 00:00:00")
