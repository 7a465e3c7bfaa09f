"""How many different customers each store reached in any period.

Distinct counts of days do not add up, so each store and day keeps a sketch of
its customers that can be merged with others.  Sketches are also kept for blocks
of 2, 4, 8... days, so that a period of any length merges a few of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.plans.relations import rentals_where
from rental_analytics.session import work_path
from rental_analytics.sources.storage import read_snapshot, write_snapshot
from rental_analytics.sources.tables import Tables, load_tables

#: Size of a sketch, as a power of two; the usual error is 0.8 percent.
SKETCH_BITS = 14

#: Blocks of the highest level cover 2**TOP_LEVEL days.
TOP_LEVEL = 8

#: ``block`` numbers the blocks of a level from 1970-01-01.
REACH_SCHEMA = "store_id bigint, level int, block bigint, customers binary"


def _day_number(day) -> Column:
    return F.unix_date(day).cast("long")


def daily_customers(t: Tables, since: str | None = None) -> DataFrame:
    """A sketch of the customers of each store and day with rentals, from the
    day ``since`` on; the date filter reaches the scan."""
    condition = F.lit(True) if since is None else F.col("rental_date") >= F.lit(since).cast("timestamp_ntz")
    rented = rentals_where(t, condition, ["rental_id", "inventory_id", "customer_id", "rental_date"])
    return (
        rented.join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", _day_number(F.to_date("rental_date")).alias("block"))
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
        .select("store_id", F.lit(0).alias("level"), "block", "customers")
    )


def update_reach(t: Tables, table: str, since: str | None = None) -> DataFrame:
    """Bring the summaries at ``table`` up to date with rentals dated ``since``
    that day or later (default: all), and return them.

    Earlier days keep their sketches; of the larger blocks, only those that
    reach into the new days are merged again, from the days' sketches.
    """
    spark = t.spark
    stored = read_snapshot(spark, table, spark.createDataFrame([], REACH_SCHEMA).schema) if since else None
    days = daily_customers(t, since if stored is not None else None)
    kept = days.limit(0)
    if stored is not None:
        first = (dt.date.fromisoformat(since) - dt.date(1970, 1, 1)).days
        # Where the largest block begins that the first new day lies in; no block crosses this.
        anew = first >> TOP_LEVEL << TOP_LEVEL
        kept = stored.filter(F.expr(f"shiftleft(block, level) < {anew}"))
        days = days.unionByName(stored.filter(f"level = 0 AND block >= {anew} AND block < {first}"))
    levels = days.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))))
    merged = levels.groupBy("store_id", "level", F.expr("shiftright(block, level)").alias("block")).agg(F.hll_union_agg("customers").alias("customers"))
    path = write_snapshot(kept.unionByName(merged), table)
    return spark.read.schema(REACH_SCHEMA).parquet(path)


def _blocks(first: Column, after: Column) -> Column:
    """The fewest blocks that make up the days from ``first`` to before ``after``."""

    def at(level: int) -> Column:
        size = 1 << level
        low, high = F.ceil(first / size), F.floor(after / size)
        if level == TOP_LEVEL:
            numbers = F.sequence(low, high - 1)
        else:
            # Blocks that the next level has no whole block for.
            odd = lambda x: F.pmod(x, F.lit(2)) == 1
            numbers = F.array_compact(F.array(F.when(odd(low), low), F.when(odd(high), high - 1)))
        numbers = F.when(low < high, numbers).otherwise(F.array().cast("array<bigint>"))
        return F.transform(numbers, lambda block: F.struct(F.lit(level).alias("level"), block.alias("block")))

    return F.concat(*map(at, range(TOP_LEVEL + 1)))


def store_reach(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (``store_id``, ``first_day``, ``last_day`` and any other
    columns) with ``customers``, about how many different ones the store had.
    Only the ``summaries`` are read; a period without rentals has 0."""
    blocks = _blocks(_day_number("first_day"), _day_number("last_day") + 1)
    asked = periods.select("store_id", "first_day", "last_day").distinct().withColumn("b", F.explode(blocks))
    counted = (
        asked.select("store_id", "first_day", "last_day", "b.level", "b.block")
        .join(summaries, ["store_id", "level", "block"])
        .groupBy("store_id", "first_day", "last_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
    )
    return periods.join(counted, ["store_id", "first_day", "last_day"], "left").fillna(0, ["customers"])


def store_reach_job(spark: SparkSession, path: str) -> DataFrame:
    """Customers of each store in the 7, 28 and 364 days up to every day."""
    summaries = update_reach(load_tables(spark, path), work_path(spark, "store_reach"))
    days = summaries.filter("level = 0")
    first, last = days.agg(F.min("block"), F.max("block")).first()
    if first is None:
        first, last = 0, -1
    every_day = F.explode(F.slice(F.sequence(F.lit(first - 1), F.lit(last)), 2, F.lit(last - first + 1)))
    periods = days.select("store_id").distinct().withColumn("number", every_day).withColumn("days", F.explode(F.array(*map(F.lit, (7, 28, 364)))))
    periods = periods.select(
        "store_id", "days", F.date_from_unix_date(F.col("number").cast("int")).alias("last_day"),
        F.date_from_unix_date((F.col("number") - F.col("days") + 1).cast("int")).alias("first_day"),
    )
    return store_reach(summaries, periods).select("store_id", "days", F.col("last_day").alias("day"), "customers")
