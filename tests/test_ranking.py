"""Histogram percent ranks and bucketed running totals equal the plain
window functions, including NULLs, ties, negative values and groups."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rental_analytics.functions.ranking import (
    number_rows, percent_rank_by_histogram, running_sums, running_total_before, tier_letter, value_tiers,
)


def _values(seed, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        v = rnd.choice([None, 0, rnd.randint(-50, 50), rnd.randint(0, 10**6), rnd.randint(0, 5)])
        out.append((i, rnd.choice(["a", "b", None]), None if v is None else f"{v / 100:.2f}"))
    return out


def _frame(spark, seed):
    return spark.createDataFrame(_values(seed), "id long, g string, v string").withColumn(
        "v", F.col("v").cast("decimal(18,2)")
    )


def test_grouped_descending_matches_percent_rank(spark):
    df = _frame(spark, 1)
    got = {r.id: r.pr for r in percent_rank_by_histogram(df, "v", ["g"], descending=True).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())
    want = {r.id: r.pr for r in df.withColumn("pr", F.percent_rank().over(w)).collect()}
    assert got == want


def test_global_ascending_matches_percent_rank(spark):
    df = _frame(spark, 2).filter(F.col("v").isNotNull())
    got = {r.id: r.pr for r in percent_rank_by_histogram(df, "v").collect()}
    w = Window.orderBy(F.col("v").asc())
    want = {r.id: r.pr for r in df.withColumn("pr", F.percent_rank().over(w)).collect()}
    assert got == want


def test_running_total_with_two_bucket_levels(spark):
    rnd = random.Random(3)
    data = [(i, rnd.randint(0, 10**7), rnd.randint(1, 5)) for i in range(500)]
    df = spark.createDataFrame(data, "id long, k long, w long")
    got = {
        r.id: r.before
        for r in running_total_before(
            df, ["k", "id"], "w", (), [lambda c: F.floor(c / 1000).cast("long"), lambda b: F.floor(b / 100).cast("long")]
        ).collect()
    }
    want = {}
    for i, k, _ in data:
        want[i] = sum(w for j, k2, w in data if (k2, j) < (k, i))
    assert got == want


def test_tiers_of_eleven_customers(spark):
    df = spark.createDataFrame([(i, f"{i}.00") for i in range(1, 12)], "customer_id long, r string").withColumn(
        "r", F.col("r").cast("decimal(18,2)")
    )
    got = [r.customer_value_tier for r in value_tiers(df, "r").orderBy("customer_id").collect()]
    assert got == list("FFEEDDCCBAA")


def test_null_revenue_is_lowest_tier(spark):
    df = spark.createDataFrame([(1, None), (2, "5.00")], "customer_id long, r string").withColumn(
        "r", F.col("r").cast("decimal(18,2)")
    )
    got = {r.customer_id: r.customer_value_tier for r in value_tiers(df, "r").collect()}
    assert got == {1: "F", 2: "F"}


def test_tier_cuts(spark):
    df = spark.createDataFrame([(0.95,), (0.9,), (0.85,), (0.6,), (0.45,), (0.2,), (0.19,)], "pr double")
    assert [r[0] for r in df.select(tier_letter(F.col("pr"))).collect()] == list("AABCDEF")


def test_numbered_rows_match_row_number(spark):
    # Two thirds of the rows share one group and value, as a bulk load does.
    rows = [(i, "busy" if i % 3 else random.Random(i).choice(["a", None]), 7 if i % 3 else i % 11 or None) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g string, v long").repartition(7)
    for group, order in [(["g"], [F.col("v").desc(), F.col("id")]), ([], ["v", "id"])]:
        w = Window.partitionBy(*group).orderBy(*order)
        want = {r.id: r.n for r in df.withColumn("n", F.row_number().over(w)).collect()}
        assert {r.id: r.position for r in number_rows(df, order, group).collect()} == want
    assert number_rows(df.filter("id < 0"), ["id"], ["g"]).count() == 0


def test_running_sums_shuffle_the_rows_once(spark):
    rows = spark.range(200).select(
        (F.col("id") % 2).alias("g"), F.timestamp_micros(F.col("id") * 7_200_000_000).alias("at"), F.lit(1).cast("long").alias("n")
    )
    summed = running_sums(rows, ["g"], ["at"], {"so_far": "n"})
    found = sorted((r.g, r.so_far) for r in summed.collect())
    assert found == [(g, n) for g in (0, 1) for n in range(1, 101)]
    plan = summed._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan
    assert "HashAggregate" not in plan
