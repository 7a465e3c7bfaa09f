"""Per-customer activity measures over an event table.

None of them brings all rows of a customer together: one customer (a walk-in
counter account, say) may own a large share of all events, which a window
over the customer would sort in one task.  The usual shape is two aggregates:
first per (customer, moment) or (customer, day), which spreads a hot customer
over many keys, then per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rental_analytics.functions.dates import floor_div, micros_between

MICROS_PER_DAY = 86_400_000_000


def sorted_items(items: Column) -> Column:
    """Unwrap an array of one-field structs and sort it, NULLs last."""
    return F.array_sort(F.transform(items, lambda s: s["item"]))


def moments(df: DataFrame, key: str, ts: str, item: str | None = None) -> DataFrame:
    """One row per (key, ts): the items seen at that moment.

    Items are wrapped in structs so NULL items are kept.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if item is not None:
        aggs.append(F.collect_list(F.struct(F.col(item).alias("item"))).alias("_items"))
    return df.groupBy(key, ts).agg(*aggs)


def activity_bounds(df: DataFrame, key: str = "customer_id", ts: str = "rental_date") -> DataFrame:
    """First and last date and timestamp per key."""
    return (
        df.groupBy(key)
        .agg(F.min(ts).alias("first_rental_datetime"), F.max(ts).alias("last_rental_datetime"))
        .select(
            key,
            F.to_date("first_rental_datetime").alias("first_rental_date"),
            F.to_date("last_rental_datetime").alias("last_rental_date"),
            "first_rental_datetime",
            "last_rental_datetime",
        )
    )


def _gap_columns(first: str, last: str, count: str) -> tuple[Column, Column]:
    """Mean gap in seconds and in whole days (halves up, exact integer maths)."""
    span = micros_between(first, last)
    n = F.col(count)
    seconds = F.when(n >= 2, span.cast("double") / (n - 1) / F.lit(1e6))
    days = F.when(n >= 2, floor_div(floor_div(span * 2, n - 1) + MICROS_PER_DAY, 2 * MICROS_PER_DAY).cast("int"))
    return seconds, days


def mean_gap(df: DataFrame, key: str = "customer_id", ts: str = "rental_date") -> DataFrame:
    """Mean time between distinct timestamps per key, in seconds and days.

    Consecutive gaps add up to last minus first, so the mean is the span over
    (distinct moments - 1); no self-join or ordered window is needed.  NULL
    below two moments.
    """
    per_key = moments(df.select(key, ts), key, ts).groupBy(key).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    seconds, days = _gap_columns("_first", "_last", "_n")
    return per_key.select(key, seconds.alias("avg_seconds"), days.alias("avg_days"))


def edge_items(df: DataFrame, key: str, ts: str, item: str) -> DataFrame:
    """Every item at the earliest and at the latest timestamp per key.

    Arrays are sorted ascending by bytes with NULLs last; repeats are kept.
    """
    per_moment = moments(df.select(key, ts, item), key, ts, item=item)
    return per_moment.groupBy(key).agg(
        sorted_items(F.min_by("_items", ts)).alias("first_items"),
        sorted_items(F.max_by("_items", ts)).alias("last_items"),
    )


def first_items(df: DataFrame, key: str = "customer_id", ts: str = "rental_datetime", item: str = "film_name") -> DataFrame:
    return edge_items(df, key, ts, item).select(key, F.col("first_items").alias("first_rental"))


def last_items(df: DataFrame, key: str = "customer_id", ts: str = "rental_datetime", item: str = "film_name") -> DataFrame:
    return edge_items(df, key, ts, item).select(key, F.col("last_items").alias("last_rental"))


def early_revenue(
    df: DataFrame, key: str = "customer_id", ts: str = "rental_datetime", amount: str = "revenue", days: int = 30
) -> DataFrame:
    """Revenue of events dated on days 0 .. days-1 after the key's first date.

    Calendar dates are compared, so time of day does not matter.  Events are
    summed per (key, date) first; the join to each key's first date then
    touches one row per active day.  NULL when no amount remains.
    """
    daily = df.groupBy(key, F.to_date(ts).alias("_day")).agg(F.sum(amount).alias("_amount"))
    start = daily.groupBy(key).agg(F.min("_day").alias("_d0"))
    return (
        daily.join(start, key)
        .filter(F.col("_day") < F.date_add("_d0", days))
        .groupBy(key)
        .agg(F.sum("_amount").cast("decimal(18,2)").alias("revenue"))
    )


def lifetime_revenue(df: DataFrame, key: str = "customer_id", amount: str = "revenue") -> DataFrame:
    """Sum of all amounts per key; NULL when none is known."""
    return df.groupBy(key).agg(F.sum(amount).cast("decimal(18,2)").alias("lifetime_revenue"))


def activity_profile(
    detail: DataFrame, key: str = "customer_id", ts: str = "rental_datetime", item: str = "film_name",
    amount: str = "revenue", days: int = 30,
) -> DataFrame:
    """All per-key measures of the lifecycle in one pass over the detail rows.

    Rows are moved twice: to their key's day, where moments are told apart, and
    as one row a day to their key, so that even a key with a large share of all
    rows brings no more rows there than it has days.

    Columns: key, first_ts, last_ts, moments, first_items, last_items,
    lifetime (decimal), early (decimal), avg_seconds, avg_days.
    """
    by_day = detail.select(key, ts, item, amount).withColumn("_day", F.to_date(ts)).repartition(key, "_day")
    daily = (
        by_day.groupBy(key, "_day", ts)
        .agg(F.collect_list(F.struct(F.col(item).alias("item"))).alias("_items"), F.sum(amount).alias("_amount"))
        .groupBy(key, "_day")
        .agg(
            F.min(ts).alias("_first"),
            F.max(ts).alias("_last"),
            F.count(F.lit(1)).alias("_moments"),
            F.min_by("_items", ts).alias("_first_items"),
            # Most days have one moment, whose items need not be sent twice.
            F.when(F.max(ts) > F.min(ts), F.max_by("_items", ts)).alias("_last_items"),
            F.sum("_amount").alias("_amount"),
        )
    )
    start = F.min("_day").over(Window.partitionBy(key))
    # Rows without a key have no first date of their own.
    is_early = F.col(key).isNotNull() & (F.col("_day") < F.date_add("_d0", days))
    per_key = daily.withColumn("_d0", start).groupBy(key).agg(
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.sum("_moments").alias("moments"),
        sorted_items(F.min_by("_first_items", "_first")).alias("first_items"),
        sorted_items(F.max_by(F.coalesce("_last_items", "_first_items"), "_last")).alias("last_items"),
        F.sum("_amount").cast("decimal(18,2)").alias("lifetime"),
        F.sum(F.when(is_early, F.col("_amount"))).cast("decimal(18,2)").alias("early"),
    )
    seconds, whole_days = _gap_columns("first_ts", "last_ts", "moments")
    return per_key.select(
        key, "first_ts", "last_ts", "moments", "first_items", "last_items", "lifetime", "early",
        seconds.alias("avg_seconds"), whole_days.alias("avg_days"),
    )
