"""Exact ranks over large inputs without one giant window partition.

``percent_rank`` over a whole table (or over a huge group) sorts everything in
one task.  Here ranks come from a histogram instead: count the rows per
distinct value, then take the running total of the counts of smaller values.
That running total is computed in two levels: values fall into ordered
buckets, bucket totals get their own (small) running total, and each value
adds the running total inside its bucket.  Every window therefore covers one
bucket of distinct values, or the bucket totals of one group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rental_analytics.session import checkpointed

#: Sub-buckets per doubling of the magnitude in ``log_bucket``.
LOG_BUCKET_RESOLUTION = 16
#: Bucket index given to NULL keys, below every real bucket.
NULL_BUCKET = -(10**6)


#: Buckets for ``running_total_before`` over whole-number ids, at most 65,536 in each.
ID_BUCKETS = (lambda c: F.shiftright(c, 16), lambda b: F.shiftright(b, 10), lambda b: F.shiftright(b, 10))


def log_bucket(value: Column) -> Column:
    """An ordered bucket index for a numeric value.

    Monotone non-decreasing in ``value``; equal-width in log scale, so it
    spreads power-law amounts (money) evenly.  NULL sorts below everything.
    """
    v = value.cast("double")
    magnitude = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(LOG_BUCKET_RESOLUTION))
    return F.when(v.isNull(), F.lit(NULL_BUCKET)).otherwise(F.signum(v).cast("long") * magnitude).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    if not cols:
        raise ValueError("join columns required")
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def running_total_before(
    df: DataFrame,
    order_cols: Sequence[str],
    weight: str,
    group_cols: Sequence[str] = (),
    buckets: Sequence[Callable[[Column], Column]] = (),
    out: str = "before",
    total_out: str | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows of the same group that sort
    strictly before this row by ``order_cols`` (ascending, NULLs first), and,
    with ``total_out``, the group's whole sum of ``weight``.

    Rows must be unique in (group_cols, order_cols).  ``buckets`` lists bucket
    functions from fine to coarse: the first maps the first order column to a
    bucket index, each later one maps the previous index to a coarser one.
    With no buckets a single window per group is used, which suits inputs
    whose groups are known to be small.
    """
    group_cols = list(group_cols)
    if not buckets:
        w = (
            Window.partitionBy(*group_cols)
            .orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        out_df = df.withColumn(out, F.coalesce(F.sum(weight).over(w), F.lit(0)))
        if total_out:
            out_df = out_df.withColumn(total_out, F.sum(weight).over(Window.partitionBy(*group_cols)))
        return out_df
    first, rest = buckets[0], list(buckets[1:])
    depth = len(buckets)
    level, offset, inside, total = (f"_bucket{depth}", f"_offset{depth}", f"_inside{depth}", f"_weight{depth}")
    tagged = df.withColumn(level, first(F.col(order_cols[0])))
    totals = tagged.groupBy(*group_cols, level).agg(F.sum(weight).alias(total))
    offsets = running_total_before(totals, [level], total, group_cols, rest, out=offset, total_out=total_out).drop(total)
    inner = running_total_before(tagged, order_cols, weight, group_cols + [level], (), out=inside)
    joined = _null_safe_join(inner, offsets, group_cols + [level])
    return joined.withColumn(out, F.col(offset) + F.col(inside)).drop(offset, inside, level)


def number_rows(df: DataFrame, order: Sequence[str | Column], group_cols: Sequence[str] = (), out: str = "position") -> DataFrame:
    """Add ``out``: each row's place, from 1, in its group by ``order`` (unique
    in a group; ascending names put NULL first).

    Equals ``row_number()``, but the sort is spread over ranges of the whole
    order, so that neither a group nor rows equal in the first columns end up in
    one task.  Rows count within their range, to which the rows of all earlier
    ranges are added.
    """
    group_cols = list(group_cols)
    # The id holds the range in its upper bits and the row's place in it in the
    # lower 33.  It is stored, because a second sort could draw other ranges.
    placed = checkpointed(df.orderBy(*group_cols, *order).withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_id", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = ranges.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    # One offset per task of the sort, hence the broadcast.
    place = F.col("_offset") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    numbered = placed.join(F.broadcast(offsets), "_range").withColumn(out, place).drop("_range", "_id", "_offset")
    if not group_cols:
        return numbered
    firsts = numbered.groupBy(*group_cols).agg(F.min(out).alias("_first"))
    return _null_safe_join(numbered, firsts, group_cols).withColumn(out, F.col(out) - F.col("_first") + 1).drop("_first")


def running_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], sums: dict[str, str]) -> DataFrame:
    """Add the columns named by ``sums`` (name: summed column): sums over the
    group's rows up to and including this one.

    ``order_cols`` are unique in a group and start with a timestamp; no key is
    NULL.  One window covers a group's rows of one day, the other its days.  The
    last row of a day has the day's sums, so the rows are shuffled once, and no
    task keeps a table of days in memory beside them.
    """
    keys = [*group_cols, "_day"]
    # The join below drops NULL keys; without them here too, it could not share the shuffle.
    tagged = df.withColumn("_day", F.to_date(order_cols[0])).dropna(subset=keys)
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    inside = tagged.withColumns({name: F.sum(c).over(so_far) for name, c in sums.items()})
    days = inside.withColumn("_more", F.lead(F.lit(True)).over(within)).filter(F.col("_more").isNull())
    earlier = Window.partitionBy(*group_cols).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(*keys, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in sums])
    joined = inside.join(offsets, keys).withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums})
    return joined.drop("_day", *[f"_{name}" for name in sums])


def percent_rank_by_histogram(
    df: DataFrame,
    value: str,
    group_cols: Sequence[str] = (),
    descending: bool = False,
    out: str = "pr",
) -> DataFrame:
    """Add ``out`` = (rank - 1) / (n - 1) per group, 0 for a group of one.

    Equal values share the lowest rank.  Ascending ranks put NULL last, as
    SQL does; descending ranks put NULL first.  Exact for decimal values,
    since only comparisons are made.  Matches ``percent_rank()`` over
    ``Window.partitionBy(group_cols).orderBy(value)`` without sorting a whole
    group in one task.
    """
    group_cols = list(group_cols)
    key = "_rank_key"
    # Descending with NULL first is ascending on the negated value with NULL
    # first; ascending with NULL last puts NULL in a bucket above all values.
    if descending:
        keyed = df.withColumn(key, -F.col(value))
    else:
        keyed = df.withColumn(key, F.col(value))

    hist = keyed.groupBy(*group_cols, key).agg(F.count(F.lit(1)).alias("_count"))
    if not descending:
        # NULL must sort after all values inside its own bucket as well.
        hist = hist.withColumn("_null_key", F.col(key).isNull())
        ranked = running_total_before(
            hist, ["_null_key", key], "_count", group_cols,
            [lambda _c: F.when(F.col("_null_key"), F.lit(-NULL_BUCKET)).otherwise(log_bucket(F.col(key)))],
            out="_before", total_out="_n",
        ).drop("_null_key")
    else:
        ranked = running_total_before(hist, [key], "_count", group_cols, [log_bucket], out="_before", total_out="_n")
    ranked = ranked.withColumn(
        out,
        F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.col("_before").cast("double") / (F.col("_n") - 1)),
    ).select(*group_cols, key, out)
    result = _null_safe_join(keyed, ranked, group_cols + [key])
    return result.drop(key)


#: Value tiers: the lowest ascending percent rank that earns each letter.
TIER_CUTS: tuple[tuple[str, float], ...] = (("A", 0.9), ("B", 0.8), ("C", 0.6), ("D", 0.4), ("E", 0.2))


def tier_letter(pr: Column, cuts: Sequence[tuple[str, float]] = TIER_CUTS, otherwise: str = "F") -> Column:
    """Map a percent rank to a letter by the first cut it reaches."""
    expr = None
    for letter, cut in cuts:
        expr = F.when(pr >= cut, letter) if expr is None else expr.when(pr >= cut, letter)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def value_tiers(
    df: DataFrame, value: str, cuts: Sequence[tuple[str, float]] = TIER_CUTS, tier: str = "customer_value_tier"
) -> DataFrame:
    """Add the ascending percent rank ``pr`` among non-NULL values and the
    tier letter.  Rows with a NULL value get rank 0 and so the lowest tier."""
    valued = percent_rank_by_histogram(df.filter(F.col(value).isNotNull()), value, (), descending=False, out="pr")
    unvalued = df.filter(F.col(value).isNull()).withColumn("pr", F.lit(0.0))
    return valued.unionByName(unvalued).withColumn(tier, tier_letter(F.col("pr"), cuts))
