"""Top-k per group.

``row_number() <= k`` over a group window is planned by Spark as a
``WindowGroupLimit`` on each map partition before the shuffle, so a hot group
ships at most k rows per partition instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, position: str = "position"
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``; add their position.

    ``order`` must be a total order inside a group for the result to be
    deterministic.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= k)


def top_n_labels(
    counts: DataFrame, key: str, label_id: str, label: str, count: str, n: int, out: str
) -> DataFrame:
    """Per key, the labels of the ``n`` largest counts as an array in rank order.

    Ties go to the smaller ``label_id``, NULL id last.  A NULL label (for
    instance the group of events with no actor) is kept as a NULL element.
    """
    ranked = top_k_per_group(
        counts,
        [key],
        [F.col(count).desc(), F.col(label_id).asc_nulls_last()],
        n,
        position="_pos",
    )
    return ranked.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_pos").alias("pos"), F.col(label).alias("label")))),
            lambda s: s["label"],
        ).alias(out)
    )
