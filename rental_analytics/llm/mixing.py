"""Mixing sources to target weights.

A source's weight is its share of tokens raised to an exponent and normalised:
1 keeps the corpus as it is, 0 makes all sources equal.  The exponent is the
smallest one whose mixture stays within an entropy target and a repetition
limit.  The weights are then realised with whole blocks of documents: each pass
over a source takes its blocks in a new random order, and the last pass stops
when the source's token budget is used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_analytics.llm.common import documents, fresh, stored, words

#: Blocks per source; a source's budget is met to within half a block.
BLOCKS = 256

#: Parts of the output; every part holds the sources in their weights.
PARTS = 64


def temperature(
    totals: DataFrame, entropy_share: float = 0.9, max_passes: float = 4.0, budget: float | None = None
) -> tuple[float, float]:
    """The exponent, and the tokens to output, for ``totals`` (``source``, ``tokens``).

    The mixture's entropy stays at or below ``entropy_share`` of the even
    mixture's, and no source is repeated more than ``max_passes`` times; if the
    corpus itself is beyond either, the exponent is 1.  Without a ``budget``,
    the output is the smallest that uses every document at least once.  Each
    step evaluates 15 exponents in one job and keeps the interval between two.
    """
    whole = totals.agg(F.sum("tokens"), F.count(F.lit(1)), F.min("tokens"), F.max("tokens")).first()
    total, n, least, most = whole
    if not n:
        return 1.0, 0.0
    share = F.col("tokens") / F.lit(float(total))

    def fits(tau: float, z: float, moment: float) -> bool:
        entropy = math.log(z) - tau * moment / z
        passes = lambda tokens, size: size * (tokens / total) ** tau / z / tokens
        size = budget or most / ((most / total) ** tau / z)
        repeated = max(passes(least, size), passes(most, size))
        return entropy <= entropy_share * math.log(n) + 1e-9 and repeated <= max_passes

    low, high = 0.0, 1.0
    for _ in range(4):
        grid = [low + (high - low) * i / 16 for i in range(16)]
        power = F.pow(share, F.col("tau"))
        sums = (
            totals.withColumn("tau", F.explode(F.array(*map(F.lit, grid))))
            .groupBy("tau")
            .agg(F.sum(power).alias("z"), F.sum(power * F.log(share)).alias("moment"))
            .collect()
        )
        good = {row["tau"] for row in sums if fits(*row)}
        step = (high - low) / 16
        high = min(good, default=high)
        low = max(0.0, high - step)
    z = totals.agg(F.sum(F.pow(share, F.lit(high)))).first()[0]
    return high, float(budget or most / ((most / total) ** high / z))


def schedule(blocks: DataFrame, **targets) -> DataFrame:
    """Which blocks to output: one row per (source, block, pass) with its part.

    ``blocks`` has ``source``, ``block`` and ``tokens``; ``targets`` are those
    of :func:`temperature`.
    """
    totals = stored(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).coalesce(1), "source-tokens")
    tau, size = temperature(totals, **targets)
    z = totals.agg(F.sum(F.pow("tokens", F.lit(tau)))).first()[0] or 1.0
    quotas = totals.select(
        F.col("source").alias("quota_source"),
        F.col("tokens").alias("pass_tokens"),
        (size * F.pow("tokens", F.lit(tau)) / z).alias("quota"),
    )
    passes = blocks.join(quotas, F.col("source").eqNullSafe(F.col("quota_source"))).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("pass_tokens")).cast("int")))
    )
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("pass", "source", "block"), "block")
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    offset = F.col("pass") * F.col("pass_tokens") + F.col("before")
    return (
        passes.withColumn("before", before)
        .filter(offset + F.col("tokens") / 2 <= F.col("quota") + 0.5)
        .select("source", "block", "pass", F.least(F.floor(offset / F.col("quota") * PARTS), F.lit(PARTS - 1)).cast("int").alias("part"))
    )


def mix(docs: DataFrame, **targets) -> DataFrame:
    """``docs`` in the target mixture, with two more columns: pass and part.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  A document's tokens are
    its words, at least one, so NULL and empty texts take part; a NULL source is
    a source like others; repeated rows count and are output each; an empty
    table stays empty.  Unless a smaller ``budget`` is given, every row is
    output at least once.
    """
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int")
    tokens = F.greatest(F.size(words(F.col("text"))), F.lit(1)).cast("long")
    blocks = docs.select("source", block.alias("block"), tokens.alias("tokens")).groupBy("source", "block")
    plan = stored(schedule(stored(blocks.agg(F.sum("tokens").alias("tokens")), "blocks"), **targets).coalesce(1), "mixture")
    own, turn, part = fresh(docs, "block"), fresh(docs, "pass"), fresh(docs, "part")
    rows = docs.withColumn(own, block).alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col(f"d.{own}") == F.col("p.block"))
    )
    return rows.select(*[F.col(f"d.`{c}`") for c in docs.columns], F.col("p.pass").alias(turn), F.col("p.part").alias(part))


def mixed_corpus(docs: DataFrame, **targets) -> DataFrame:
    """``docs`` in the target mixture, in the order to train on: part after part,
    each with all sources in their weights, and in random order within a part."""
    mixed = mix(docs, **targets)
    turn, part = mixed.columns[-2:]
    order = [F.col(part), F.xxhash64(turn, "doc_id", "text")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns)


def mixing_job(spark: SparkSession, path: str) -> DataFrame:
    """Every document once for each pass of the mixture it is in."""
    return mix(documents(spark, path)).select("doc_id", "source", "pass", "part")
