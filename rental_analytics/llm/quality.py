"""Quality rules whose limits adapt to each language and source.

Every text is measured; quantile sketches of the measures, one per language
and source, give upper limits, and a text beyond a limit is rejected.  A sketch
counts the texts in buckets of nearly equal values, so sketches merge by adding
counts: those of a language are the sums of its sources', those of new deliveries
can be added to old ones, and the same texts always give the same limits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_analytics.llm.common import documents, fresh, let, stored, words

#: Measures with an upper limit, and how far each limit lies above the upper
#: quartile at least, so that a source whose texts are all alike does not reject
#: a slightly different one.
MEASURES = {"marks_per_word": 0.1, "symbols_per_word": 0.1, "upper_share": 0.05, "repeat_share": 0.06, "dup_line_share": 0.1}

#: A limit is the upper quartile plus this many interquartile ranges, or plus
#: the measure's least margin if that is more.
SPREADS = 5.0

#: A source's quartiles are averaged with those of its whole language, which
#: weigh as much as this many texts of the source.
LANGUAGE_WEIGHT = 100

#: Values in one bucket of a sketch differ by this factor at most; all below
#: LEAST_VALUE share a bucket.
BUCKET_WIDTH = 1.02
LEAST_VALUE = 0.001

#: Words in the windows that count as repeated.
WINDOW = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _repeat_words(tokens: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more."""

    def covered(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda e, j: F.coalesce(F.get(s, j)["h"] == e["h"], F.lit(False))
            starts = F.transform(s, lambda e, j: F.when(same(e, j - 1) | same(e, j + 1), e["i"]))
            return F.sort_array(F.array_compact(starts))

        def total(starts: Column) -> Column:
            step = lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - x, F.lit(WINDOW)))
            return F.aggregate(F.transform(starts, step), F.lit(0).cast("long"), lambda a, b: a + b)

        return let(let(by_hash, repeated), total)

    window = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
    )
    distinct = lambda w: F.size(F.array_distinct(w)) == F.size(w)
    return let(
        F.transform(tokens, lambda w: F.xxhash64(w)),
        lambda h: F.when(F.size(h) <= WINDOW, F.lit(0).cast("long")).otherwise(
            let(window(h), lambda w: F.when(distinct(w), F.lit(0).cast("long")).otherwise(covered(w)))
        ),
    )


def measures(text: Column) -> Column:
    """The counts and shares of one text as a struct; a NULL text has no words."""
    text = F.coalesce(text, F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            only(r"#*$%&|<>").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            _repeat_words(w).alias("n_repeat_words"),
            only(r"!-/:-@\[-`{-~").alias("marks"),
            only(r"\p{Lu}").alias("upper"),
        ),
    )
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    return let(
        counts,
        lambda c: F.struct(
            c["n_words"].alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            c["lines"]["dup"].cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            ((c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])).alias("base_failed"),
            share(c["marks"], c["n_words"]).alias("marks_per_word"),
            share(c["n_symbols"], c["n_words"]).alias("symbols_per_word"),
            share(c["upper"], c["word_chars"]).alias("upper_share"),
            share(c["n_repeat_words"], c["n_words"]).alias("repeat_share"),
            # One repeated line says nothing about a text, however short.
            share(F.greatest(c["lines"]["dup"] - 1, F.lit(0)), c["lines"]["n"]).alias("dup_line_share"),
        ),
    )


def sketches(measured: DataFrame, column: str) -> DataFrame:
    """The sketches of each (lang, source): how many texts are in each ``bucket``
    of each ``measure``."""
    bucket = lambda x: F.when(x < LEAST_VALUE, F.lit(0)).otherwise(F.ceil(F.log(x / LEAST_VALUE) / math.log(BUCKET_WIDTH)) + 1)
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), bucket(F.col(column)[m]).cast("int").alias("bucket")) for m in MEASURES])
    rows = measured.select("lang", "source", F.explode(entries).alias("e")).select("lang", "source", "e.measure", "e.bucket")
    return rows.groupBy("lang", "source", "measure", "bucket").agg(F.count(F.lit(1)).alias("n"))


def quartiles(sketched: DataFrame, groups: list[str]) -> DataFrame:
    """``n``, ``low`` and ``high``, the texts and quartiles of each group and measure."""
    merged = sketched.groupBy(*groups, "measure", "bucket").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*groups, "measure")
    ranked = merged.withColumn("upto", F.sum("n").over(whole.orderBy("bucket"))).withColumn("total", F.sum("n").over(whole))
    first = lambda share: F.min(F.when(F.col("upto") >= share * F.col("total"), F.col("bucket")))
    value = lambda b: F.when(b == 0, F.lit(0.0)).otherwise(LEAST_VALUE * F.pow(F.lit(BUCKET_WIDTH), b - 1))
    return ranked.groupBy(*groups, "measure").agg(F.max("total").alias("n"), value(first(0.25)).alias("low"), value(first(0.75)).alias("high"))


def limits(sketched: DataFrame) -> DataFrame:
    """Upper limits (struct ``limits``) per (lang, source) from their sketches."""
    own = quartiles(sketched, ["lang", "source"]).alias("o")
    language = quartiles(sketched, ["lang"]).alias("w")
    both = own.join(language, F.col("o.lang").eqNullSafe(F.col("w.lang")) & (F.col("o.measure") == F.col("w.measure")))
    weighted = lambda c: (F.col("o.n") * F.col(f"o.{c}") + LANGUAGE_WEIGHT * F.col(f"w.{c}")) / (F.col("o.n") + LANGUAGE_WEIGHT)
    rows = both.select("o.lang", "o.source", "o.measure", weighted("low").alias("low"), weighted("high").alias("high"))

    def limit(measure: str) -> Column:
        value = F.col("high") + F.greatest(SPREADS * (F.col("high") - F.col("low")), F.lit(MEASURES[measure]))
        return F.max(F.when(F.col("measure") == measure, value)).alias(measure)

    return rows.groupBy("lang", "source").agg(*map(limit, MEASURES)).select(
        F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), F.struct(*MEASURES).alias("limits")
    )


def judge(docs: DataFrame, keep_text: bool = True) -> tuple[DataFrame, str, str]:
    """``docs`` with a struct of measures and a verdict; also their column names.

    ``docs`` needs ``text``, ``lang`` and ``source``; NULL languages and sources
    are groups of their own, repeated rows are judged alike, an empty table
    gives an empty result, and other columns pass through unchanged.
    """
    column = fresh(docs, "measures")
    measured = docs.withColumn(column, measures(F.col("text")))
    verdict = fresh(measured, "kept")
    measured = stored(measured if keep_text else measured.drop("text"), "quality-measures")
    bounds = stored(limits(sketches(measured, column)).coalesce(1), "quality-limits")
    base = measured.alias("d").join(
        bounds.alias("l"),
        F.col("d.lang").eqNullSafe(F.col("l.limit_lang")) & F.col("d.source").eqNullSafe(F.col("l.limit_source")),
    )
    own = F.col(f"d.{column}")
    within = reduce(lambda a, b: a & b, [own[m] <= F.col("l.limits")[m] for m in MEASURES])
    return base.select("d.*", (~own["base_failed"] & within).alias(verdict)), column, verdict


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the same columns."""
    judged, _, verdict = judge(docs)
    return judged.filter(F.col(verdict)).select(docs.columns)


def quality_job(spark: SparkSession, path: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged, column, verdict = judge(documents(spark, path).select("doc_id", "text", "lang", "source"), keep_text=False)
    named = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *[F.col(column)[c].alias(c) for c in named], F.col(verdict).alias("kept"))
