"""Document fingerprints that add up.

A fingerprint is the sum, modulo powers of two, of a wide vector per paragraph
(line), so it does not depend on the order of paragraphs, and a paragraph can be
added or removed without the rest of the text.  The first lanes hold
independent hashes of whole paragraphs and tell whether two texts have equal
paragraphs; the others count hashed word pairs with random signs, and their
cosine estimates how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_analytics.llm.common import documents, let, stored, words

#: Lanes of paragraph hashes, each modulo 2**32.
EQUAL_LANES = 8

#: Lanes of signed word-pair counts, each modulo 2**32.
ALIKE_LANES = 64

MODULUS = 1 << 32

#: Documents that are ordered together when texts are chained by id.
CHAIN_ROWS = 4096
MAX_CHAIN_BUCKETS = 1 << 16


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``sums``, the vector of each row's ``text``.

    ``keys`` must tell rows apart (rows with equal keys are summed together);
    a NULL text counts as an empty one, which is a single empty paragraph.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lane = lambda i: F.aggregate(
        F.split(text, "\n"), F.lit(0).cast("long"), lambda a, p: (a + F.pmod(F.xxhash64(F.lit(i), p), F.lit(MODULUS))) % MODULUS
    )
    # Line ends are words here, so no pair spans two paragraphs.
    marked = words(F.concat(F.lit("\x1f "), F.regexp_replace(text, "\n", " \x1f "), F.lit(" \x1f")))
    pairs = let(marked, lambda w: F.transform(F.slice(w, 1, F.size(w) - 1), lambda x, i: F.xxhash64(x, F.get(w, i + 1))))
    hashed = texts.select(*keys, F.array(*map(lane, range(EQUAL_LANES))).alias("equal"), pairs.alias("pairs"))
    rows = hashed.select(*keys, "equal", F.explode_outer("pairs").alias("h"))
    sign = F.when(F.col("h").bitwiseAND(ALIKE_LANES) == 0, 1).otherwise(-1)
    counts = [
        F.sum(F.when(F.col("h").bitwiseAND(ALIKE_LANES - 1) == i, sign).otherwise(0)).alias(f"s{i}") for i in range(ALIKE_LANES)
    ]
    summed = rows.groupBy(*keys, "equal").agg(*counts)
    alike = F.array(*[F.pmod(F.col(f"s{i}"), F.lit(MODULUS)) for i in range(ALIKE_LANES)])
    return summed.select(*keys, F.concat("equal", alike).alias("sums"))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: (x + y) % MODULUS)


def remove(a: Column, b: Column) -> Column:
    """The fingerprint ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def digest(sums: Column) -> Column:
    """A fingerprint as hexadecimal text, 8 digits a lane."""
    return F.lower(F.array_join(F.transform(sums, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: 1 for equal fingerprints, else the cosine of the word-pair lanes."""
    signed = lambda v: F.transform(
        F.slice(v, EQUAL_LANES + 1, ALIKE_LANES), lambda x: F.when(x >= MODULUS // 2, x - MODULUS).otherwise(x).cast("double")
    )
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, z: s + z)
    norms = F.sqrt(dot(signed(a), signed(a)) * dot(signed(b), signed(b)))
    cosine = F.coalesce(dot(signed(a), signed(b)) / F.nullif(norms, F.lit(0.0)), F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next lower doc_id
    (after the lowest, of the highest); NULL ids come last, NULL texts are empty.

    Rows are ordered within ranges of ids, and a range's last row takes the
    first text of the next range, so no task orders the whole table.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = min(MAX_CHAIN_BUCKETS, docs.count() // CHAIN_ROWS + 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10 * n)).first()[0] or []
    bounds = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))] or [F.lit(1)])
    # Binary search: how many bounds lie at or below the id.
    found = F.aggregate(steps, F.lit(0), lambda i, s: F.when(F.get(bounds, i + s - 1) <= F.col("doc_id"), i + s).otherwise(i))
    docs = docs.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(found))
    firsts = docs.groupBy("range").agg(F.max("doc_id").alias("doc_id")).coalesce(1)
    heads = (
        docs.alias("d")
        .join(stored(firsts, "range-heads").alias("f"), (F.col("d.range") == F.col("f.range")) & F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")))
        .groupBy("d.range")
        .agg(F.max("text").alias("text"))
    )
    order = Window.orderBy(F.desc("range"))  # one short row per range
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = heads.select("range", F.coalesce(F.lead("text").over(order), F.first("text").over(everywhere)).alias("head"))
    within = Window.partitionBy("range").orderBy(F.desc("doc_id"), F.desc("text"))
    chained = docs.select("*", F.lead("text").over(within).alias("next_text"), F.row_number().over(within).alias("place"))
    return chained.join(stored(following, "next-heads"), "range").select(
        "range", "place", "doc_id", "text", F.coalesce("next_text", "head").alias("next_text")
    )


def fingerprints_job(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprints of every document, and of its text after the last third was
    overwritten with the beginning of the next document, with their likeness."""
    n, text = F.char_length("text"), F.col("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), n - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    three = with_next_text(documents(spark, path)).select(
        "range", "place", "doc_id", n.cast("long").alias("n_chars"), F.explode(F.array(
            F.struct(F.lit(0).alias("kind"), text.alias("text")),
            F.struct(F.lit(1).alias("kind"), edited.alias("text")),
            F.struct(F.lit(2).alias("kind"), F.col("next_text").alias("text")),
        )).alias("t"),
    ).select("range", "place", "doc_id", "n_chars", "t.*")
    keys = ["range", "place", "doc_id", "n_chars", "kind", "sha256"]
    marks = fingerprints(three.withColumn("sha256", F.when(F.col("kind") == 1, F.sha2("text", 256))), keys)
    of = lambda kind, column: F.max(F.when(F.col("kind") == kind, F.col(column)))
    return marks.groupBy("range", "place", "doc_id", "n_chars").agg(
        of(1, "sha256").alias("edited_sha256"), of(0, "sums").alias("own"), of(1, "sums").alias("edited"), of(2, "sums").alias("next")
    ).select(
        "doc_id", "n_chars", "edited_sha256", digest(F.col("own")).alias("fingerprint"), digest(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
