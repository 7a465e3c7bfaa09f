"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of band values, LEFT and RIGHT, are computed per text, and
every pair of one from each is a table key: 20 bands of 3 hashes give 100 keys
of 6, for which separate bands would take 600 hashes.  A lower similarity takes
more bands, so that equally few links are missed.  Texts that share a key are
candidates; a link needs a Jaccard similarity of whole shingle sets.

Groups may hold a large part of all documents, so candidates are not paired off
at once: equal sets are one node; texts too many of whose shingles occur nowhere
else cannot have a partner and leave; the others are first compared with a
typical text, the hub of their key.  Of the texts still in different components
after that, only those are compared that differ from their hub in the same way.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.llm.common import documents, fresh, map_blocks, stored, words
from rental_analytics.llm.shingles import Shingler, minhash, seeds

#: Hashes in each band value.
BAND_HASHES = 3

#: Greatest probability that a pair just similar enough shares no band value of
#: one collection; it misses all keys with at most twice that.
MISS = 0.0001

#: Least similarity of a link, in percent, unless another is asked for.
SIMILARITY = 85


def band_count(similarity: int) -> int:
    """Band values in each collection that keep to MISS: 10 for 85 percent, 13 for 80."""
    return 1 if similarity >= 100 else math.ceil(math.log(MISS) / math.log(1 - (similarity / 100) ** BAND_HASHES))


def signatures(docs: DataFrame, n_bands: int) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): the size and digest of its
    shingle set, and its band values, ``n_bands`` LEFT ones first."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingler, family = Shingler(), seeds(2 * n_bands * BAND_HASHES)
        sizes, digests, bands = [], [], []
        for text in batch.column("text"):
            hashes = shingler.hashes(text.as_py())
            sizes.append(len(hashes))
            low = minhash(hashes, family) if len(hashes) else np.empty(0, np.uint64)
            spread = seeds(BAND_HASHES)
            bands.append((low.reshape(-1, BAND_HASHES) * spread).sum(axis=1, dtype=np.uint64).view(np.int64))
            odd = (hashes ^ (hashes >> np.uint64(29))) * spread[0]
            digests.append(hashes.sum(dtype=np.uint64).tobytes() + odd.sum(dtype=np.uint64).tobytes())
        lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, bands)]).astype(np.int32), np.concatenate([*bands, np.empty(0, np.int64)]))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists], names=["doc_id", "n", "digest", "bands"]
        )

    return map_blocks(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, n long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingler = Shingler()
        sets = [shingler.hashes(text.as_py()).view(np.int64) for text in batch.column("text")]
        lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate([*sets, np.empty(0, np.int64)]))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "shingles"])

    return map_blocks(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, shingles array<long>")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable over ``links`` (``a``, ``b``).

    Alternates two steps that keep components whole: every node passes its
    smallest neighbour on to the larger ones, then to the smaller ones, until
    all links point at roots.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        sums = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not sums[0] or sums == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = sums
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upward = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = upward.groupBy("a").agg(F.min("b").alias("low"))
        downward = upward.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(downward.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) with ``set_a`` and ``set_b``, their whole sets."""
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _typical(sets: DataFrame, similarity: int) -> DataFrame:
    """Texts that may have a partner, with the share of shingles nobody else has."""
    single = sets.select("doc_id", F.explode_outer("shingles").alias("h")).groupBy("h").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"))
    own = single.filter("n = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))
    size = F.size("shingles")
    counted = sets.select("doc_id", size.alias("n")).join(own, "doc_id", "left").fillna(0, ["own"])
    return counted.filter(f"100 * (n - own) >= {similarity} * n").select("doc_id", "n", "own")


def _hub_pairs(keys: DataFrame, alive: DataFrame) -> DataFrame:
    """Each text (``b``) with the hubs (``a``) of its keys.

    A key's hub is the most typical text that shares a key with one of its texts,
    so that a group of similar texts has few hubs, however many keys it has."""
    typical = F.struct((F.col("own") / F.col("n")).alias("share"), F.col("doc_id").alias("a"))
    hubs = keys.join(alive, "doc_id").groupBy("key").agg(F.min(typical).alias("hub"))
    best = keys.join(hubs, "key").groupBy("doc_id").agg(F.min("hub").alias("hub"))
    hubs = keys.join(best, "doc_id").groupBy("key").agg(F.min("hub")["a"].alias("a"))
    return keys.join(hubs, "key").filter("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()


def _apart(compared: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs that may be similar among texts of one hub but different ``root``.

    Let a text lack m of its hub's h shingles and have d others.  It is similar to
    the hub if its ``distance``, 100 m + similarity d, is at most ``slack``,
    (100 - similarity) h.  Two texts that agree in s of these differences are
    similar if (100 + similarity) s is at least both distances less the slack.
    Only one of them can be near the hub, so they agree in a large part of the
    differences of either, and in one of the rarest of these if differences are
    taken in a fixed order, rarest first.
    """
    roots = compared.groupBy("a").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    pairs = _with_sets(compared.join(roots, "a", "left_semi"), sets)
    unlike = F.concat(F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a"))
    text = ["a", "b", "distance", "slack", "root"]
    each = stored(pairs.select(*text, F.explode(unlike).alias("h")), "differences")
    held = each.groupBy("a", "h").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    ordered = each.join(held.filter("low < high"), ["a", "h"]).groupBy(text).agg(F.array_sort(F.collect_list(F.struct("n", "h"))).alias("all"))
    # ``most`` is what a text can agree in if this difference is the first it shares.
    weight = 100 + similarity
    ranked = ordered.select(*text, F.size("all").alias("size"), F.posexplode("all").alias("i", "item"))
    ranked = ranked.select(*text, F.col("item.h").alias("h"), (weight * (F.col("size") - F.col("i"))).alias("most"))
    ranked = stored(ranked.filter("most > distance - if(distance > slack, slack, 0)"), "rare-differences")
    x, y = ranked.filter("distance > slack").alias("x"), ranked.filter("most > distance").alias("y")
    once = "(y.distance <= y.slack OR x.b < y.b)"
    fits = f"x.root <> y.root AND {once} AND least(x.most, y.most) >= x.distance + y.distance - x.slack"
    found = x.join(y, (F.col("x.a") == F.col("y.a")) & (F.col("x.h") == F.col("y.h")) & F.expr(fits))
    return found.select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()


def duplicate_links(docs: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """Links that connect the similar texts among ``nodes`` (signatures of
    distinct shingle sets); ``docs`` has their texts."""
    n_bands = band_count(similarity)
    bands = nodes.select("doc_id", F.posexplode("bands").alias("i", "v"))
    shared = bands.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    bands = stored(bands.join(shared, ["i", "v"], "left_semi"), "shared-bands")
    left = bands.filter(f"i < {n_bands}").select("doc_id", F.col("i").alias("l"), F.col("v").alias("u"))
    right = bands.filter(f"i >= {n_bands}").select("doc_id", F.col("i").alias("r"), "v")
    keys = left.join(right, "doc_id").select("doc_id", F.xxhash64("l", "u", "r", "v").alias("key"))
    common = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    keys = stored(keys.join(common, "key", "left_semi"), "candidate-keys")

    sets = stored(shingle_sets(docs.join(stored(keys.select("doc_id").distinct(), "candidates"), "doc_id", "left_semi")), "shingle-sets")
    sets = sets.dropDuplicates(["doc_id"])
    alive = stored(_typical(sets, similarity), "typical")
    sets = sets.join(alive, "doc_id", "left_semi")
    keys = keys.join(alive, "doc_id", "left_semi")

    both = F.size(F.array_intersect("set_a", "set_b"))
    distance = 100 * (F.size("set_a") - both) + similarity * (F.size("set_b") - both)
    compared = _with_sets(_hub_pairs(keys, alive), sets)
    compared = stored(compared.select("a", "b", distance.alias("distance"), ((100 - similarity) * F.size("set_a")).alias("slack")), "hub-distances")
    links = compared.filter("distance <= slack").select("a", "b")

    roots = components(links)
    compared = compared.join(roots, F.col("b") == F.col("node"), "left").select(*compared.columns, F.coalesce("root", "b").alias("root"))
    rest = _with_sets(_apart(compared, sets, similarity), sets)
    either = F.size("set_a") + F.size("set_b") - both
    return links.union(rest.filter(100 * both >= similarity * either).select("a", "b"))


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Texts whose shingle sets are similar by ``similarity`` percent are linked.
    ``component_id`` is the smallest doc_id reachable over links; only that
    document is kept.  NULL, empty and wordless texts are linked with nothing.
    Rows that share a doc_id are one document; a row without a doc_id is never
    linked and always kept.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(signatures(docs, band_count(similarity)), "signatures")
    worded = rows.filter("n > 0 AND doc_id IS NOT NULL")
    classes = stored(worded.groupBy("digest", "n").agg(F.min("doc_id").alias("first")), "equal-sets")
    nodes = worded.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nodes = stored(nodes, "distinct-sets")
    same = worded.join(classes, ["digest", "n"]).filter("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    roots = components(duplicate_links(docs, nodes, similarity).union(same))
    component = F.coalesce("root", "doc_id")
    return rows.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group, and the same columns.

    A doc_id delivered more than once keeps one of its rows.  Of rows without a
    doc_id, one of those with the same words stays, and all without words."""
    dropped = stored(near_duplicates(docs, similarity).filter("NOT kept").select("doc_id").distinct(), "dropped")
    repeated = stored(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    once = docs.filter("doc_id IS NOT NULL").join(dropped.union(repeated), "doc_id", "left_anti")
    more = docs.filter("doc_id IS NULL").union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns)).join(dropped, "doc_id", "left_anti")
    said = F.array_join(words(F.translate("text", ascii_uppercase, ascii_lowercase)), " ")
    unlike = F.when(said == "", F.concat(F.lit("#"), F.monotonically_increasing_id()))
    key = fresh(docs, "key")
    more = more.withColumn(key, F.coalesce(F.col("doc_id").cast("string"), unlike, F.concat(F.lit(" "), said))).dropDuplicates([key])
    return once.select(docs.columns).union(more.select(docs.columns))


def near_duplicates_job(spark: SparkSession, path: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, path))
