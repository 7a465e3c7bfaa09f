"""Ranked lexical search with range-maximum tables over posting lists.

Documents are dealt into shards.  In a shard, each term's posting list holds the
documents with the term, in order, and the term's impact on their scores.  A
sparse table over the lists gives the highest impact of a term in any interval of
documents, so the sum over a query's terms bounds every score in the interval.
Intervals are taken best bound first: the document with the highest impact is
scored, the rest splits around it, and the search ends when no interval left can
reach the results.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_analytics.llm.common import documents, map_blocks, stored

#: Digits, ASCII letters (as lower case) and bytes of other characters make terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Documents a shard holds, on average.
SHARD_DOCS = 1 << 13

#: Intervals split at a time.
WAVE = 64


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order; none for NULL."""
    return (text or "").encode().translate(TERM_BYTES).split(b" ")


def term_counts(rows: DataFrame, key: str) -> DataFrame:
    """Per row with a ``key``: ``key``, ``n`` (terms with repeats), ``terms``, ``times``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, ends, found, times = [], [0], [], []
        for text in batch.column("text"):
            counts = Counter(terms(text.as_py()))
            del counts[b""]
            sizes.append(counts.total())
            found += counts
            times += counts.values()
            ends.append(len(found))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), v) for v in (pa.array(found, pa.binary()).cast(pa.string()), pa.array(times, pa.int32()))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=[key, "n", "terms", "times"])

    rows = rows.filter(F.col(key).isNotNull()).select(F.col(key).cast("long"), "text")
    return map_blocks(rows, run, f"{key} long, n long, terms array<string>, times array<int>")


def forward_index(docs: DataFrame) -> DataFrame:
    """The terms of every document, stored; ``row`` tells rows with one doc_id apart."""
    return stored(term_counts(docs, "doc_id").withColumn("row", F.monotonically_increasing_id()), "forward-index")


class Postings:
    """The posting lists of a shard in one array, and the sparse table over it.

    ``term``, ``doc`` (positions in the shard) and ``impact`` belong together.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_docs: int):
        key = term * n_docs + doc
        order = np.argsort(key)
        self.n_docs, self.key, self.doc = n_docs, key[order], doc[order].astype(np.int32)
        # One more entry, without impact, stands for terms that an interval lacks.
        self.impact = np.append(impact[order], 0)
        self.highest = [np.arange(len(key), dtype=np.int32)]
        longest = int(np.bincount(term).max(initial=1))
        for level in range(1, longest.bit_length()):
            below, half = self.highest[-1], 1 << level - 1
            left, right = below[:-half], below[half:]
            table = np.arange(len(key), dtype=np.int32)
            table[: len(left)] = np.where(self.impact[right] > self.impact[left], right, left)
            self.highest.append(table)
        self.highest = np.stack(self.highest)

    def peaks(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Per interval (row) and query term, the entry of highest impact."""
        start = np.searchsorted(self.key, query * self.n_docs + low[:, None])
        end = np.searchsorted(self.key, query * self.n_docs + high[:, None])
        length = end - start
        level = np.frexp(np.maximum(length, 1))[1] - 1
        start = np.minimum(start, len(self.key) - 1)
        left, right = self.highest[level, start], self.highest[level, np.maximum(end - (1 << level), 0)]
        best = np.where(self.impact[right] > self.impact[left], right, left)
        return np.where(length > 0, best, len(self.key))

    def scores(self, query: np.ndarray, times: np.ndarray, docs: np.ndarray) -> np.ndarray:
        wanted = query * self.n_docs + docs[:, None]
        at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
        return (np.where(self.key[at] == wanted, self.impact[at], 0) * times).sum(axis=1)

    def search(self, query: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best documents; the first of equal ones."""
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        low, high = np.array([0]), np.array([self.n_docs])
        waiting = [np.empty(0, np.int64)] * 4
        while True:
            peaks = self.peaks(query, low, high)
            parts = self.impact[peaks] * times
            split = self.doc[np.minimum(peaks[np.arange(len(low)), parts.argmax(axis=1)], len(self.doc) - 1)]
            waiting = [np.concatenate(pair) for pair in zip(waiting, (low, high, split, parts.sum(axis=1)), strict=True)]
            bound = waiting[3]
            # An interval can add a result with a higher score, or an equal one further ahead.
            least, last = (scores[-1], docs[-1]) if len(docs) == k else (0, -1)
            waiting = [w[(bound > least) | (bound == least) & (waiting[0] < last)] for w in waiting]
            if not len(waiting[0]):
                return docs, scores
            chosen = np.zeros(len(waiting[0]), bool)
            chosen[np.argpartition(-waiting[3], WAVE)[:WAVE] if len(chosen) > WAVE else slice(None)] = True
            low, high, split, _ = (w[chosen] for w in waiting)
            waiting = [w[~chosen] for w in waiting]
            docs, scores = np.concatenate((docs, split)), np.concatenate((scores, self.scores(query, times, split)))
            order = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[order], scores[order]
            low, high = np.concatenate((low, split + 1)), np.concatenate((split, high))
            low, high = low[low < high], high[low < high]
            if not len(low):
                low, high = np.array([0]), np.array([0])


def _weighted(found: DataFrame, hits: DataFrame) -> DataFrame:
    """Impacts of the ``hits``: rarer terms weigh more, repeats add less and less,
    and less in long documents.  All but the logarithm is integer arithmetic."""
    n_docs, length = found.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # Stored, so that Spark knows its size and need not gather a frequent term's hits.
    holders = stored(hits.groupBy("term_id").agg(F.count(F.lit(1)).alias("df")), "document-counts")
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    norm = F.expr(f"75 + (25 * n * {n_docs}L) div {max(1, length)}L")
    saturated = F.expr("(1000000000L * times) div (1000 * times + 12 * norm)")
    return hits.join(holders.select("term_id", weight.alias("w")), "term_id").withColumn("norm", norm).withColumn("impact", F.col("w") * saturated)


def search(found: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of a :func:`forward_index` for each of the
    ``queries`` (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    Only documents with a score above 0 are returned; equal scores are ranked by
    ascending doc_id.  Documents without an id are not in the index, rows that
    share one are documents of their own.  Queries that share an id are one, the
    smallest text; those that are NULL, empty or unknown to all documents have no
    results.  Every shard is searched for every query.
    """
    queries = queries.groupBy("item_id").agg(F.min("text").alias("text"))
    asked = term_counts(queries, "item_id").select("item_id", F.explode(F.arrays_zip("terms", "times")).alias("x")).select("item_id", "x.terms", "x.times")
    asked = stored(asked, "query-terms")
    vocabulary = stored(asked.select("terms").distinct().withColumn("term_id", F.monotonically_increasing_id()), "query-vocabulary")
    hits = found.select("row", "doc_id", "n", F.explode(F.arrays_zip("terms", "times")).alias("x")).select("row", "doc_id", "n", "x.terms", "x.times")
    hits = stored(hits.join(vocabulary, "terms").drop("terms"), "postings")
    shards = max(1, math.ceil(found.count() / SHARD_DOCS))
    postings = _weighted(found, hits).select(F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"), "row", "doc_id", "term_id", "impact")
    wanted = asked.join(vocabulary, "terms").select("item_id", "term_id", "times")
    wanted = wanted.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def run(held: pa.Table, asked: pa.Table) -> pa.Table:
        results = []
        if held.num_rows and asked.num_rows:
            rows, first, place = np.unique(held["row"].to_numpy(), return_index=True, return_inverse=True)
            ids = held["doc_id"].to_numpy()[first]
            order = np.lexsort((rows, ids))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            known, term = np.unique(held["term_id"].to_numpy(), return_inverse=True)
            lists = Postings(term, rank[place], held["impact"].to_numpy(), len(ids))
            item, wanted, times = (asked.sort_by("item_id")[c].to_numpy() for c in ("item_id", "term_id", "times"))
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            here = known[at] == wanted
            item, at, times = item[here], at[here], times[here]
            starts = np.flatnonzero(np.diff(item, prepend=item[:1] - 1)) if len(item) else []
            for start, end in zip(starts, [*starts[1:], len(item)], strict=True):
                docs, scores = lists.search(at[start:end], times[start:end].astype(np.int64), k)
                results.append((np.full(len(docs), item[start]), ids[order][docs], scores))
        columns = [np.concatenate(c) for c in zip(*results, strict=True)] if results else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("item_id", "doc_id", "score"), columns, strict=True)))

    best = postings.groupBy("shard").cogroup(wanted.groupBy("shard")).applyInArrow(run, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search_job(spark: SparkSession, path: str) -> DataFrame:
    """The 20 documents most like each benchmark item."""
    return search(forward_index(documents(spark, path)), spark.read.parquet(f"{path}/benchmark.parquet"), 20)
