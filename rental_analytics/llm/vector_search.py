"""Exact nearest vectors with a bit-sliced index.

Components are integers.  For each component and each binary digit, the index
keeps a bitmap over the rows of a block.  A query's inner products with all rows
are added up on bitmaps, 64 rows to a machine word, as a number per row that is
itself spread over bitmaps.  The best rows are then found from its highest digit
down; rows that stay equal to the last digit are told apart by their ids.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_analytics.llm.common import stored

#: Rows a block of the index holds, on average.
BLOCK_ROWS = 1 << 14

#: Queries one task compares with a block at most, on average.
PART_QUERIES = 1 << 16

#: Tasks to aim for with few rows, for each core of the session.
TASKS_PER_CORE = 3


def quantised(vector: Column, levels: int = 256) -> Column:
    """Each component multiplied by ``levels`` and rounded down; NULL for a vector
    that is NULL or has a component that is NULL or not finite."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(vector, usable), F.transform(vector, lambda x: F.floor(levels * x.cast("double"))))


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as rows, shorter ones filled with zeros."""
    lists = lists.combine_chunks()
    lengths, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _sliced(rows: pa.Table) -> pa.Table:
    """A block's rows, ordered by id, as one row of bitmaps."""
    rows = rows.sort_by("id")
    vectors = _matrix(rows["vector"])
    low = int(vectors.min(initial=0))
    digits = max(1, int(vectors.max(initial=0) - low).bit_length())
    words = -(-len(vectors) // 64)
    offsets = np.zeros((vectors.shape[1], words * 64), np.uint64)
    offsets[:, : len(vectors)] = (vectors.T - low).astype(np.uint64)
    slices = np.stack([np.packbits((offsets >> np.uint64(d)).astype(np.uint8) & 1, axis=1, bitorder="little") for d in range(digits)], axis=1)
    columns = {"block": rows["block"][:1], "low": [low], "digits": pa.array([digits], pa.int32()), "ids": [rows["id"].to_pylist()], "slices": [slices.tobytes()]}
    return pa.table(columns)


def index(vectors: DataFrame) -> DataFrame:
    """The bit-sliced index of ``vectors`` (``id``, ``vector``: integers), one row per block.

    Rows with a NULL id or vector are left out; rows that share an id are one
    row, the greatest vector.  Missing components of shorter vectors are zero.
    """
    rows = vectors.filter("id IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(F.max("vector").alias("vector"))
    rows = stored(rows, "vectors")
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    placed = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.col("id").cast("long"), F.col("vector").cast("array<long>"))
    return placed.groupBy("block").applyInArrow(_sliced, "block long, low long, digits int, ids array<long>, slices binary")


class Block:
    """A row of the index, with the complement of each bitmap for negative factors."""

    def __init__(self, row: dict):
        self.ids = np.array(row["ids"], np.int64)
        self.low, self.digits = row["low"], row["digits"]
        words = -(-len(self.ids) // 64)
        dimensions = len(row["slices"]) // (8 * self.digits * words)
        self.slices = np.frombuffer(row["slices"], np.uint8).view(np.uint64).reshape(dimensions, self.digits, words)
        self.inverse = ~self.slices
        self.rows = np.packbits(np.arange(words * 64) < len(self.ids), bitorder="little").view(np.uint64)

    def products(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Inner products with all rows as bitmaps, lowest digit first, and what to add to them."""
        factors = [abs(int(q)) for q in query[: len(self.slices)]]
        signed = [self.inverse[i] if q < 0 else self.slices[i] for i, q in enumerate(query[: len(self.slices)])]
        top = (1 << self.digits) - 1
        places = max(1, (sum(factors) * top).bit_length(), self.digits + 1)
        # The total is kept as a sum and its carries, each one bitmap per digit.
        shape = (places + 1, self.slices.shape[2])
        total, carry, free, free_carry = (np.zeros(shape, np.uint64) for _ in range(4))
        part = np.empty((self.digits, shape[1]), np.uint64)
        for digit in reversed(range(max(factors, default=0).bit_length())):
            for number in (total, carry):
                number[1:] = number[:-1].copy()
                number[0] = 0
            for factor, value in zip(factors, signed, strict=True):
                if factor >> digit & 1:
                    np.bitwise_xor(total, carry, out=free)
                    np.bitwise_and(total[:-1], carry[:-1], out=free_carry[1:])
                    low, carried = free[: self.digits], free_carry[1 : self.digits + 1]
                    np.bitwise_and(low, value, out=part)
                    np.bitwise_or(carried, part, out=carried)
                    np.bitwise_xor(low, value, out=low)
                    total, carry, free, free_carry = free, free_carry, total, carry
        over = np.zeros(shape[1], np.uint64)
        for place in range(places):
            a, b = total[place], carry[place]
            either = a ^ b
            total[place], over = either ^ over, a & b | either & over
        shift = self.low * int(query[: len(self.slices)].sum()) - top * sum(f for f, q in zip(factors, query, strict=False) if q < 0)
        return total[:places], shift

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Ids and inner products of the ``k`` best rows other than the query's own."""
        products, shift = self.products(query)
        open_rows, chosen = self.rows.copy(), np.zeros_like(self.rows)
        own = np.searchsorted(self.ids, query_id)
        if own < len(self.ids) and self.ids[own] == query_id:
            open_rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        for place in reversed(products):
            ahead = open_rows & place
            n = int(np.bitwise_count(chosen | ahead).sum())
            if n > k:
                open_rows = ahead
            else:
                chosen |= ahead
                open_rows &= ~place
                if n == k:
                    break
        at = self._positions(chosen)
        if len(at) < k:  # what is left open has equal products: smaller ids first
            at = np.concatenate((at, self._positions(open_rows)[: k - len(at)]))
        digits = products[:, at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1)
        return [(int(self.ids[row]), sum(int(d) << p for p, d in enumerate(digits[:, n])) + shift) for n, row in enumerate(at)]

    @staticmethod
    def _positions(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def search(found: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of the index ``found`` with the highest inner products for
    each of the ``queries`` (``id``, ``vector``): ``query_id``, ``rank``, ``id``, ``score``.

    A row is no answer to a query with its own id.  Equal scores are ranked by
    ascending id; queries that share an id are one, those without an id or a
    vector have no answers.  Every block is compared with every query, many
    queries at a time; scores must fit 64 bits.
    """
    session = found.sparkSession
    found = stored(found, "vector-index")
    queries = stored(queries.filter("id IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(F.max("vector").alias("vector")), "vector-queries")
    blocks, n = found.agg(F.max("block")).first()[0], queries.count()
    blocks = 0 if blocks is None else blocks + 1
    spread = math.ceil(TASKS_PER_CORE * session.sparkContext.defaultParallelism / max(1, blocks))
    parts = max(1, math.ceil(n / PART_QUERIES), min(spread, n))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    left = found.withColumn("part", every(parts))
    right = queries.select(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), F.col("id").cast("long"), F.col("vector").cast("array<long>"))
    right = right.withColumn("block", every(blocks)) if blocks else right.withColumn("block", F.lit(0).cast("long"))

    def compare(block: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if block.num_rows and asked.num_rows:
            row = Block(block.to_pylist()[0])
            for query_id, query in zip(asked["id"].to_pylist(), _matrix(asked["vector"]), strict=True):
                rows += [(query_id, *answer) for answer in row.best(query_id, query, k)]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), [pa.array(c, pa.int64()) for c in columns], strict=True)))

    answers = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(compare, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors_job(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by integer inner product."""
    rows = spark.read.parquet(f"{path}/embeddings.parquet").select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return search(index(rows), rows.filter("id % 50 = 0"), 5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
