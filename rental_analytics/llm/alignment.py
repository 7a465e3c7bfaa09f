"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizations end at rising byte offsets of one text.  Wherever both end at
the same offset, a group of tokens is complete.  Tokenizers mostly agree, so
groups are found along diagonals: from one common end, the two lists of ends are
compared at their present distance in runs that double in length, and whole runs
of one-to-one groups are jumped.  Only where the lists differ are tokens walked
one by one, up to the next common end, which sets the new distance.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from rental_analytics.llm.common import documents, int_lists, stored, widened, with_blocks
from rental_analytics.llm.tokens import read_model

#: How a byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ends compared in the first step of a run.
FIRST_RUN = 8


class ByteLevel:
    """A byte-level BPE vocabulary in the JSON form: token ids, and bytes of each id."""

    def __init__(self, model: bytes):
        spec = json.loads(model)
        special = {token["id"] for token in spec["added_tokens"]}
        vocabulary = {token: i for token, i in spec["model"]["vocab"].items() if i not in special}
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(shown[c] for c in token): i for token, i in vocabulary.items()}
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        order = [vocabulary[m.replace(" ", "")] for m in merges]
        if order != sorted(order):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self.size = max(ranks.values()) + 1
        self.width = np.zeros(self.size, np.int32)
        for token, i in ranks.items():
            self.width[i] = len(token)
        self._library = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._library.encode_ordinary(text)

    def joined(self, ids: list[int]) -> bytes:
        return self._library.decode_bytes(ids)


class Pieces:
    """A SentencePiece model: token ids, and bytes of each id with blanks as spaces."""

    def __init__(self, model: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = sentencepiece_model_pb2.ModelProto.FromString(model).pieces
        self._bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode() for p in pieces]
        self.size = len(pieces)
        self.width = np.array([len(b) for b in self._bytes], np.int32)

    def encode(self, text: str) -> list[int]:
        return self._library.encode(text)

    def joined(self, ids: list[int]) -> bytes:
        return b"".join([self._bytes[i] for i in ids])


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values they share; both are rising
    and have the same last value."""
    raw_a, raw_b = a.astype("<u4").tobytes(), b.astype("<u4").tobytes()
    ends_a, ends_b = memoryview(raw_a).cast("I"), memoryview(raw_b).cast("I")
    i = j = 0
    first_a, first_b, lengths = [], [], []
    while i < len(ends_a):
        x, y = ends_a[i], ends_b[j]
        while x != y:
            if x < y:
                i += 1
                x = ends_a[i]
            else:
                j += 1
                y = ends_b[j]
        at, other, step = 4 * i + 4, 4 * j + 4, 4 * FIRST_RUN
        while (run := raw_a[at : at + step]) == (against := raw_b[other : other + step]) and run:
            at, other, step = at + step, other + step, 2 * step
        # The lowest bit that differs lies in the first end that differs.
        differing = int.from_bytes(run, "little") ^ int.from_bytes(against, "little")
        same = ((differing & -differing).bit_length() - 1) // 32 if differing else 0
        first_a.append(i)
        first_b.append(j)
        lengths.append(min(at // 4 + same, len(ends_a)) - i)
        i, j = i + lengths[-1], j + lengths[-1]
    lengths = np.array(lengths, np.int64)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(np.array(first_a, np.int64), lengths) + within, np.repeat(np.array(first_b, np.int64), lengths) + within


class Aligned(NamedTuple):
    """Token ids and byte ends of both sides, and the last token of each group."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


NOTHING = Aligned(*[np.empty(0, np.int64)] * 6)


def aligned(text: str | None, left: ByteLevel, right: Pieces) -> Aligned:
    """The alignment of a text, before which the left side is given a space, as
    the right side adds one.  A text that is NULL or empty, or that either side
    does not give back byte for byte, has no tokens."""
    if not text:
        return NOTHING
    spaced = " " + text
    a, b, whole = left.encode(spaced), right.encode(text), spaced.encode()
    if left.joined(a) != whole or right.joined(b) != whole:
        return NOTHING
    a, b = np.fromiter(a, np.int64, len(a)), np.fromiter(b, np.int64, len(b))
    ends_a, ends_b = np.cumsum(left.width[a]), np.cumsum(right.width[b])
    return Aligned(a, b, ends_a, ends_b, *common_ends(ends_a, ends_b))


def links(found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both token lists of all pairs that share bytes.

    Neighbouring ends enclose the bytes of one pair, so there is a pair for each
    common end and one for each end inside a group."""
    inner_a, inner_b = np.ones(len(found.a), bool), np.ones(len(found.b), bool)
    inner_a[found.last_a], inner_b[found.last_b] = False, False
    inner_a, inner_b = np.flatnonzero(inner_a), np.flatnonzero(inner_b)
    return (
        np.concatenate((found.last_a, inner_a, np.searchsorted(found.ends_a, found.ends_b[inner_b]))),
        np.concatenate((found.last_b, np.searchsorted(found.ends_b, found.ends_a[inner_a]), inner_b)),
    )


class GroupText:
    """Groups as text: ids joined by commas, the sides by a bar, groups by semicolons."""

    def __init__(self, size_a: int, size_b: int):
        shown = [f"{i}{mark}".encode() for size, marks in ((size_a, ",|"), (size_b, ",;")) for i in range(size) for mark in marks]
        self.characters = np.array(shown).view(np.uint8).reshape(len(shown), -1)
        self.start_b = 2 * size_a

    def __call__(self, found: Aligned) -> bytes:
        if not len(found.a):
            return b""
        ends_a, ends_b = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
        ends_a[found.last_a], ends_b[found.last_b] = 1, 1
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        shown = np.empty(len(found.a) + len(found.b), np.int64)
        # A token stands after its own side's earlier tokens and the other side's earlier groups.
        shown[np.arange(len(found.a)) + np.concatenate(([0], found.last_b + 1))[group_a]] = 2 * found.a + ends_a
        shown[np.arange(len(found.b)) + found.last_a[group_b] + 1] = self.start_b + 2 * found.b + ends_b
        characters = self.characters[shown].ravel()
        return characters[characters != 0].tobytes()[:-1]


def align(docs: DataFrame, left: bytes, right: bytes, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``a_ids`` and ``b_ids``, the tokens of ``text`` by the
    byte-level vocabulary ``left`` and the SentencePiece model ``right``, and
    ``a_last`` and ``b_last``, the positions of the last token of each group.

    Both sides see a space before the text.  Texts that are NULL, empty or not
    given back byte for byte have empty lists; repeated rows are aligned alike.
    """
    schema = widened(docs, keep, "a_ids array<int>, b_ids array<int>, a_last array<int>, b_last array<int>")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = ByteLevel(left), Pieces(right)
        for block in parts:
            found = [aligned(text.as_py(), *sides) for text in block.column(len(keep))]
            lists = [int_lists([getattr(f, side) for f in found]) for side in ("a", "b", "last_a", "last_b")]
            yield pa.RecordBatch.from_arrays([*block.columns[: len(keep)], *lists], names=schema.names)

    return with_blocks(docs.select(*keep, "text"), run, schema)


PART_SCHEMA = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "slots array<int>, times array<int>, slot int, pair long, held long"
)


def _parts(docs: DataFrame, left: bytes, right: bytes) -> DataFrame:
    """Per block of documents, a row for each document and one for each different
    pair of linked ids; documents name their pairs by ``slot``, its place in the block."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = ByteLevel(left), Pieces(right)
        shown = GroupText(sides[0].size, sides[1].size)
        schema = pa.schema([
            *[(n, pa.int64()) for n in ("block", "doc_id", "n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()),
            ("slots", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("slot", pa.int32()), ("pair", pa.int64()), ("held", pa.int64()),
        ])
        for number, block in enumerate(parts):
            name = TaskContext.get().partitionId() << 32 | number
            counts, digests, pairs, times = [], [], [], []
            for text in block.column("text"):
                found = aligned(text.as_py(), *sides)
                at_a, at_b = links(found)
                different, often = np.unique(found.a[at_a] << 32 | found.b[at_b], return_counts=True)
                counts.append((len(found.a), len(found.b), len(found.last_a), len(at_a)))
                digests.append(hashlib.sha256(shown(found)).hexdigest() if len(found.a) else "")
                pairs.append(different)
                times.append(often)
            known, slots, held = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            slots = np.split(slots, np.cumsum([len(p) for p in pairs])[:-1])
            documents = [pa.array(column, pa.int64()) for column in zip(*counts, strict=True)]
            rows = {"doc_id": block.column("doc_id"), **dict(zip(("n_a", "n_b", "n_groups", "n_links"), documents, strict=True))}
            rows |= {"groups_sha256": pa.array(digests), "slots": int_lists(slots), "times": int_lists(times)}
            yield _filled(rows, schema, name)
            yield _filled({"slot": pa.array(np.arange(len(known)), pa.int32()), "pair": pa.array(known), "held": pa.array(held)}, schema, name)

    return with_blocks(docs.select(F.col("doc_id").cast("long"), "text"), run, PART_SCHEMA)


def _filled(columns: dict[str, pa.Array], schema: pa.Schema, block: int) -> pa.RecordBatch:
    """A batch with the given columns, NULL in the others."""
    n = len(next(iter(columns.values())))
    columns = columns | {"block": pa.array(np.full(n, block))}
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)


def _looked_up(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """A block's documents with the counts of their links summed."""
    order = np.argsort(pairs["slot"].to_numpy())
    count, best = pairs["n"].to_numpy()[order], pairs["best"].to_numpy()[order]
    sums = []
    for slots, times in zip(rows["slots"], rows["times"], strict=True):
        slots, times = slots.values.to_numpy(), times.values.to_numpy().astype(np.int64)
        sums.append((int(times[best[slots]].sum()), int((times * count[slots]).sum())) if len(slots) else (0, 0))
    kept = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    n_best, count_sum = (pa.array(column, pa.int64()) for column in zip(*sums, strict=True)) if sums else [pa.array([], pa.int64())] * 2
    return kept.append_column("n_best", n_best).append_column("count_sum", count_sum).append_column("groups_sha256", rows["groups_sha256"])


def link_support(docs: DataFrame, left: bytes, right: bytes) -> DataFrame:
    """How well each document's links are supported by the whole corpus.

    A pair of ids counts once for each row of ``docs`` in which tokens with these
    ids share bytes.  Per row: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links`` (occurrences of linked tokens), ``n_best`` (those whose pair has
    the highest count of its left id), ``count_sum`` (counts added over them) and
    ``groups_sha256``, the digest of the groups' ids (empty without tokens).

    Texts are tokenized once.  Every block of documents sends each different pair
    once, with the rows that hold it, and gets the corpus's count back, so
    neither the counts nor a frequent pair ever gather in one place.
    """
    parts = stored(_parts(docs, left, right), "alignment")
    pairs = parts.filter("pair IS NOT NULL").select("block", "slot", "pair", "held")
    counts = pairs.groupBy("pair").agg(F.sum("held").alias("n"))
    # A left id has at most as many partners as the right vocabulary has ids.
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    known = pairs.join(counts.select("pair", "n", (F.col("n") == highest).alias("best")), "pair").select(F.col("block").alias("home"), "slot", "n", "best")
    rows = parts.filter("pair IS NULL").drop("slot", "pair", "held")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("block").cogroup(known.groupBy("home")).applyInArrow(_looked_up, schema)


def alignment_job(spark: SparkSession, path: str) -> DataFrame:
    """Groups, links and their support for every document, under the tokenizers
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    left, right = (read_model(os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return link_support(documents(spark, path), left, right)
