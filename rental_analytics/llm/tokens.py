"""SentencePiece encoding with byte offsets, and decoding.

A text is normalised through the model's compiled character map, longest prefix
first, recording for every normalised byte the source byte it came from; pieces
are found by the sentencepiece library and projected back over that record.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from rental_analytics.llm.common import documents, int_lists, widened, with_blocks

SPACE = "▁".encode()


class Normaliser:
    """The model's text normalisation, with the source offset of each byte.

    The compiled map is a trie over UTF-8 bytes in a double array of 32-bit
    cells, followed by the zero-terminated replacements its values point to.
    """

    def __init__(self, spec):
        blob = spec.precompiled_charsmap
        size = struct.unpack("<I", blob[:4])[0] if blob else 0
        self.cells = np.frombuffer(blob[4 : 4 + size], np.uint32).tolist() if size else []
        self.replacements = blob[4 + size :]
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.escape = spec.escape_whitespaces

    def _longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Bytes taken at ``at`` and what they become: one character if nothing matches."""
        taken, value, cell, node = 0, 0, self.cells[0], 0
        for i in range(at, len(data)):
            node ^= (cell >> 10) << ((cell & 512) >> 6)
            node ^= data[i]
            cell = self.cells[node]
            if cell & 0x800000FF != data[i]:
                break
            if cell >> 8 & 1:
                taken, value = i + 1 - at, self.cells[node ^ (cell >> 10) << ((cell & 512) >> 6)] & 0x7FFFFFFF
        if taken:
            return taken, self.replacements[value : self.replacements.index(b"\0", value)]
        taken = 1
        while at + taken < len(data) and data[at + taken] & 0xC0 == 0x80:
            taken += 1
        return taken, data[at : at + taken]

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and the source offset of each one and of the end."""
        data = text.encode()
        if not data:
            return b"", np.zeros(1, np.int32)
        if self.cells:
            parts, at = [], 0
            while at < len(data):
                taken, new = self._longest(data, at)
                parts.append((at, new))
                at += taken
            out = np.frombuffer(b"".join(new for _, new in parts), np.uint8)
            origin = np.repeat([at for at, _ in parts], [len(new) for _, new in parts])
        else:
            out, origin = np.frombuffer(data, np.uint8), np.arange(len(data))
        if self.trim:
            space = out == 32
            keep = ~(space & np.concatenate(([True], space[:-1])))
            out, origin = out[keep], origin[keep]
            if len(out) and out[-1] == 32:
                out, origin = out[:-1], origin[:-1]
        if self.prefix and len(out):
            out, origin = np.concatenate(([np.uint8(32)], out)), np.concatenate((origin[:1], origin))
        origin = np.append(origin, len(data)).astype(np.int32)
        if not self.escape:
            return out.tobytes(), origin
        width = np.append(np.where(out == 32, len(SPACE), 1), 1)
        return out.tobytes().replace(b" ", SPACE), np.repeat(origin, width)


class Codec:
    """A loaded model: ids with source spans of a text, and texts of ids."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalise = Normaliser(proto.normalizer_spec)
        self.unknown = self.library.unk_id()
        # A byte piece stands for one byte, others for their own text.
        self.width = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the source bytes between which each piece lies (one more)."""
        ids = np.array(self.library.encode(text), np.int32)
        _, origin = self.normalise(text)
        width = self.width[ids]
        if (ids == self.unknown).any():
            width = [len(piece.encode()) for piece in self.library.encode(text, out_type=str)]
        return ids, origin[np.concatenate(([0], np.cumsum(width, dtype=np.int64)))]


def read_model(path: str) -> bytes:
    """A model file of the machine that plans the job."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``ids`` and ``offsets``: piece i of a row covers the
    UTF-8 bytes from offset i to offset i + 1 of its ``text``.

    The ids are the library's, without begin or end ids.  NULL and empty texts
    have no ids and one offset, 0; repeated rows are encoded alike.
    """
    schema = widened(docs, keep, "ids array<int>, offsets array<int>")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in parts:
            found = [codec.encode(text.as_py() or "") for text in batch.column(len(keep))]
            lists = int_lists([f[0] for f in found]), int_lists([f[1] for f in found])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *lists], names=schema.names)

    return with_blocks(docs.select(*keep, "text"), run, schema)


def decode(encoded: DataFrame, model: bytes, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``decoded``, the text of each row's ``ids`` (NULL: empty)."""
    schema = widened(encoded, keep, "decoded string")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in parts:
            ids = batch.column(len(keep))
            texts = [library.decode(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid and len(x) else "" for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(texts, pa.string())], names=schema.names)

    return with_blocks(encoded.select(*keep, "ids"), run, schema)


def default_model() -> bytes:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def tokens_job(spark: SparkSession, path: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, of every document."""
    model = default_model()
    ids = F.col("ids")
    coded = encode(documents(spark, path), model, ["doc_id"]).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"), "ids"
    )
    back = decode(coded, model, ["doc_id", "n_tokens", "ids_sha256"])
    return back.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
