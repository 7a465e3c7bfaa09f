"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes.  A text's code
length under a language is the sum of its bytes' costs: a byte seen after the
longest known context costs what its frequency there says; one not seen pays
for an escape and is looked up after the context shortened by a byte, down to
equal chances for all bytes.  The language with the shortest code is predicted.
The counts are frozen after training, so the cost of every sequence seen in any
language is computed once, and most bytes take one look-up.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.llm.common import documents, map_blocks, stored, widened

#: Bytes of context at most; a context and its next byte fit in 32 bits.
ORDER = 3

#: Predicted for texts without a letter, and by a model without languages.
UNDETERMINED = "und"


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as 32-bit numbers; texts start after three zeros."""
    padded = np.concatenate((np.zeros(ORDER, np.uint8), data)).astype(np.uint32)
    return (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each four-byte sequence occurs per ``lang`` in ``text``."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        by_lang: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            by_lang.setdefault(lang, []).append(_grams(np.frombuffer(text.encode(), np.uint8)))
        parts = [(lang, *np.unique(np.concatenate(grams), return_counts=True)) for lang, grams in by_lang.items()]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([lang for lang, gram, _ in parts for _ in range(len(gram))], pa.string()),
                pa.array(np.concatenate([gram for _, gram, _ in parts] or [[]]).astype(np.int64)),
                pa.array(np.concatenate([n for _, _, n in parts] or [[]]).astype(np.int64)),
            ],
            names=["lang", "gram", "n"],
        )

    known = texts.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    return map_blocks(known, count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(texts: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Per language, its four-byte sequences in ascending order and their counts.

    All labelled texts are counted and every sequence is kept; the counts of
    shorter contexts follow from them.
    """
    rows = stored(count_grams(texts), "byte-grams").toArrow()
    langs = rows["lang"].combine_chunks().dictionary_encode()
    names, of = langs.dictionary.to_pylist(), langs.indices.to_numpy()
    grams, n = rows["gram"].to_numpy().astype(np.uint32), rows["n"].to_numpy()
    order = np.lexsort((grams, of))
    grams, n, ends = grams[order], n[order], np.cumsum(np.bincount(of, minlength=len(names)))
    return sorted(zip(names, np.split(grams, ends[:-1]), np.split(n, ends[:-1])), key=lambda tree: tree[0]) if names else []


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``wanted`` values, and which of them are there."""
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


def cost_tables(trees: list[tuple[str, np.ndarray, np.ndarray]]) -> dict:
    """The languages and, per length of context, the sequences seen in any of them
    with their costs in bits, and the contexts with the costs of an escape."""
    levels = []
    for order in range(ORDER + 1 if trees else 0):
        mask = np.uint32((1 << 8 * (order + 1)) - 1)
        grams = np.unique(np.concatenate([np.unique(g & mask) for _, g, _ in trees]))
        contexts = np.unique(grams >> 8)
        escapes = np.zeros((len(contexts), len(trees)), dtype=np.float32)
        if order:
            shorter = levels[-1]
            bits = shorter["bits"][_find(shorter["grams"], grams & (mask >> 8))[0]]
        else:
            bits = np.full((len(grams), len(trees)), 8, dtype=np.float32)
        of = np.searchsorted(contexts, grams >> 8)
        for k, (_, full, counts) in enumerate(trees):
            own, place = np.unique(full & mask, return_inverse=True)
            n = np.bincount(place, weights=counts)
            context = np.searchsorted(contexts, own >> 8)
            seen = np.bincount(context, minlength=len(contexts))
            whole = np.bincount(context, weights=n, minlength=len(contexts)) + seen
            known = seen > 0
            escapes[known, k] = np.log2(whole[known] / seen[known])
            bits[:, k] += escapes[of, k]
            bits[np.searchsorted(grams, own), k] = np.log2(whole[context] / n)
        levels.append({"grams": grams, "bits": bits, "contexts": contexts, "escapes": escapes})
    return {"langs": [tree[0] for tree in trees], "levels": levels}


class Model:
    """Code lengths of texts under the context trees of several languages, from
    the tables of :func:`cost_tables`."""

    def __init__(self, tables: dict):
        self.langs, self.levels = tables["langs"], tables["levels"]

    def _lengths(self, grams: np.ndarray) -> np.ndarray:
        """The summed cost of the last byte of each sequence, per language."""
        lengths = np.zeros(len(self.langs))
        for order in range(ORDER, -1, -1):
            level = self.levels[order]
            at, seen = _find(level["grams"], grams)
            lengths += level["bits"][at[seen]].sum(axis=0, dtype=np.float64)
            grams = grams[~seen]
            if not len(grams):
                return lengths
            at, known = _find(level["contexts"], grams >> 8)
            lengths += level["escapes"][at[known]].sum(axis=0, dtype=np.float64)
            grams = grams & np.uint32((1 << 8 * order) - 1)
        return lengths + 8.0 * len(grams)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of probability; ties go to the first by name."""
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        grams = _grams(np.frombuffer(text.encode(), np.uint8))
        lengths = sum(self._lengths(grams[i : i + (1 << 16)]) for i in range(0, len(grams), 1 << 16))
        best = int(lengths.argmin())
        return self.langs[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum())


def predict(docs: DataFrame, trees: list[tuple[str, np.ndarray, np.ndarray]], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` (numbers or text) with ``lang_pred`` and ``score``.

    Only ``text`` is read for the prediction, whole.  Rows stay as they are,
    repeated ones included; NULL, empty and letterless texts are ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(cost_tables(trees))
    schema = widened(docs, keep, "lang_pred string, score double")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = Model(shared.value)
        found = [model.predict(t.as_py()) for t in batch.column("text")]
        columns = [batch.column(c) for c in keep]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=schema.names
        )

    return map_blocks(docs.select(*keep, "text"), run, schema)


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, which the model does not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = documents(spark, path).select("doc_id", "text", "lang").withColumn("held_out", held_out())
    return predict(docs, train(docs.filter("NOT held_out")), ["doc_id", "held_out"]).select("doc_id", "held_out", "lang_pred", "score")
