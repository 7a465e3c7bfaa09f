"""Personal data, by fixed patterns and by contexts learnt from them.

Matches of the fixed patterns are seeds.  The words around them form lexical
patterns; a pattern's confidence is the mean score of the distinct number-like
strings it surrounds, and a string's score is that of its best pattern (1 for
seeds).  After a few rounds over this graph, strings in contexts of high
confidence are reported too, as kind ``id``.
"""

from __future__ import annotations

import re
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.llm.common import documents, map_blocks, stored

KINDS = ("email", "ip", "card", "phone")

#: Rounds over the graph, distinct seeds a pattern needs, and its least confidence.
ROUNDS = 3
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.9

# Each search starts where a run of characters starts (or the last match ended),
# so a long run is read once.
_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
EMAIL_AFTER_MATCH, EMAIL = re.compile(_EMAIL), re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Strings that could be identifiers: letters, digits and joints with six digits or more.
_CANDIDATE = re.compile(r"(?<![\w-])(?=[\w-]*[0-9])[\w-]++")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"\w+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right counts double, less 9 above 9."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: str):
    at = 0
    while text.find("@", at) >= 0:
        match = (at and EMAIL_AFTER_MATCH.match(text, at)) or EMAIL.search(text, at)
        if not match:
            return
        yield match.span()
        at = match.end()


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the fixed patterns' matches, by kind, then start."""
    spans = [(0, *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def _words_before(text: str, start: int) -> list[str]:
    """The last two words before ``start``, or fewer at the text's start."""
    reach = 64
    while True:
        low = max(0, start - reach)
        words = _WORD.findall(text, low, start)
        if not low or len(words) > 2:  # the first one may have lost its start
            return words[-2:]
        reach *= 4


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The patterns around a span: the words on both sides, the two words before
    it, and the two after it.  Single words on one side say too little."""
    before = [w.lower() for w in _words_before(text, start)]
    after = [m[0].lower() for m in islice(_WORD.finditer(text, end), 2)]
    patterns = [f"{before[-1] if before else ''} _ {after[0] if after else ''}"] if before or after else []
    return patterns + [" ".join([*before, "_"])] * (len(before) == 2) + [" ".join(["_", *after])] * (len(after) == 2)


def mentions(text: str) -> list[dict]:
    """The seeds, and other strings that could be identifiers, with their contexts."""
    seeds = base_spans(text)
    found = [(kind, start, end) for kind, start, end in seeds]
    if _DIGIT.search(text):
        taken = sorted((start, end) for _, start, end in seeds)
        at = 0
        for m in _CANDIDATE.finditer(text):
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if len(_digits(m[0])) >= 6 and (at == len(taken) or m.end() <= taken[at][0]):
                found.append((len(KINDS), *m.span()))
    return [{"kind": k, "start": a, "end": b, "value": text[a:b], "contexts": _contexts(text, a, b)} for k, a, b in found]


def confident_contexts(found: DataFrame) -> DataFrame:
    """``context`` of the patterns to trust, from ``kind``, ``value``, ``context``."""
    seed = (F.col("kind") < len(KINDS)).cast("double")
    edges = stored(found.groupBy("context", "value").agg(F.max(seed).alias("score")), "contexts")
    seeds = edges.groupBy("value").agg(F.max("score").alias("seed"))
    values = stored(seeds, "values")
    for _ in range(ROUNDS):
        patterns = edges.join(values.select("value", F.col("seed").alias("now")), "value").groupBy("context").agg(
            F.avg("now").alias("confidence"), F.sum("score").alias("seeds")
        )
        patterns = stored(patterns.filter(F.col("seeds") >= MIN_SEEDS), "patterns")
        best = edges.join(patterns, "context").groupBy("value").agg(F.max("confidence").alias("best"))
        values = stored(
            seeds.join(best, "value", "left").select("value", F.greatest("seed", F.coalesce("best", F.lit(0.0))).alias("seed")), "values"
        )
    return patterns.filter(F.col("confidence") >= MIN_CONFIDENCE).select("context")


def find(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end), by kind, then start.

    Positions are code points, ends exclusive; kind counts KINDS, then ``id``.
    Whole texts are searched; NULL and empty ones have no spans.  Repeated rows
    stay and are searched alike; other columns are not read.
    """
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("contexts", pa.list_(pa.string()))]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [mentions(text.as_py() or "") for text in batch.column("text")]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "mentions"])

    schema = "doc_id long, mentions array<struct<kind:int,start:int,end:int,value:string,contexts:array<string>>>"
    found = stored(map_blocks(docs.select(F.col("doc_id").cast("long"), "text"), run, schema), "mentions")
    around = lambda rows: rows.select("doc_id", "m", F.explode("m.contexts").alias("context"))
    trusted = confident_contexts(around(found.select("doc_id", F.explode("mentions").alias("m"))).select("m.kind", "m.value", "context"))
    # Rows without a new mention need no join, and the others are few.
    new = lambda m: m["kind"] == len(KINDS)
    unseen = around(found.select("doc_id", F.explode(F.filter("mentions", new)).alias("m")))
    trusted = stored(trusted.join(unseen.select("context").distinct(), "context", "left_semi"), "trusted")
    listed = unseen.join(trusted, "context", "left_semi")
    more = stored(listed.groupBy("doc_id").agg(F.collect_set(F.struct("m.kind", "m.start", "m.end", "m.value")).alias("more")), "discovered")
    same = found["doc_id"].eqNullSafe(more["doc_id"])
    bare = lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    listed_here = F.filter("mentions", lambda m: ~new(m) | F.coalesce(F.array_contains("more", F.struct(m["kind"], m["start"], m["end"], m["value"])), F.lit(False)))
    return found.join(more, same, "left").select(found["doc_id"], F.sort_array(F.transform(listed_here, bare)).alias("spans"))


def joined(spans):
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "id")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, path: str) -> DataFrame:
    """Personal data in every document: counts of the fixed kinds, and all spans."""
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    return find(documents(spark, path)).select(
        "doc_id", *map(count, range(len(KINDS))), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
