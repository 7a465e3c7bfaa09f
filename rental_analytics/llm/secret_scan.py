"""Secret scans with a trigram index.

For each rule, the trigrams that any match must contain are derived from its
regular expression as alternatives of required sets.  Only texts whose postings
satisfy one of a rule's alternatives are searched with it; rules without
mandatory trigrams search every text.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.llm.common import documents, fresh, let, map_blocks, stored, widened


class Rule(NamedTuple):
    """A kind of secret: matches whose ``group`` has fewer characters than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]

#: Kinds every scan reports under their own counts; the others only add spans.
BASE_KINDS = ("assign", "access", "hex")

#: More alternatives than this are given up for fewer, weaker ones.
MAX_ALTERNATIVES = 64

ANYTHING = frozenset([frozenset()])


def _simplest(alternatives) -> frozenset:
    """Without alternatives that another one, with fewer trigrams, covers."""
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))


def _both(a: frozenset, b: frozenset) -> frozenset:
    joined = _simplest({x | y for x in a for y in b})
    return joined if len(joined) <= MAX_ALTERNATIVES else min(a, b, key=len)


def _trigrams(strings: set[str]) -> frozenset:
    return _simplest({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings})


def _strings(items) -> tuple[set[str] | None, frozenset]:
    """All strings a part of an expression matches, if few, and its trigram query."""
    query, run, exact = ANYTHING, {""}, True
    for op, value in items:
        strings, inner = None, ANYTHING
        if op is ops.LITERAL:
            strings = {chr(value).lower()}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in value) and len(value) <= 8:
            strings = {chr(v).lower() for _, v in value}
        elif op is ops.AT:
            strings = {""}
        elif op is ops.SUBPATTERN:
            strings, inner = _strings(value[-1])
        elif op is ops.BRANCH:
            parts = [_strings(x) for x in value[1]]
            if all(s is not None for s, _ in parts):
                strings = set().union(*[s for s, _ in parts])
            else:
                inner = _simplest(frozenset().union(*[q if s is None else _trigrams(s) for s, q in parts]))
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
            low, high, part = value
            found, part_query = _strings(part)
            if found is not None and high == 1:
                strings = found if low else found | {""}
            elif low:
                inner = part_query if found is None else _trigrams(found)
        if strings is not None and len(run) * len(strings) <= MAX_ALTERNATIVES:
            run = {a + b for a in run for b in strings}
            continue
        query, exact = _both(_both(query, _trigrams(run)), inner), False
        run = {""} if strings is None else strings
    return (run, _trigrams(run)) if exact else (None, _both(query, _trigrams(run)))


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of lower-case trigrams, one of which every match contains whole; a
    single empty set means that nothing can be required."""
    return sorted(sorted(a) for a in _strings(parser.parse(pattern))[1])


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id`` and the ``rules`` (positions) whose trigram queries it satisfies."""
    clauses = [
        (r, c, trigram, len(needed))
        for r, rule in enumerate(rules)
        for c, needed in enumerate(trigram_query(rule.pattern))
        for trigram in needed
    ]
    spark = docs.sparkSession
    wanted = spark.createDataFrame(clauses, "rule int, clause int, trigram string, needed int")
    vocabulary = F.array(*[F.lit(t) for t in sorted({c[2] for c in clauses})]).cast("array<string>")
    trigrams = let(F.lower("text"), lambda text: F.filter(vocabulary, lambda t: F.contains(text, t)))
    postings = docs.select(F.col("doc_id").alias("id"), trigrams.alias("trigrams"))
    # The rules are the job's own code, a few hundred rows however large the corpus is.
    postings = postings.select("id", F.explode_outer("trigrams").alias("trigram")).join(F.broadcast(wanted), "trigram")
    met = postings.groupBy("id", "rule", "clause", "needed").agg(F.count_distinct("trigram").alias("n")).filter("n = needed")
    return met.groupBy("id").agg(F.collect_set("rule").alias("rules"))


def scan(docs: DataFrame, rules: list[Rule] = RULES, keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """Columns ``keep`` (default: all) and ``spans``, an array of (kind, start, end).

    Positions are code points, ends exclusive; spans are the leftmost matches of
    each rule that do not overlap, sorted by start, then by the rules' order.
    NULL and empty texts have none, repeated rows are searched alike, and other
    columns pass through.  The second result is the name of the spans' column.
    """
    keep = docs.columns if keep is None else keep
    name, marked = fresh(docs, "spans"), fresh(docs, "marked")
    found = stored(candidates(docs, rules), "secret-candidates")
    rows = docs.join(found, docs["doc_id"].eqNullSafe(found["id"]), "left").select(
        *[docs[c] for c in keep], docs["text"].alias(marked), found["rules"].alias(name)
    )
    always = {r for r, rule in enumerate(rules) if trigram_query(rule.pattern) == [[]]}
    schema = widened(docs, keep, f"{name} array<struct<kind:string,start:int,end:int>>")
    kinds = [rule.kind for rule in rules]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        patterns = [rule.compiled() for rule in rules]
        # No shorter run can qualify, and this search is much faster.
        patterns = [re.compile(f"{r.pattern[:-1]}{{{r.least},}}") if r.pattern == "[0-9a-f]+" else p for r, p in zip(rules, patterns, strict=True)]
        spans = []
        for text, chosen in zip(batch.column(marked), batch.column(name), strict=True):
            text, hits = text.as_py() or "", []
            for r in always.union(chosen.as_py() or ()):
                hits += [(m.start(), r, m.end()) for m in patterns[r].finditer(text) if len(m[rules[r].group]) >= rules[r].least]
            spans.append([{"kind": kinds[r], "start": start, "end": end} for start, r, end in sorted(hits)])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([*[batch.column(i) for i in range(len(keep))], pa.array(spans, kind)], names=schema.names)

    return map_blocks(rows, run, schema), name


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each found secret replaced by ``mark``; ``n_chars``, if there, follows."""
    found, name = scan(docs)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        new = F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        inside = span["start"] < state["at"]  # overlaps the one before, which is marked already
        return F.struct(F.when(inside, state["done"]).otherwise(new).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = lambda s: F.concat(s["done"], F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    clean = found.withColumn("text", F.when(F.size(name) == 0, F.col("text")).otherwise(F.aggregate(name, start, step, rest)))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.size(name) == 0, F.col("n_chars")).otherwise(length))
    return clean.select(docs.columns)


def secrets_job(spark: SparkSession, path: str) -> DataFrame:
    """Secrets found in every document: counts of the base kinds, and all spans."""
    found, name = scan(documents(spark, path), keep=["doc_id"])
    base = F.filter(name, lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter(name, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col(name)).alias("spans"))
