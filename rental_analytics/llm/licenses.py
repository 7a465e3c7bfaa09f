"""Licence scans by canonical digest.

Texts that differ only in case, punctuation, line layout, copyright lines, a
short licence's title or British and American spelling have the same digest.  The digests of a whole
document and of each of its lines are joined with those of known licences.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.llm.common import documents, let, stored

#: Whole licence texts, in files named after the licence; what follows a ~ tells
#: its wordings apart.
TEXTS = Path(__file__).parent / "license_texts"

#: How a one-line notice names each licence.
TITLES = {
    "MIT": ["the MIT License", "MIT"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3.0"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
}
NOTICES = ["Licensed under {}.", "Released under {}.", "Distributed under {}."] + [f"This {x} is licensed under {{}}." for x in ("work", "project", "software")]

#: Known licence texts and notices, by licence name.
KNOWN = [(path.stem.split("~")[0], path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))] + [
    (name, notice.format(title)) for name, titles in TITLES.items() for title in titles for notice in NOTICES
]

#: Spellings treated as one, as (pattern, replacement) on lower-case text.
SPELLINGS = [("licenc", "licens"), (r"our\b", "or"), ("dgement", "dgment"), (r"is(e[ds]?|ing|ations?)\b", "iz$1"), ("&", " and "), ("https://", "http://")]

#: Lines naming a copyright holder, which differ between copies of a licence.
COPYRIGHT_LINE = r"^\s*(copyright\s*(\(c\)|©|\d{4})|\(c\)\s*\d{4}|©)"

#: What copies of a short licence may have before its text, in canonical form.
HEADING = r"^(?:(?:(?:the )?(?:(?:mit|isc|bsd|expat|new|revised|modified|simplified|[23] clause) )+license(?: (?:mit|isc|expat|bsd [23] clause))?|all rights reserved) )+"


def canonical(text: Column) -> Column:
    """The text's lines as lower-case words with single spaces, without copyright lines."""
    lines = F.filter(F.split(F.lower(text), "\n"), lambda line: ~line.rlike(COPYRIGHT_LINE))
    text = F.array_join(lines, "\n")
    for pattern, replacement in SPELLINGS:
        text = F.regexp_replace(text, pattern, replacement)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _digests(text: Column) -> Column:
    """Digests of the whole text after its heading and of each line, without those of nothing."""
    lines = F.filter(F.transform(F.split(canonical(text), "\n"), lambda line: F.trim(line)), lambda line: line != "")
    hashed = let(lines, lambda x: F.array_union(F.array(F.regexp_replace(F.array_join(x, " "), HEADING, "")), x))
    return F.transform(F.filter(hashed, lambda x: x != ""), lambda x: F.sha2(x, 256))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per ``doc_id`` with the sorted names of licences found in it.

    ``known`` has ``license`` and ``text``; only its whole texts match.  NULL and
    empty texts have none.  Rows that share a doc_id are one document, NULL ids
    included; other columns are not read.
    """
    listed = known.select("license", F.element_at(_digests(F.col("text")), 1).alias("known_digest")).dropDuplicates()
    listed = stored(listed.coalesce(1), "known-licenses")
    digests = docs.select("doc_id", _digests(F.coalesce("text", F.lit(""))).alias("digests"))
    units = digests.select("doc_id", F.explode_outer("digests").alias("digest"))
    found = units.join(listed, F.col("digest") == F.col("known_digest"), "left")
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("license")).alias("licenses"))


def known_licenses(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(KNOWN, "license string, text string")


def licenses_job(spark: SparkSession, path: str) -> DataFrame:
    """The licences found in every document."""
    return scan(documents(spark, path), known_licenses(spark))
