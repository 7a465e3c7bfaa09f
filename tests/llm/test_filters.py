"""Near duplicates, quality rules, mixing and licences against plain computations."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from rental_analytics.llm import licenses, mixing, near_dedup, quality

BLANK = r"[ \t-\r]+"


def shingles(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split(BLANK, words) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts, similarity=85):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_near_duplicates_equal_all_pairs(make_docs):
    rng = random.Random(5)
    sentence = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    texts = [" ".join(sentence(40)) for _ in range(20)] + [None, "", " \n", "one two", "ONE\ttwo", "one"]
    for _ in range(6):  # groups of copies with none to many changed words
        base = sentence(rng.randrange(60, 300))
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(0, 9)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(make_docs(texts)).collect()}
    assert found == brute_components(texts)


def test_corpus_keeps_one_of_texts_similar_by_four_fifths(spark, make_docs):
    rng = random.Random(9)
    texts = []
    for changed in (3, 4, 5, 6) * 5:  # similarities from 0.75 to 0.87
        base = [f"w{rng.randrange(10**6)}" for _ in range(204)]
        copy = [f"x{i}" if i % 30 == 10 and i < 30 * changed else w for i, w in enumerate(base)]
        texts += [" ".join(base), " ".join(copy)]
    expected = {root for _, root in brute_components(texts, 80).values()}
    assert len(expected) < len({root for _, root in brute_components(texts).values()})
    kept = corpus_pipeline.near_duplicates(spark, make_docs(texts), "")
    assert {r.doc_id for r in kept.collect()} == expected


def test_copies_too_unlike_to_link_are_not_paired_off(make_docs, monkeypatch):
    # Made-up copies of one text: changed, left out and added words, some the same in several copies.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)]
    for i in range(240):
        copy = list(base)
        for k in rng.sample(range(150), rng.randrange(3, 7)):
            copy[k] = rng.choice([f"x{i}-{k}", f"x{i}-{k}", f"w{k} x{i}-{k}", f"y{k}", ""])
        texts.append(" ".join(copy))
    pairs, with_sets = [], near_dedup._with_sets
    monkeypatch.setattr(near_dedup, "_with_sets", lambda links, sets: pairs.append(links.count()) or with_sets(links, sets))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(make_docs(texts), 80).collect()}
    assert found == brute_components(texts, 80)
    assert len({root for _, root in found.values()}) > 60
    assert sum(pairs) < 10 * len(texts)  # of 28920 pairs


def test_near_duplicates_of_odd_rows(odd_docs):
    kept = near_dedup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 5  # one row was there twice
    assert near_dedup.drop_near_duplicates(odd_docs.limit(0)).count() == 0


def test_repeated_ids_and_copies_without_an_id_stay_once(spark, make_docs):
    docs = make_docs(["one two three", "four five six", "seven eight", None])
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    rows = docs.union(docs.filter("doc_id < 2")).union(nameless).union(nameless)
    kept = Counter((r.doc_id, r.text) for r in near_dedup.drop_near_duplicates(rows).collect())
    texts = ["one two three", "four five six", "seven eight"]
    assert kept == Counter({**{(i, t): 1 for i, t in enumerate(texts)}, **{(None, t): 1 for t in texts}, (3, None): 1, (None, None): 2})


def plain_measures(text):
    words = [w for w in re.split(BLANK, text or "") if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_quality_measures_equal_plain_counts(make_docs):
    rng = random.Random(2)
    vocabulary = ["a", "b", "c#", "é", "𝄞x", "D|"]
    texts = [None, "", "x", "a b c d e f g h", "same line\nsame line\n \n \n"] + [
        "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n", "\t ", "\x0b"]) for _ in range(rng.randrange(120))) for _ in range(60)
    ]
    judged, column, _ = quality.judge(make_docs(texts))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for row in judged.collect():
        assert tuple(row[column][n] for n in names) == plain_measures(row.text), row.text


def test_quality_limits_reject_what_stands_out(make_docs, odd_docs):
    rng = random.Random(3)
    clean = [" ".join(f"word{rng.randrange(999)}" for _ in range(50)) + "." for _ in range(150)]
    noisy = re.sub(" ", "%%% ", clean[0])
    kept = {r.doc_id for r in quality.keep_good(make_docs([*clean, noisy])).collect()}
    assert kept == set(range(150))
    assert quality.keep_good(odd_docs).columns == odd_docs.columns
    assert quality.keep_good(odd_docs.limit(0)).count() == 0


def test_quality_limits_reject_moderate_marks_and_symbols(make_docs):
    rng = random.Random(6)
    words = lambda: [f"word{rng.randrange(999)}" for _ in range(50)]
    plain = [" ".join(words()) + "." for _ in range(150)]
    # Up to one comma a word, so that only the symbols stand out.
    listed = [" ".join(w + "," * (rng.random() < i / 150) for w in words()) for i in range(150)]
    # Both noisy texts are made up: a bar after every second word.
    noisy = [re.sub(r"(\S+ \S+) ", r"\1 | ", " ".join(words())) for _ in range(2)]
    docs = make_docs([*plain, *listed, *noisy], sources=["plain"] * 150 + ["listed"] * 150 + ["plain", "listed"])
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(300))


def test_quality_limits_follow_exact_quartiles_and_repeat(make_docs):
    rng = random.Random(7)
    texts = [" ".join("w" + "," * (rng.random() < 0.4) for _ in range(60)) for _ in range(400)]
    judged, column, _ = quality.judge(make_docs(texts))
    found = [quality.limits(quality.sketches(judged.repartition(n), column)).first().limits for n in (3, 11)]
    assert found[0] == found[1]
    shares = sorted(t.count(",") / 60 for t in texts)
    low, high = shares[99], shares[299]
    assert abs(found[0].marks_per_word / (high + max(0.1, 5 * (high - low))) - 1) < 0.15


def test_one_repeated_line_is_no_fault(make_docs):
    rng = random.Random(8)
    lines = lambda n: [" ".join(f"word{rng.randrange(9999)}" for _ in range(7)) for _ in range(n)]
    texts = ["\n".join(lines(8)) for _ in range(120)]
    once, often = lines(7), lines(4)
    texts += ["\n".join([*once, once[0]]), "\n".join([*often, *often])]
    assert {r.doc_id for r in quality.keep_good(make_docs(texts)).collect()} == set(range(121))


def test_mixed_corpus_spreads_sources_and_repeats(make_docs):
    docs = make_docs([f"text {i} of ten words or so it may be" for i in range(1000)], sources=["big"] * 900 + ["small"] * 100)
    rows = mixing.mixed_corpus(docs, entropy_share=0.8, max_passes=3.0).collect()
    ids = [r.doc_id for r in rows]
    assert Counter(ids) == Counter(r.doc_id for r in mixing.mix(docs, entropy_share=0.8, max_passes=3.0).collect())
    assert sum(a == b for a, b in zip(ids, ids[1:], strict=False)) <= 3
    share = sum(r.source == "small" for r in rows) / len(rows)
    halves = [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    assert all(abs(sum(r.source == "small" for r in half) / len(half) - share) < 0.1 for half in halves)


def test_pipeline_runs_on_few_and_no_documents(spark, make_docs, scratch):
    rng = random.Random(10)
    texts = [" ".join(f"word{rng.randrange(9999)}" for _ in range(40)) for _ in range(30)]
    # The credential is made up.
    make_docs([*texts, texts[0], texts[1] + " password=abcdef123"]).write.parquet(f"{scratch}/few/documents.parquet")
    rows = corpus_pipeline.run(spark, f"{scratch}/few").collect()
    assert len(rows) >= 30 and {r.doc_id for r in rows} <= set(range(32)) and all(len(r.ids) + 1 == len(r.offsets) for r in rows)
    make_docs([]).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_mixture_keeps_all_and_lifts_rare_sources(make_docs, odd_docs):
    sources = ["big"] * 900 + ["small"] * 60 + [None] * 40
    docs = make_docs([f"text {i} of ten words or so it may be" for i in range(1000)], sources=sources)
    mixed = mixing.mix(docs, entropy_share=0.8, max_passes=3.0)
    rows = mixed.collect()
    assert {r.doc_id for r in rows} == set(range(1000))
    times = Counter(r.source for r in rows)
    assert times["big"] == 900 and 60 < times["small"] <= 180 and 40 < times[None] <= 120
    assert max(Counter(r.doc_id for r in rows).values()) <= 3
    assert {r.doc_id for r in mixing.mix(odd_docs).collect()} == {None, 1, 2, 3, 4}
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def test_licences_match_whole_texts_in_any_layout(spark, make_docs, odd_docs):
    mit = next(text for name, text in licenses.KNOWN if name == "MIT" and len(text) > 100)
    # The holder is made up for the test.
    texts = ["Copyright (c) 2020 Some Holder\n\n" + mit.upper().replace("\n", "\n  "), mit[:-30], "Text.\nreleased under the MIT licence", None]
    found = licenses.scan(make_docs(texts), licenses.known_licenses(spark))
    assert {r.doc_id: r.licenses for r in found.collect()} == {0: ["MIT"], 1: [], 2: ["MIT"], 3: []}
    assert licenses.scan(odd_docs, licenses.known_licenses(spark)).count() == 5


def test_complete_licence_files_are_found(spark, make_docs):
    whole = {name: text for name, text in licenses.KNOWN if len(text) > 500}
    # The holder is made up for the test.
    holder = "\n\nCopyright (c) 2021, Some Holder\nAll rights reserved.\n\n"
    titles = {"MIT": "MIT License", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}
    names = [*titles, "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = [titles[n] + holder + whole[n] if n in titles else whole[n].replace("\n", "\n\n  ") for n in names]
    texts += ["The MIT License (MIT)" + holder + whole["MIT"], "MIT License"]
    found = licenses.scan(make_docs(texts), licenses.known_licenses(spark))
    assert {r.doc_id: r.licenses for r in found.collect()} == dict(enumerate([[n] for n in [*names, "MIT"]] + [[]]))
