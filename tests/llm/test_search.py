"""Token alignment, ranked text search and nearest vectors."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from rental_analytics.llm import alignment, ranked_search, vector_search
from rental_analytics.llm.tokens import default_model, read_model


def _plain_alignment(text, left, right):
    """Ids of both sides, the groups, and linked positions, by comparing all tokens."""
    a, b = left.encode(" " + text, add_special_tokens=False), right.encode(text)
    spans_a, at = [], 0
    for token in a.tokens:
        spans_a.append((at, at := at + len(token)))
    spans_b, at = [], 0
    for i in b:
        piece = right.id_to_piece(i)
        spans_b.append((at, at := at + (1 if re.fullmatch("<0x..>", piece) else len(piece.replace("▁", " ").encode()))))
    cuts = sorted({end for _, end in spans_a} & {end for _, end in spans_b})
    groups, low = [], 0
    for high in cuts:
        side = lambda ids, spans: ",".join(str(i) for i, (_, end) in zip(ids, spans, strict=True) if low < end <= high)
        groups.append(f"{side(a.ids, spans_a)}|{side(b, spans_b)}")
        low = high
    pairs = [(i, j) for i, x in zip(a.ids, spans_a, strict=True) for j, y in zip(b, spans_b, strict=True) if max(x[0], y[0]) < min(x[1], y[1])]
    return a.ids, b, groups, pairs


def test_alignment_equals_comparing_all_tokens(make_docs, odd_docs):
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_proto=default_model())
    rng = random.Random(11)
    pieces = ["the", " cat", "ning", "été", "日本", " 🎉", "\n\n", "  ", "x9", "<|endoftext|>", "</s>", ".", "antidis", "\t", "\x00", "’s"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 40))) for _ in range(120)] + ["plain words again and again " * 60]
    docs = make_docs([*texts, texts[0], "", None, "a ▁ mark"])
    byte_level = read_model(os.path.join(folder, "byte_bpe_50k.json"))
    plain = [_plain_alignment(t, left, right) for t in texts] + [_plain_alignment(texts[0], left, right)] + [([], [], [], [])] * 3
    for r in alignment.align(docs, byte_level, default_model(), ["doc_id"]).collect():
        a, b, groups, _ = plain[r.doc_id]
        assert (r.a_ids, r.b_ids, len(r.a_last)) == (a, b, len(groups))
    counts = Counter(pair for *_, links in plain for pair in set(links))
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    rows = alignment.link_support(docs, byte_level, default_model()).collect()
    assert len(rows) == len(plain)
    for r in rows:
        a, b, groups, links = plain[r.doc_id]
        best = sum(counts[pair] == highest[pair[0]] for pair in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert tuple(r)[1:] == (len(a), len(b), len(groups), len(links), best, sum(counts[p] for p in links), digest)
    assert alignment.link_support(odd_docs, byte_level, default_model()).count() == 6
    assert alignment.link_support(odd_docs.limit(0), byte_level, default_model()).count() == 0


def _plain_ranking(texts, query, k):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    docs = {i: Counter(split(t)) for i, t in enumerate(texts)}
    n_docs, length = sum(map(bool, docs.values())), sum(c.total() for c in docs.values())
    scores = Counter()
    for term in split(query):
        df = sum(term in c for c in docs.values())
        for i, c in docs.items():
            if term in c:
                norm = 100 - 25 + 25 * c.total() * n_docs // length
                scores[i] += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * c[term] // (1000 * c[term] + 12 * norm))
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:k]


def test_ranked_search_equals_scoring_all_documents(spark, make_docs, odd_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 90)
    monkeypatch.setattr(ranked_search, "WAVE", 3)
    rng = random.Random(12)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["Été", "ÉTÉ", "A-b", "x_y"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 40]))) for _ in range(300)] + [None] + ["w1 w2 w3"] * 40
    queries = [(i, " ".join(rng.choices(words, k=i))) for i in range(12)] + [(90, "w1 W2 w3 w1"), (91, None), (92, "unheard")]
    found = ranked_search.forward_index(make_docs(texts))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    results = {}
    for r in ranked_search.search(found, asked, 7).orderBy("item_id", "rank").collect():
        results.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(results[r.item_id])
    assert results == {i: best for i, query in queries if (best := _plain_ranking(texts, query, 7))}
    odd = spark.createDataFrame([(1, "Satz"), (None, "word")], "item_id long, text string")
    assert [r.doc_id for r in ranked_search.search(ranked_search.forward_index(odd_docs), odd, 3).collect()] == [4, 4]
    assert ranked_search.search(ranked_search.forward_index(odd_docs.limit(0)), asked, 3).count() == 0


def test_nearest_vectors_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 70)
    rng = random.Random(13)
    vectors = {i: [rng.randrange(-5, 6) for _ in range(6)] for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)} | {340: [10**6] * 6, 341: [1], 342: []}
    rows = spark.createDataFrame([*vectors.items(), (None, [1]), (500, None), (7, vectors[7])], "id long, vector array<long>")
    product = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    results = {}
    for r in vector_search.search(vector_search.index(rows), rows.filter("id % 10 = 0 OR id > 338"), 4).orderBy("query_id", "rank").collect():
        results.setdefault(r.query_id, []).append((r.id, r.score))
    for q in [i for i in vectors if i % 10 == 0 or i > 338]:
        expected = sorted(((i, product(vectors[q], v)) for i, v in vectors.items() if i != q), key=lambda x: (-x[1], x[0]))[:4]
        assert results.pop(q) == expected
    assert not results
    assert vector_search.search(vector_search.index(rows.limit(0)), rows, 4).count() == 0
    assert vector_search.search(vector_search.index(rows), rows.limit(0), 4).count() == 0


def test_only_whole_finite_vectors_are_quantised(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in rows.select(vector_search.quantised(rows.v)).collect()] == [[128, -1], None, None, None, None, []]
