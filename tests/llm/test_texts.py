"""Fingerprints, languages, chat, secrets, tokens and personal data."""

import random
import re

import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from rental_analytics.llm import chat, fingerprints, language_id, personal_data, secret_scan, tokens


def test_fingerprints_add_up_in_any_order(make_docs):
    rows = fingerprints.fingerprints(make_docs(["a b\nc d e", "c d e\na b", "a b", "c d e", "a b\nc d f", None, ""]), ["doc_id"])
    sums = {r.doc_id: r.sums for r in rows.collect()}
    assert sums[0] == sums[1] != sums[4] and sums[5] == sums[6]
    own = rows.filter("doc_id = 0").select(F.col("sums").alias("whole")).crossJoin(rows.filter("doc_id = 2").select(F.col("sums").alias("part")))
    left = own.select(fingerprints.remove(F.col("whole"), F.col("part")).alias("x"), fingerprints.likeness(F.col("whole"), F.col("whole")).alias("l")).first()
    assert left.x[: fingerprints.EQUAL_LANES] == sums[3][: fingerprints.EQUAL_LANES] and left.l == 1.0


def test_next_texts_follow_descending_ids(make_docs, odd_docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "CHAIN_ROWS", 7)
    rows = fingerprints.with_next_text(make_docs([f"t{i}" for i in range(50)])).collect()
    assert {r.doc_id: r.next_text for r in rows} == {i: f"t{(i - 1) % 50}" for i in range(50)}
    assert fingerprints.with_next_text(odd_docs).count() == 6
    assert fingerprints.with_next_text(odd_docs.limit(0)).count() == 0


def test_languages_are_told_apart(make_docs, odd_docs):
    rng = random.Random(1)
    vocabulary = {"xx": ["aba", "abba", "cab"], "yy": ["été", "nuit", "eau"]}
    langs = [rng.choice(["xx", "yy"]) for _ in range(60)]
    docs = make_docs([" ".join(rng.choices(vocabulary[lang], k=12)) for lang in langs], langs)
    trees = language_id.train(docs.filter("doc_id < 40"))
    found = language_id.predict(docs.filter("doc_id >= 40"), trees, ["doc_id"]).collect()
    assert all(r.lang_pred == langs[r.doc_id] and 0.9 < r.score <= 1 for r in found) and len(found) == 20
    odd = {r.doc_id: r.lang_pred for r in language_id.predict(odd_docs, trees, ["doc_id"]).collect()}
    assert odd[None] == odd[1] == odd[2] == "und"
    assert {r.lang_pred for r in language_id.predict(make_docs(["½ ² ①", "1 _"]), trees, ["doc_id"]).collect()} == {"und"}
    assert language_id.predict(odd_docs, [], ["doc_id"]).filter("lang_pred <> 'und'").count() == 0


def test_languages_with_many_contexts(make_docs):
    rng = random.Random(2)
    # Random letters, made up to have more contexts than prose has.
    letters = [chr(c) for c in range(33, 127)]
    texts = ["".join(rng.choices(letters, k=3000)) for _ in range(20)] + ["plain words of a text " * 9] * 5
    trees = language_id.train(make_docs(texts, ["xx"] * 20 + ["yy"] * 5))
    assert len({int(g) >> 8 & 0xFFFF for g in trees[0][1]}) > 4000
    model = language_id.Model(language_id.cost_tables(trees))
    assert [model.predict(t)[0] for t in texts] == ["xx"] * 20 + ["yy"] * 5


def test_conversations_read_back_from_windows(spark):
    rng = random.Random(4)
    # All turns are made up; some say control strings.
    said = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "plain words", "", "<\\\\|turn|>x<", "many " * 40, None]
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant", None)[t % 3], rng.choice(said)) for c in range(12) for t in range(c * 3)]
    windows = chat.windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget=60, history=20)
    turns, learnt = {}, {}
    for w in windows.orderBy("conv_id", "window").collect():
        read = chat.read_window(w.formatted)
        assert not (w.conv_id % 2) or read[0][0] == "system"
        turns.setdefault(w.conv_id, []).extend(read[w.n_repeated :])
        learnt.setdefault(w.conv_id, []).extend(chat.unescape(w.formatted[a:b]) for a, b in zip(w.learn[::2], w.learn[1::2]))
    for c in range(1, 12):
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        assert turns[c] == own and learnt[c] == [text for role, text in own if role == "assistant"]


def test_windows_keep_to_their_budget(spark):
    rng = random.Random(14)
    # Made-up turns of known length; conversation 0 has two that each fill most of a window.
    sizes = {0: [10, 60, 60, 5], 1: [40, 30, 30, 200, 1, 1], **{c: [rng.randrange(1, 50) for _ in range(30)] for c in range(2, 9)}}
    rows = [(c, t, "system" if t == 0 and c % 2 else "user", "w " * (n - 3)) for c, own in sizes.items() for t, n in enumerate(own) if n > 3]
    found = chat.windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget=100, history=25)
    for w in found.collect():
        read = chat.read_window(w.formatted)
        tokens = [len(text.split()) + chat.MARKS for _, text in read]
        assert sum(tokens) <= 100 or len(tokens) - w.n_repeated == 1 and w.n_repeated <= (read[0][0] == "system")
        assert sum(tokens[(read[0][0] == "system") : w.n_repeated]) <= 25
    assert chat.windows(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_secrets_equal_plain_search(make_docs, odd_docs):
    # All credentials are made up.
    texts = [
        'PassWord = "abcdef123" token: x api_key=123456', "AKIA" + "A1" * 10 + " AKIAB", "0" * 23 + " " + "deadbeef" * 4, None, "",
        "é secret = " + "f" * 30 + "\nghp_" + "a" * 40, "token = abc password=longer1",
    ]
    docs = make_docs(texts)
    found, name = secret_scan.scan(docs)
    assert name == "spans_"
    for row in found.collect():
        expected = []
        for r, rule in enumerate(secret_scan.RULES):
            expected += [(m.start(), r, m.end()) for m in rule.compiled().finditer(row.text or "") if len(m[rule.group]) >= rule.least]
        assert [(s.start, s.kind, s.end) for s in row[name]] == [(a, secret_scan.RULES[r].kind, b) for a, r, b in sorted(expected)]
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert clean[0] == "[SECRET] token: x [SECRET]" or clean[0].startswith("[SECRET]") and "abcdef123" not in clean[0]
    assert clean[5].startswith("é [SECRET]") and clean[3] is None and clean[6] == "token = abc [SECRET]"
    assert secret_scan.redact(odd_docs).count() == 6


def test_tokens_round_trip_with_offsets(make_docs, odd_docs):
    model = tokens.default_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["Hello  wörld\n", "▁ literal", "\x01 日本 🎉", " lead", "", None, "<s> </s>"]
    encoded = tokens.encode(make_docs(texts), model, ["doc_id", "text"])
    for r in encoded.collect():
        text = r.text or ""
        assert r.ids == library.encode(text)
        assert r.offsets == sorted(r.offsets) and r.offsets[-1] == len(text.encode())
    assert {r.doc_id: r.decoded for r in tokens.decode(encoded, model, ["doc_id"]).collect()} == {
        i: library.decode(library.encode(t or "")) for i, t in enumerate(texts)
    }
    assert tokens.encode(odd_docs, model, ["doc_id"]).count() == 6


def test_normaliser_follows_the_compiled_map():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", escape_whitespaces=True, add_dummy_prefix=True, remove_extra_whitespaces=True)
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    normalise = tokens.Normaliser(spec)
    for text in ["ｆｕｌｌ　ｗｉｄｔｈ", "  ﬁne  ½ ㌔ ", "été", "plain", "", "한글 ①"]:
        out, origin = normalise(text)
        assert out.decode() == library.normalize(text)
        assert len(origin) == len(out) + 1 and list(origin) == sorted(origin)


def test_personal_data_equals_plain_patterns():
    rng = random.Random(8)
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    digits = lambda s: re.sub("[^0-9]", "", s)
    good = [
        lambda m: True, lambda m: all(int(p) <= 255 for p in m.split(".")),
        lambda m: 16 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m)), lambda m: 8 <= len(digits(m)) <= 15,
    ]
    pieces = ["a", "@", ".", "b.c", "_", "7", "12", "255", "+", " ", "-", "(", "4111111111111111", "1.2.3.4", "x@y.z", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 25)))
        expected = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if good[k](m[0])]
        assert personal_data.base_spans(text) == expected, text


def test_contexts_find_unseen_identifiers(make_docs, odd_docs):
    # Addresses and numbers are made up.
    texts = [f"please write to user{i}@mail.example or call" for i in range(12)] + ["please write to 99887766-ab or call", "order 12345678 shipped"]
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find(make_docs(texts)).collect()}
    assert spans[12] == [(4, 16, 27)] and spans[13] == [] and spans[0][0][0] == 0
    assert personal_data.find(odd_docs).count() == 6


def test_contexts_on_one_side_are_enough(make_docs):
    rng = random.Random(15)
    # Numbers and words are made up; the word after the number never repeats.
    texts = [f"his account phone +49 30 {rng.randrange(10**6, 10**7)} next{i}" for i in range(60)]
    texts += ["her account phone 030-5551234 then" + "x" * 90, "the parcel of 20051234 grams", "a phone " + "-" * 300 + " 20054321 pieces"]
    spans = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in personal_data.find(make_docs(texts)).collect()}
    assert spans[60] == [(4, 18)] and spans[61] == spans[62] == [] and all(spans[i] == [(3, 18)] for i in range(60))
