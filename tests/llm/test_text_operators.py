"""Counting, rules, scores, shards, mixes, packing and personal data on small rows."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import mixing, packing, pii, quality_classifier, quality_rules, sharding, wordpieces

DOCS = "doc_id long, text string, source string, size int, kept int"
ODD = [None, "", " \n\t", "one", "héllo wörld, it's 1,000.5 " * 400, "x" * 30_000, "a b c d e f g h " * 3, "a b c d e f g h " * 3]


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, 1, 2) for i, t in enumerate(texts)], DOCS)


def _greedy(word, vocabulary):
    at = pieces = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
        if end is None:
            return 1
        at, pieces = end, pieces + 1
    return pieces


def test_piece_counts_match_greedy_search():
    draw = np.random.default_rng(0)
    for full in (True, False):
        vocabulary = {bytes(draw.choice(list(b"abc"), n)) for n in draw.integers(2, 7, 40)} | ({b"a", b"b", b"c"} if full else {b"a"})
        counter = wordpieces.PieceCounter(vocabulary)
        for n in draw.integers(1, 25, 300):
            word = bytes(draw.choice(list(b"abc"), n))
            assert counter.count(word) == _greedy(word, vocabulary)


def test_token_counts_of_odd_texts(spark):
    counted = wordpieces.count_tokens(_docs(spark, ODD), [bytes([b]) for b in range(256)]).collect()
    assert {r.doc_id: (r.n_words, r.n_tokens) for r in counted} == {
        i: (len(w), len(w) + sum(len(x.encode()) for x in w)) for i, t in enumerate(ODD) for w in [(t or "").split()]
    }


def test_rule_measurements(spark):
    rows = {r.doc_id: r for r in quality_rules.ledger(_docs(spark, [*ODD, "p q r s t u v w x y p q r s t u v w z\nline | one\nline | one\n"])).collect()}
    assert [rows[i].n_words for i in range(4)] == [0, 0, 0, 1]
    assert rows[6].n_repeat_words == 24 and rows[6].failed & quality_rules.mask("base") == 2
    last = rows[len(ODD)]
    assert (last.n_repeat_words, last.n_dup_lines, last.n_symbols, last.n_words) == (16, 1, 2, 25)


def test_ablation_counts_what_one_rule_rejects(spark):
    entries = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed int")
    found = {r.rule: (r.fail, r.fail_only_this) for r in quality_rules.ablation(entries, "base").collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0)}


def test_shards_are_even_and_gapless(spark):
    placed = sharding.shard_documents(_docs(spark, ODD + [f"text {i}" * (i % 50) for i in range(800)]), 4).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(placed) == len(ODD) + 800
    assert {r.size for r in placed if r.doc_id < 2} == {1}


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(400)}
    first = sharding.assign(sizes, 4, 400)
    after = sharding.rebalance(first, sizes, 5)
    loads = [sum(sizes[s] for s in range(400) if after[s] == shard) for shard in range(5)]
    assert max(loads) < 1.03 * min(loads)
    assert sum(a != b for a, b in zip(first, after, strict=True)) <= 90


def test_a_grown_corpus_moves_few_documents(spark, scratch):
    texts, maps = [f"text {i}" * (1 + i % 50) for i in range(2000)], f"{scratch}/maps"
    first = {r.doc_id: r.shard for r in sharding.shard_documents(_docs(spark, texts[:1800]), 4, maps=maps).collect()}
    grown = sharding.shard_documents(_docs(spark, texts), 4, maps=maps).collect()
    loads = [sum(r.size for r in grown if r.shard == shard) for shard in range(4)]
    assert max(loads) < 1.03 * min(loads)
    assert sum(first.get(r.doc_id, r.shard) != r.shard for r in grown) < 100
    fewer = sharding.shard_documents(_docs(spark, texts), 3, maps=maps).collect()
    assert {r.shard for r in fewer} == {0, 1, 2}
    stored = spark.read.parquet(maps)
    assert {r.version: r["count"] for r in stored.groupBy("version").count().collect()} == dict.fromkeys((1, 2, 3), sharding.SLOTS)


def test_mix_targets_and_documents(spark):
    totals = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 900), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(totals).collect()}
    assert targets == pytest.approx({"a": 200, "b": 2800 / 3, "c": 5600 / 3 if 5600 / 3 <= 1800 else 1800, None: 0}, rel=0.1)
    assert sum(targets.values()) == pytest.approx(3000)
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), "abc"[i % 3] if i % 4 else None, 1, 2) for i in range(3000)], DOCS)
    rows = mixing.mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(abs(taken[s] - target[s]) <= 9 for s in target)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7)).collect())


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD, "It's A Test, OK. don't. x, É. ß. end." * 9, "€. “quoted”, 3.5, ... ,, a,. b.,"]
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(_docs(spark, texts), path).collect():
        pieces[r.doc_id].append(r)
        bins[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    for held in bins.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 2048


# Made-up personal data: reserved domains and documentation numbers.
MADE_UP = "Mail a.b@x.example.com or @no; host 10.0.0.1, not 300.1.1.1. Card 4111 1111 1111 1111, call +1 (555) 010-9999. IBAN GB82 WEST 1234 5698 7654 32."


def test_personal_data_is_found_and_hidden():
    spans = pii.find_spans(MADE_UP)
    assert [(s.kind, MADE_UP[s.start : s.end]) for s in spans] == [
        ("email", "a.b@x.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    hidden = pii.redact(MADE_UP, spans)
    assert "[EMAIL]" in hidden and pii.find_spans(hidden) == []


def test_bank_accounts_end_before_words_in_capitals():
    # Made-up text; the numbers are the published examples of their countries.
    accounts = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68539007547034", "DE89 3704 0044 0532 0130 00"]
    for after in (" BIC CAIXESBB", " EUR", " BANK", " BANKING HOUSE", "", ".", " and"):
        for account in accounts:
            text = f"Pay NR12 {account}{after}"
            assert [text[s.start : s.end] for s in pii.find_spans(text) if s.kind == "iban"] == [account]
    text = " ".join(accounts)
    assert [text[s.start : s.end] for s in pii.find_spans(text) if s.kind == "iban"] == accounts
    assert not pii.find_spans("Pay ES91 2100 0418 4502 0005 1333 BIC")


def test_personal_data_in_odd_texts(spark):
    rows = pii.scan_documents(_docs(spark, [*ODD, "@" * 5000, "1" * 50_000, "1." * 20_000])).collect()
    assert len(rows) == len(ODD) + 3 and not rows[0].spans


def test_scores_tell_held_out_labels_apart(spark):
    draw = np.random.default_rng(2)
    words = ["".join(draw.choice(list("abcdefg"), 4)) for _ in range(300)]
    good = [" ".join(draw.choice(words, 60)) + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in draw.choice(words, 60)) for _ in range(150)]
    docs = _docs(spark, good + bad)
    labels = docs.selectExpr("doc_id", "int(doc_id < 150) as quality")
    model = quality_classifier.fit_quality(docs, labels)
    scored = docs.select("doc_id", quality_classifier.quality_score(docs, model).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id < 150) for r in scored)
    odd = _docs(spark, ODD)
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_classifier.quality_score(odd, model)).collect())
    unlabelled = quality_classifier.fit_quality(docs, labels.limit(0))
    assert {r[0] for r in odd.select(quality_classifier.quality_score(odd, unlabelled)).collect()} == {0.5}


def test_scores_tell_texts_of_one_shape_apart_by_their_words(spark):
    draw = np.random.default_rng(3)
    words = sorted({"".join(draw.choice(list("abcdefg"), 4)) for _ in range(300)})
    draw.shuffle(words)
    texts = [" ".join(draw.choice(words[i % 2 :: 2], 60)) + "." for i in range(300)]
    docs = _docs(spark, texts)
    model = quality_classifier.fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as quality"))
    scored = docs.where(quality_classifier.held_out())
    rows = scored.select("doc_id", quality_classifier.quality_score(docs, model).alias("score")).collect()
    assert rows and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in rows)


def test_word_by_word_ids_equal_those_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordIds(path)
    latin = [chr(i) for i in range(0x21, 0x250)]
    texts = [
        "Éclair, café. don't I'll, x<|endoftext|>,. İ* İ, ß ẞ ſ a b 12,34. ½, ΑΣ. 가",
        "A<|ENDOFTEXT|>, <|EndOfText|> Word <|endoftext|>. <|STARTOFTEXT|> B<|C, <| D|>",
        "".join(latin),
        " ".join(f"a{letter}b, {letter}&." for letter in latin),
    ]
    for text in texts:
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert words.encode(text.encode()) == np.array(ids, "<u4").tobytes()
