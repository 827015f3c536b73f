"""Secrets against plain patterns, and random strings against words.  All keys are made up for the tests."""

import os
import re

import numpy as np

from tillroll.llm import jobs, secrets

PLAIN = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def _encoding():
    return secrets.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _plain(text):
    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, (pattern, valid)) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text, re.I | re.A if kind == "assign" else 0)
        if valid(m)
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_fixed_patterns_equal_plain_ones_on_random_text():
    draw, seen = np.random.default_rng(6), set()
    parts = ["Token", "api_key", "APIKEY", "secret", "ſecret", "passwd", " ", "=", ":", '"', "'", "AKIA", "ABCDEFGH1234", "0123abcdef", "x", "é", "."]
    for _ in range(6000):
        text = "".join(draw.choice(parts, draw.integers(0, 12)))
        found = [(f.start, f.end, f.kind) for f in secrets.find_secrets(text, _encoding()) if f.kind in secrets.ALWAYS]
        assert found == _plain(text), text
        seen.update(kind for *_, kind in found)
    assert seen == set(PLAIN)


def test_random_strings_stand_out_from_words_digests_and_identifiers():
    draw = np.random.default_rng(7)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    keys = ["".join(draw.choice(letters, 40)) for _ in range(200)]
    caught = sum(any(f.kind == "random" for f in secrets.find_secrets(f"use {key} here", _encoding())) for key in keys)
    assert caught >= 195
    harmless = [
        "internationalization_of_responsibilities_2", "Donaudampfschifffahrtsgesellschaft", "1234567890123456789012",
        "3f2b8c1e-9d4a-4b6f-8e7d-1a2b3c4d5e6f", "D41D8CD98F00B204E9800998ECF8427E", "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "--------------------------------", "section-2-of-the-annual-report-2019",
    ]
    assert [secrets.find_secrets(text, _encoding()) for text in harmless] == [[]] * len(harmless)


def test_overlapping_finds_are_hidden_as_one():
    text = "a token = 0123456789abcdef01234567 b"
    finds = secrets.find_secrets(text, _encoding())
    assert [f.kind for f in finds] == ["assign", "hex"] and secrets.redact(text, finds) == "a [SECRET] b"
    assert secrets.redact("plain", []) == "plain"


def test_odd_documents(spark, scratch):
    long = "x1" * 200_000
    docs = spark.createDataFrame([(1, None), (None, ""), (3, f"é token: abcdef {long}"), (9007199254740993, "hi")], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.secret_scan(spark, scratch).collect()}
    assert rows[3].spans.startswith("assign:2:15") and (rows[3].n_assign, rows[3].n_hex) == (1, 0)
    assert rows[1].spans == "" and set(rows) == {1, None, 3, 9007199254740993}
    assert secrets.scan_documents(docs.limit(0), "").count() == 0
