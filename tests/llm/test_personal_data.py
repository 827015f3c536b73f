"""Personal data against plain patterns, and what hiding it leaves.  All numbers and addresses are made up for the tests."""

import re

import numpy as np

from tillroll.llm import jobs, pii

BIG_ID = 9007199254740993
LONG_ADDRESS = "1.2.3." + "0" * 5000 + "1"


def _digits(text):
    return re.sub("[^0-9]", "", text)


def _luhn(text):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(_digits(text)))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(_digits(s)) <= 19 and _luhn(s)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(_digits(s)) <= 15),
}


def _plain_spans(text):
    return [
        (kind, m.start(), m.end())
        for kind, (pattern, valid) in PLAIN.items()
        for m in re.finditer(pattern, text)
        if valid(m[0])
    ]


def test_certain_kinds_equal_plain_patterns_on_random_text():
    draw = np.random.default_rng(5)
    seen = set()
    for letters, size in ((" a@.-", 40), ("012.", 30), ("0 -.", 40), ("1+ (0)", 30), ("+1234567890 .-", 60), ("a@.1é", 30)):
        for _ in range(1500):
            text = "".join(draw.choice(list(letters), draw.integers(0, size)))
            found = [(s.kind, s.start, s.end) for s in pii.find_spans(text) if s.kind in pii.ALWAYS]
            assert found == _plain_spans(text), text
            seen.update(kind for kind, *_ in found)
    assert seen == set(PLAIN)


def test_numbers_of_thousands_of_digits_are_read_and_hidden(spark, scratch):
    docs = spark.createDataFrame([(1, f"at {LONG_ADDRESS} now"), (2, None), (3, ""), (None, "a"), (BIG_ID, "b")], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.personal_data(spark, scratch).collect()}
    assert rows[1].n_ip == 1 and rows[1].spans == f"ip:3:{3 + len(LONG_ADDRESS)}"
    assert set(rows) == {None, 1, 2, 3, BIG_ID}
    assert rows[2].spans == rows[3].spans == "" and rows[2].base_sha256 == rows[3].base_sha256
    assert [r.text for r in pii.redact_documents(docs).where("doc_id < 9").orderBy("doc_id").collect()] == ["at [IP] now", None, ""]


def test_words_nearby_decide_on_accounts_of_unknown_length():
    digits = next(f"{n:02}" for n in range(100) if pii.mod_97(f"XX{n:02}12345678901234"))
    account = f"XX{digits} 1234 5678 9012 34"
    assert not pii.find_spans(f"number {account}")
    assert [s.kind for s in pii.find_spans(f"bank account {account}")] == ["iban"]


def test_an_empty_table_has_no_finds(spark):
    assert pii.scan_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
