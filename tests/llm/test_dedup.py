"""Deduplication operators agree with brute force on small rows, odd ones included."""

import os

import numpy as np
import pytest

from tillroll.llm import near_dedup, packing, repeated_passages, vector_dedup
from tillroll.llm.components import connected_components

DOCS = "doc_id long, text string, kept string, anchor string, size int"


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, text, "x", "y", 7) for i, text in texts]
    return spark.createDataFrame(rows, DOCS)


def _groups(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def _prose(seed, words):
    """Made-up words."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdeñ"), 5)) for _ in range(words))


def _kept(texts, length):
    """Removed bytes and what is left, window by window."""
    seen, out = set(), {}
    for doc_id, text in sorted((i, t) for i, t in texts if i is not None):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            gone[at : at + length] |= window in seen
            seen.add(window)
        out[doc_id] = (int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    return out


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FREQUENT", 5)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 3000)
    shared = _prose(0, 30)
    texts = [(i, f"{_prose(i, 12)} {shared} {_prose(i + 50, 9)}") for i in range(1, 15)]
    texts += [(20, None), (21, ""), (22, "a" * 9000), (23, "ab " * 90 + shared[3:160]), (24, shared), (25, shared), (26, "short")]
    found = repeated_passages.remove_repeats(_docs(spark, [*texts, (None, shared)]), 100).collect()
    expected = _kept(texts, 100)
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found if r.doc_id is not None} == expected
    assert [bytes(r.kept).decode() for r in found if r.doc_id is None] == [shared]


def test_common_prefixes_from_the_transform():
    draw = np.random.default_rng(3)
    text = np.concatenate([draw.integers(97, 99, 3000), np.full(130, 255)]).astype(np.uint8)
    order = repeated_passages.suffix_order(text, 32)
    data = text.tobytes() + bytes([255]) * 40
    same = [i for i in range(1, len(order)) if data[order[i] : order[i] + 12] == data[order[i - 1] : order[i - 1] + 12]]
    inside = {i for i in same if order[i] < 2980 and order[i - 1] < 2980}
    assert inside <= set(repeated_passages.same_prefix(text[order - 1], 12).tolist())


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    texts = []
    for base in range(6):
        words = _prose(base, 120).split()
        for copy in range(8):
            edited = list(words)
            for at in np.random.default_rng(100 * base + copy).integers(0, 120, copy // 2):
                edited[at] = "changed"
            texts.append((10 * base + copy, " ".join(edited)))
    texts += [(90, None), (91, " \n "), (92, "two words"), (93, "TWO  words"), (94, "two"), (95, texts[0][1].upper().replace("Ñ", "ñ"))]
    sets = {i: _shingles(t) for i, t in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = _groups(sets, links)
    found = near_dedup.near_duplicates(_docs(spark, texts), 85).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (expected[r.doc_id] == r.doc_id) for r in found)


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 2**63, 1500).astype(np.uint64)
    one, other = near_dedup.signatures([np.unique(values[:1000]), np.unique(values[500:])])
    assert (one == other).mean() == pytest.approx(1 / 3, abs=0.15)


def _vectors():
    draw = np.random.default_rng(5)
    rows = []
    for centre in range(12):
        middle = draw.standard_normal(20)
        rows += [((middle + 0.12 * draw.standard_normal(20)).astype(np.float32).tolist(), centre % 2) for _ in range(9)]
    # The first two of these are whole numbers whose cosine is 0.93 exactly.
    rows += [([100.0] + [0.0] * 19, 1), ([93.0, 36.0, 7.0, 2.0, 1.0, 1.0] + [0.0] * 14, 1)]
    return rows + [rows[0], rows[0], (rows[1][0], None), (None, 1), ([0.0] * 20, 1), ([float("nan")] * 20, 1), ([None] * 20, 1), ([1.0, 2.0], 1)]


def test_close_pairs_of_a_crowded_strip_are_all_found():
    draw = np.random.default_rng(2)
    left, right = draw.standard_normal((900, 8)) / 8, draw.standard_normal((700, 8)) / 8
    near = ((left[:, None] - right[None]) ** 2).sum(2) <= 0.02
    found = [pair for i, j in vector_dedup._pairs(left, right, slice(0, 8), 0.02) for pair in zip(i, j, strict=True)]
    assert len(found) == len(set(found))
    assert {pair for pair in found if near[pair]} == set(zip(*np.nonzero(near), strict=True))


@pytest.mark.parametrize("part_rows", [16_384, 7])
def test_near_vectors_match_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_dedup, "PART_ROWS", part_rows)
    rows = _vectors()
    units = {i: np.array(v, float) / np.linalg.norm(v) for i, (v, label) in enumerate(rows[:112]) if label is not None}
    links = [(a, b) for a in units for b in units if a != b and rows[a][1] == rows[b][1] and units[a] @ units[b] >= 0.93]
    expected = _groups(range(len(rows)), links)
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_vectors(table, 0.93).collect()}
    assert found == {i: (sum(a == i for a, _ in links), expected[i]) for i in range(len(rows))}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_long_ids_stay_beside_missing_ones(spark):
    ids = [9007199254740993, None]
    docs = spark.createDataFrame([(i, "a few plain words") for i in ids], "doc_id long, text string").coalesce(1)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (
        near_dedup.near_duplicates(docs),
        repeated_passages.remove_repeats(docs),
        packing.cut_documents(docs, tokenizer),
    ):
        assert {r.doc_id for r in found.collect()} == set(ids)


def test_empty_tables(spark):
    none = _docs(spark, [])
    assert near_dedup.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
