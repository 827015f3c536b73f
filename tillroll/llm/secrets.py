"""Secrets in text: fixed patterns, and strings that a tokenizer cannot read as words.

Assigned passwords and keys, cloud access keys and long hexadecimal numbers are taken wherever
their pattern matches.  Beyond them, a string of letters, digits and a few signs is random if
it falls into many tokens for its length, because a vocabulary learned from text holds parts
of words, not of keys.  Digests of known sizes, unique identifiers and plain numbers look random too but are no
secrets, so they are passed over, and so are names in which no letter meets a digit.

Each text is read whole, in time linear in its length.  A null text is empty.  Repeated rows
give the same finds; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which finds at the same place are listed.
KINDS = ("assign", "access", "hex", "random")
ALWAYS = KINDS[:3]
#: A random string has fewer characters per token than this; words have about four.
CHARS_PER_TOKEN = 2.2

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_DIGEST_SIZES = (32, 40, 56, 64, 96, 128)
_HARMLESS = re.compile(
    r"[0-9_+/=-]+|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    rf"|{'|'.join(f'[0-9a-fA-F]{{{size}}}' for size in _DIGEST_SIZES)}|sha(?:256|384|512)-[A-Za-z0-9+/]+=*"
)
_MIXED = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer strings are tokenised in pieces, as the tokenizer's time grows with the square of a word.
_PIECE = 256


class Find(NamedTuple):
    """A find in code points, end exclusive."""

    start: int
    end: int
    kind: str


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks, read once per worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("text", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(string: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string has too few characters per token to be made of words."""
    if _HARMLESS.fullmatch(string) or not _MIXED.search(string):
        return False
    pieces = [string[i : i + _PIECE] for i in range(0, len(string), _PIECE)]
    return len(string) < CHARS_PER_TOKEN * sum(len(encoding.encode_ordinary(piece)) for piece in pieces)


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[Find]:
    """All finds by start, then kind.  Random strings give way to finds that they overlap."""
    found = [Find(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [Find(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [Find(*m.span(), "hex") for m in _HEX.finditer(text)]
    strings = [Find(*m.span(), "random") for m in _STRING.finditer(text) if is_random(m[0], encoding)]
    if strings:
        strings = _apart(strings, found)
    return sorted(found + strings, key=lambda f: (f.start, KINDS.index(f.kind)))


def _apart(strings: list[Find], others: list[Find]) -> list[Find]:
    """The ``strings`` that overlap none of the ``others``; both are read once, in order."""
    free, taken = [], sorted(others)
    at = reached = 0
    for string in strings:
        while at < len(taken) and taken[at].start < string.end:
            reached = max(reached, taken[at].end)
            at += 1
        if reached <= string.start:
            free.append(string)
    return free


def redact(text: str, finds: list[Find]) -> str:
    """The text with every find replaced by [SECRET]; those that overlap become one."""
    merged: list[tuple[int, int]] = []
    for find in finds:
        if merged and find.start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], find.end))
        else:
            merged.append((find.start, find.end))
    edges = [(0, 0), *merged, (len(text), len(text))]
    return "[SECRET]".join(text[left[1] : right[0]] for left, right in pairwise(edges))


def scan_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and every document's finds (start, end, kind)."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(tokenizer_path)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            finds = [[f._asdict() for f in find_secrets(text, encoding)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(finds, kind)], ["doc_id", "finds"])

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(
        scanned, "doc_id long, finds array<struct<start: long, end: long, kind: string>>"
    )
