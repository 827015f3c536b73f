"""Personal data in text: patterns propose, validators confirm, context adjusts the score.

E-mail addresses, IP addresses, payment cards and international phone numbers are taken
whenever pattern and validator agree, and so are bank account numbers (checked modulo 97) that
have their country's length.  Bank account numbers of other countries, shorter cards and
national phone numbers can be mistaken for other figures, so words near them decide.  Each pattern scans a text once, in time linear in its length.

A null text is empty and has no spans.  Repeated rows give the same spans; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "card_short", "phone_national")
ALWAYS = KINDS[:4]
KEEP_FROM = 0.6
CONTEXT_CHARS = 40

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: The rest is only looked ahead at, so that another number can begin within it.
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?=((?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)")
_NATIONAL = re.compile(r"(?<![0-9+])(?:\([0-9]{2,5}\)|0[0-9]{1,4})[ /.-]?[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])")

#: Characters of an international bank account number, by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

#: Words near a span that speak for its kind, in English, German, French and Spanish.
_CONTEXT = {
    "iban": re.compile(r"\b(?:iban|bank|account|konto|compte|cuenta)\b", re.I),
    "card_short": re.compile(r"\b(?:card|credit|amex|karte|carte|tarjeta)\b", re.I),
    "phone_national": re.compile(r"\b(?:phone|call|tel|mobile|fax|telefon|appelez|llame|tel[eé]fono)\b", re.I),
}
_BEFORE_CONTEXT = 0.4


class Span(NamedTuple):
    """A find in code points, end exclusive."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is right for a payment card."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    plain = account.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Finds each @ with a domain and reads the local part back from it, so no run is scanned twice."""
    free = 0
    for match in _AT_DOMAIN.finditer(text):
        before = text[free : match.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        free = match.start() + 1
        if local:
            yield match.start() - local, match.end()
            free = match.end()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Ends each number at its country's length, as words in capitals after it look like more groups.

    With a country that sets no length, all groups count.
    """
    free = 0
    for match in _IBAN.finditer(text):
        account = match[0] + match[1]
        if length := _IBAN_LENGTHS.get(account[:2]):
            whole = re.match(rf"(?: ?[A-Z0-9]){{{length}}}\b", account)
            account = whole[0] if whole else ""
        if match.start() >= free and mod_97(account):
            free = match.start() + len(account)
            yield match.start(), free


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that pass their pattern and validator."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if len(match[0]) >= 13 and luhn(digits := _digits(match[0])) and 13 <= len(digits) <= 19:
            yield "card" if len(digits) >= 16 else "card_short", *match.span()
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= len(_digits(match[0])) <= 15:
                yield "phone", *match.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for match in _NATIONAL.finditer(text):
        yield "phone_national", *match.span()


def find_spans(text: str) -> list[Span]:
    """All accepted spans by kind, then start.

    A find that depends on context gives way to any other that it overlaps.
    """
    proposed = sorted((KINDS.index(kind), start, end) for kind, start, end in _proposed(text))
    found: list[Span] = []
    for order, start, end in proposed:
        kind = KINDS[order]
        if kind in ALWAYS:
            found.append(Span(kind, start, end, 1.0))
            continue
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        length_known = kind == "iban" and text[start : start + 2] in _IBAN_LENGTHS
        score = _BEFORE_CONTEXT + 0.3 * length_known + 0.3 * bool(_CONTEXT[kind].search(near))
        if score >= KEEP_FROM and not any(s.start < end and start < s.end for s in found):
            found.append(Span(kind, start, end, score))
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in capitals; overlapping spans become one."""
    kept, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            kept += [text[at : span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*kept, text[at:]])


def scan_documents(docs: DataFrame) -> DataFrame:
    """doc_id and every document's spans (kind, start, end, score)."""

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(text)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    # Ids go as text, because pandas would round long ones next to a missing one.
    found = docs.select(F.col("doc_id").cast("long").cast("string"), text).mapInPandas(
        scanned, "doc_id string, spans array<struct<kind string, start long, end long, score double>>"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def redact_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in the text replaced.  Null texts stay null."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text if text is None else redact(text, find_spans(text)))

    return docs.withColumn(text_column, redacted(F.col(text_column)))
