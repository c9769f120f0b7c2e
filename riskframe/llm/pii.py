"""Personal data in texts.

Regular expressions propose spans, checksums and number ranges confirm them,
and words nearby raise or lower the score of the kinds that a pattern alone
cannot tell from other numbers. Spans can be reported or replaced.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources import read_table

#: Kinds that their pattern and check settle, in the order of a report.
BASE_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """``start`` to ``end`` (exclusive) in code points."""

    kind: str
    start: int
    end: int


class ContextKind(NamedTuple):
    """A kind whose spans need a score of 1 or more from pattern, checksum and words nearby."""

    kind: str
    pattern: re.Pattern[str]
    score: float
    #: How many characters of a match belong to the span, 0 for none; without it, all do.
    length: Callable[[str], int] | None
    words: re.Pattern[str]
    word_score: float


_WORD = re.compile(r"[A-Z0-9]+")
#: Characters, without spaces, of the shortest account number in a country whose length is not known.
SHORTEST_ACCOUNT = 12


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


#: Characters of an account number, without spaces, by country.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}


def account_length(match: str) -> int:
    """Characters of ``match`` up to the end of the account number it starts with, 0 without one.

    Words and numbers after an account number can look like further groups of
    it, so the country's length tells where it ends; if the check digits are
    wrong there, the whole match is tried. For other countries they alone decide.
    """
    ends = {word.end() - match.count(" ", 0, word.end()): word.end() for word in _WORD.finditer(match)}
    length = ACCOUNT_LENGTHS.get(match[:2])
    tried = [length, max(ends)] if length else range(max(ends), SHORTEST_ACCOUNT - 1, -1)
    return next((ends[n] for n in tried if n in ends and mod_97(match[:ends[n]])), 0)


#: Characters before and after a span in which words count.
CONTEXT = 40
CONTEXT_KINDS = (
    ContextKind("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), 1.0, account_length,
                re.compile(r"\b(?:iban|account|konto|compte|cuenta)\b", re.I), 0.5),
    ContextKind("secret", re.compile(r"\b(?=[0-9A-Za-z]*[0-9])(?=[0-9A-Za-z]*[A-Za-z])[0-9A-Za-z]{24,128}\b"), 0.5, None,
                re.compile(r"\b(?:token|secret|password|passwd|api[_ -]?key|access[_ -]?key)\b", re.I), 0.5),
    ContextKind("national_id", re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"), 0.5, None,
                re.compile(r"\b(?:ssn|social security|national id|tax id)\b", re.I), 0.5),
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_SPACED = re.compile(r"[0-9](?:[ -]?[0-9])+")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]+")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield Span("email", start, done)
        at = text.find("@", max(at + 1, done))


def _addresses(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        if run[0].count(".") < 3:
            continue
        parts = list(_NUMBER.finditer(text, *run.span()))
        for i in range(0, len(parts) - 3, 4):
            if all(len(p[0].lstrip("0")) < 4 and int(p[0].lstrip("0") or 0) < 256 for p in parts[i:i + 4]):
                yield Span("ip", parts[i].start(), parts[i + 3].end())


def _numbers(text: str, kind: str, pattern: re.Pattern[str], least: int, most: int) -> Iterator[Span]:
    for found in pattern.finditer(text):
        digits = "".join(_NUMBER.findall(found[0]))
        if least <= len(digits) <= most and (kind != "card" or luhn(digits)):
            yield Span(kind, *found.span())


def find_base(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, payment cards and phone numbers, by kind and then by place.

    Spans are what scanning from the left for a kind's pattern gives; each
    kind takes time in proportion to the text, however long its runs are.
    """
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += _addresses(text)
        spans += _numbers(text, "card", _SPACED, 16, 19)
        spans += _numbers(text, "phone", _DIALLED, 8, 15)
    return spans


def find_in_context(text: str, taken: list[Span]) -> list[Span]:
    """Spans of the kinds that need a checksum or words nearby, apart from those in ``taken``."""
    spans: list[Span] = []
    if not _DIGIT.search(text):
        return spans
    for kind in CONTEXT_KINDS:
        at = 0
        while found := kind.pattern.search(text, at):
            start, end = found.span()
            if kind.length:
                end = start + kind.length(found[0])
            # what only looked like a span may hold the start of a real one
            at = max(end, start + 1)
            if end == start:
                continue
            near = text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]
            score = kind.score + kind.word_score * bool(kind.words.search(near))
            if score >= 1 and not any(s.start < end and start < s.end for s in (*taken, *spans)):
                spans.append(Span(kind.kind, start, end))
    return spans


def listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def redact(text: str) -> str:
    """The text with every span replaced by its kind, such as ``<email>``; of spans that overlap, the first counts."""
    spans = find_base(text)
    parts, done = [], 0
    for span in sorted((*spans, *find_in_context(text, spans)), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += [text[done:span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join((*parts, text[done:])) if parts else text


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts per kind, ``base_sha256`` and ``spans`` for every row of ``docs`` (doc_id, text).

    ``spans`` lists all spans as ``kind:start:end``; ``base_sha256`` is the
    hash of the list of base kinds alone, to compare runs by. NULL counts as
    an empty text, which has no spans.
    """

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.zeros((len(batch), len(BASE_KINDS)), np.int64)
            hashes, spans = [], []
            for i, text in enumerate(batch["text"]):
                base = find_base(text)
                counts[i] = [sum(s.kind == kind for s in base) for kind in BASE_KINDS]
                hashes.append(hashlib.sha256(listed(base).encode()).hexdigest())
                spans.append(listed(base + find_in_context(text, base)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base_sha256": hashes, "spans": spans}
                               | {f"n_{kind}": counts[:, k] for k, kind in enumerate(BASE_KINDS)})

    columns = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        scanned, f"doc_id long, {columns}, base_sha256 string, spans string")


def redacted(text: Column) -> Column:
    """``text`` without personal data; NULL stays NULL."""

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return replaced(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars`` brought up to date."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
