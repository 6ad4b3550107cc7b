"""Find credentials in texts: certain patterns by themselves, weak parts only beside a part that completes them.

A credential often has several parts: an identifier, a secret, an endpoint. A bare random-looking word or a host name
alone says little, but a secret close to an identifier or an endpoint does. So the scan collects parts by role and joins
their intervals, each widened by SCOPE characters, within the text. No part completes one that it overlaps.

Addresses are full of long mixed words, such as titles. Only a segment that changes between cases and digits all the time
counts as random there, and the address around it is a part of its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.texts import documents, map_documents, small_batches, text_or_empty

SCOPE = 200
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Base kinds in the order that decides between findings with one start.
KINDS = ("assign", "access", "hex", "identifier", "random", "endpoint")

IDENTIFIER = re.compile(r"\b(?:client|account|access|user|login)[_-]?(?:id|name)?[\"']?\x20*[:=]\x20*[\"']?[\w.@-]{4,}", re.I)
#: What a random-looking run is made of, and what has to follow its start in the same word.
RUN, KINDS_OF_LETTERS = re.compile(r"[A-Za-z0-9+/_=-]{20,}"), [re.compile(c) for c in ("[0-9]", "[A-Z]", "[a-z]")]
#: A scheme or host name before a colon, read once from its first character, then what makes it an address.
NAME = re.compile(r"(?<![a-z0-9+.-])[a-z0-9+.-]++(?=://[^\s\"'<>]|:[0-9]{2,5}\b)")
SCHEME, HOST = re.compile(r"\b[a-z]"), re.compile(r"\b[a-z0-9-]+(?:\.[a-z0-9-]+)+\Z")
REST = re.compile(r"://[^\s\"'<>]+|:[0-9]{2,5}\b")
#: A whole segment of an address that could be random, and the places within words where it changes between cases and digits.
SEGMENT = re.compile(r"(?<![\w+-])(?=[\w+-]*[0-9])(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+-]{20,}", re.ASCII)
CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
#: Characters per change at most. Random letters and digits have 2.5 on average; of 20 of them, 96% stay within this.
CHANGE_EVERY = 4
#: What completes a weak part, and what each kind counts as.
ROLES = {"assign": "secret", "hex": "secret", "random": "secret", "access": "identifier", "identifier": "identifier", "endpoint": "endpoint"}
COMPLETED_BY = {"random": ("identifier", "endpoint"), "identifier": ("secret",), "endpoint": ("secret",)}

Part = tuple[int, int, str]
SPANS = "doc_id long, spans array<struct<kind string, start int, end int, base boolean>>"


def certain_parts(text: str) -> list[Part]:
    """Findings that are reported wherever they stand. Plain substring searches rule out most texts first."""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if max(map(len, text.split()), default=0) >= 32:
        found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def address_parts(text: str, start: int, end: int) -> list[Part]:
    """An address, cut at its random segments."""
    parts, at = [], start
    for m in SEGMENT.finditer(text, start, end):
        if len(CHANGE.findall(m[0])) * CHANGE_EVERY >= len(m[0]):
            parts += [(at, m.start(), "endpoint"), (m.start(), m.end(), "random")]
            at = m.end()
    return [p for p in (*parts, (at, end, "endpoint")) if p[0] < p[1]]


def address_spans(text: str) -> list[tuple[int, int]]:
    """Addresses with a scheme, and host names with a port."""
    found, at = [], 0
    for name in NAME.finditer(text):
        kind = SCHEME if text.startswith("://", name.end()) else HOST
        if name.end() > at and (start := kind.search(text, max(at, name.start()), name.end())):
            at = REST.match(text, name.end()).end()
            found.append((start.start(), at))
    return found


def random_runs(word: str) -> list[tuple[int, int]]:
    """Runs of letters and digits with a digit, a capital and a small letter between their start and the end of the word."""
    runs = [m.span() for m in RUN.finditer(word)]
    if not runs:
        return runs
    backwards = word[::-1]
    last = min(len(word) - m.end() if (m := kind.search(backwards)) else -1 for kind in KINDS_OF_LETTERS)
    return [run for run in runs if run[0] <= last]


def weak_parts(text: str, certain: list[Part]) -> list[Part]:
    """Candidates that don't overlap a certain finding."""
    found, addresses = [], []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "identifier") for m in IDENTIFIER.finditer(text)]
        addresses = address_spans(text)
        found += [p for a in addresses for p in address_parts(text, *a)]
    at = 0
    for word in text.split():
        if len(word) >= 20:
            at = text.index(word, at)
            own = [(at + start, at + end, "random") for start, end in random_runs(word)]
            found += [p for p in own if not (i := bisect_left(addresses, (p[1],))) or addresses[i - 1][1] <= p[0]]
            at += len(word)
    if not certain:
        return found
    certain = sorted(certain)
    starts = [c[0] for c in certain]
    ends = running_ends(certain)
    return [p for p in found if not (i := bisect_left(starts, p[1])) or ends[i - 1] <= p[0]]


def running_ends(parts: list[Part]) -> list[int]:
    """For parts by start: the largest end so far."""
    ends = []
    for _, end, _ in parts:
        ends.append(max(end, ends[-1]) if ends else end)
    return ends


def completed(weak: list[Part], parts: list[Part], scope: int = SCOPE) -> list[Part]:
    """Interval join: the weak parts with a complementary part beside them, at most ``scope`` characters away."""
    by_role = {}
    for role in ("identifier", "secret", "endpoint"):
        own = [p for p in parts if ROLES[p[2]] == role]
        by_role[role] = (sorted(p[0] for p in own), sorted(p[1] for p in own))

    def near(part: Part, role: str) -> bool:
        starts, ends = by_role[role]
        before, behind = bisect_right(ends, part[0]), bisect_left(starts, part[1])
        return (before > 0 and ends[before - 1] >= part[0] - scope) or (
            behind < len(starts) and starts[behind] <= part[1] + scope
        )

    return [p for p in weak if any(near(p, role) for role in COMPLETED_BY[p[2]])]


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): kind, start and end in code points of every finding, by start and kind.

    A missing or empty text has none; every row gives one row. ``base`` marks findings that need no second part.
    """

    def find(row: dict) -> Iterator[dict]:
        text = row["text"]
        certain = certain_parts(text)
        weak = weak_parts(text, certain)
        found = [(s, KINDS.index(k), e, True) for s, e, k in certain]
        if weak:
            found += [(s, KINDS.index(k), e, False) for s, e, k in completed(weak, certain + weak)]
        spans = [{"kind": KINDS[k], "start": s, "end": e, "base": base} for s, k, e, base in sorted(found)]
        yield {"doc_id": row["doc_id"], "spans": spans}

    return map_documents(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")), SPANS, find)


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each finding replaced by its kind in brackets; overlapping findings become one."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every finding masked in ``text``; other columns, missing texts and all rows stay."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return small_batches(docs).withColumn("text", mask("text"))


def masked(text: str) -> str:
    certain = certain_parts(text)
    weak = weak_parts(text, certain)
    found = certain + (completed(weak, certain + weak) if weak else [])
    return redacted(text, found) if found else text


def listed(spans: F.Column) -> F.Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential findings of all documents, counted by kind and listed."""
    found = scan(documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]
    ]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
