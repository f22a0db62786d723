"""Secrets in texts: known forms, and strings whose characters look random.

Known forms are assignments to a password or key name, access key ids and long hexadecimal runs.
Beyond these, a window slides over every long unbroken string of key characters. The window's
Shannon entropy, kept up to date by incremental counts, is compared with a threshold for the
string's character class; windows above it form a span. A string can hold a name and its value, or
parts between separators, so its parts are judged by their own class as well. An allow-list
suppresses strings and values that look random and aren't secret.
"""

from __future__ import annotations

import hashlib
import math
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import blocks, map_arrow, read_corpus

# (kind, pattern, group whose length counts, least length)
KNOWN_FORMS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
VALUE = re.compile(r"[^=]+(?:=+\Z)?")  # between equals signs, with trailing padding
PART = re.compile(r"[A-Za-z0-9]{%d,}" % WINDOW)
HEX_RUN = re.compile(r"[0-9a-f]{%d,}|[0-9A-F]{%d,}" % (WINDOW, WINDOW))
# Least entropy in bits of a window of 20 characters, by character class. Random strings reach
# about 3.3 (hexadecimal) and 4.0 (letters and digits); words joined by dashes stay near 3.5.
THRESHOLDS = {"hex": 3.0, "alphanumeric": 3.75, "base64": 3.85}
ALLOWED = [
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"(sha(1|256|384|512)|md5)-[A-Za-z0-9+/=]+",  # published digests
    r"(.{0,4}(0123456789|abcdefghij[k-z]*|ABCDEFGHIJ[K-Z]*))+.{0,4}",  # alphabets, with a few other characters
]
PLACEHOLDER = "[secret]"
# x log2(x) of the counts in a window, by count.
_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def character_class(text: str) -> str | None:
    """The class whose threshold applies; None for strings without both letters and digits."""
    if not (re.search("[0-9]", text) and re.search("[A-Za-z]", text)):
        return None
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    return "alphanumeric" if text.isalnum() else "base64"


def random_spans(text: str, threshold: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged windows of ``text`` whose entropy reaches ``threshold``.

    The entropy of a window is log2(window) - sum(n * log2(n)) / window over its character counts n,
    so a step changes two terms of the sum.
    """
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, c in enumerate(text):
        if i >= window:
            gone = text[i - window]
            counts[gone] -= 1
            total -= _TERM[counts[gone] + 1] - _TERM[counts[gone]]
        n = counts[c] = counts.get(c, 0) + 1
        total += _TERM[n] - _TERM[n - 1]
        start = i - window + 1
        if start >= 0 and math.log2(window) - total / window >= threshold:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, with those that overlap or touch joined."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def candidate_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int]]:
    """Random-looking spans of an unbroken string of key characters.

    Allowed values are cut out. What lies between them is judged as a whole, then each part between
    separators, then each hexadecimal run. A run with a random window is one key and counts whole.
    """
    if allowed.fullmatch(text):
        return []
    edges = [0]
    for m in VALUE.finditer(text):
        if m.end() - m.start() >= WINDOW and allowed.fullmatch(m[0]):
            edges += m.span()
    edges.append(len(text))
    spans = []

    def judge(start: int, end: int) -> None:
        name = character_class(text[start:end])
        if name:
            found = random_spans(text[start:end], THRESHOLDS[name])
            spans.extend([(start, end)] if found and name == "hex" else [(start + a, start + b) for a, b in found])

    for start, end in zip(edges[::2], edges[1::2]):
        judge(start, end)
        for part in PART.finditer(text, start, end):
            if allowed.fullmatch(part[0]):
                continue
            if part.span() != (start, end):
                judge(*part.span())
            for run in HEX_RUN.finditer(text, *part.span()):
                if run.span() != part.span():
                    judge(*run.span())
    return merged(spans)


def find_secrets(text: str, allowed: re.Pattern) -> tuple[list, list]:
    """(known, random): spans (start, order of the kind, kind, end) sorted by start, then kind."""
    known = []
    for order, (kind, pattern, group, least) in enumerate(KNOWN_FORMS):
        known += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    random = []
    for m in CANDIDATE.finditer(text):
        random += [(m.start() + a, len(KNOWN_FORMS), "entropy", m.start() + b)
                   for a, b in candidate_spans(m[0], allowed)]
    return sorted(known), sorted(random)


def joined(spans: list) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def redact(text: str, spans: list, placeholder: str = PLACEHOLDER) -> str:
    """``text`` with every stretch covered by spans replaced by one placeholder."""
    parts, at, covered = [], 0, -1
    for start, _, _, end in sorted(spans):
        if start > covered:
            parts += [text[at:start], placeholder]
        covered = max(covered, end)
        at = covered
    return "".join(parts) + text[at:]


def scan_secrets(docs: DataFrame, allow: list[str] = ALLOWED) -> DataFrame:
    """One row per document: counts and spans of secrets.

    Spans are kind:start:end in code points, end exclusive. A null or empty text has no secrets.
    """
    pattern = "|".join(f"(?:{a})" for a in allow) or "(?!)"

    def scan(batch: pa.RecordBatch):
        allowed = re.compile(pattern)
        for block in blocks(batch):
            rows = []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                known, random = find_secrets(text or "", allowed)
                kinds = [k for _, _, k, _ in known]
                every = sorted(known + random)
                rows.append((doc_id, *(kinds.count(k) for k, *_ in KNOWN_FORMS),
                             hashlib.sha256(joined(known).encode()).hexdigest(), joined(every)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2)],
                names=[str(i) for i in range(6)])

    return map_arrow(docs.select("doc_id", "text"), scan, "doc_id long, n_assign long, n_access long, n_hex long, "
                     "base_sha256 string, spans string")


def redact_documents(docs: DataFrame, allow: list[str] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a placeholder and ``n_chars`` counted anew."""
    pattern = "|".join(f"(?:{a})" for a in allow) or "(?!)"

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        allowed = re.compile(pattern)
        return texts.map(lambda t: redact(t, sum(find_secrets(t, allowed), [])) if t else t)

    return docs.withColumn("text", clean("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents hold passwords, keys and other secrets."""
    return scan_secrets(read_corpus(spark, sf_dir, "documents"))
