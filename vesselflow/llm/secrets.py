"""Find secrets in texts: by form, and by how many guesses a value would take.

Three kinds of span are recognised by form: `assign` (a credential's name with a value
of 6 or more characters), `access` (cloud access key ids) and `hex` (24 or more hex
digits). A fourth, `guess`, covers the values that follow a wider set of credential
names. Such a value is cut, by dynamic programming, into the sequence of listed words,
dates, repeats, keyboard walks and brute-force stretches that takes the fewest guesses
in all; a value that takes many is a secret, and one like "changeme2024" is not. Letters
are a word only if they are in the dictionary that the caller gives, most frequent words
first; without one, only words common in passwords are known.

Defined results: a missing text counts as empty and has no spans; equal rows give
equal rows; an empty table gives an empty result; texts are searched whole.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret)[_-]?key)"""
    r"""["']?[\x20\t]{0,8}(?:=>|[:=])[\x20\t]{0,8}["']?([^\s"'<>,;]{6,})""", re.IGNORECASE | re.ASCII)
# Every match of the patterns above holds one of these; texts without them skip the search.
NAMES = ("pass", "pwd", "secret", "token", "credential", "key")
KINDS = ("assign", "access", "hex", "guess")

SECRET_GUESSES = 10.0  # log10 of the guesses from which a value counts as a secret

# Words common in passwords and placeholders, most common first.
COMMON_WORDS = (
    "password", "admin", "secret", "changeme", "welcome", "letmein", "test", "example", "token", "user", "login", "master",
    "default", "dummy", "sample", "demo", "none", "null", "true", "false", "undefined", "your", "my", "the", "key", "api",
    "value", "here", "insert", "placeholder", "redacted", "hidden", "monkey", "dragon", "sunshine", "princess", "football",
    "baseball", "shadow", "superman", "iloveyou", "hello", "summer", "winter", "spring", "autumn", "root", "guest", "public",
)
WORD_COST = {word: math.log10(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
SHORTEST_WORD, LONGEST_WORD = 3, 20  # of a dictionary
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEY = {a + b for row in KEYBOARD_ROWS for a, b in zip(row, row[1:])}
NEXT_KEY |= {pair[::-1] for pair in NEXT_KEY}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.](?:0[1-9]|1[0-2])[-/.](?:19|20)?\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)


def word_costs(dictionary: Iterable[str] = ()) -> dict[str, float]:
    """log10 of the guesses for each word: its place in the dictionary, behind the common ones."""
    costs = dict(WORD_COST)
    for word in dictionary:
        if SHORTEST_WORD <= len(word) <= LONGEST_WORD:
            costs.setdefault(word.lower(), math.log10(len(costs) + 2))
    return costs


def dictionary_of(tokenizer: str) -> list[str]:
    """The whole words in the vocabulary of a tokenizer's JSON definition that marks word ends,
    in the order in which they were learned, so frequent ones first."""
    tokens = json.loads(tokenizer)["model"]["vocab"]
    return [t.removesuffix("</w>") for t in sorted(tokens, key=tokens.get) if re.fullmatch("[a-z]+</w>", t)]


def _brute(text: str) -> float:
    """log10 of the guesses for each character of a stretch, by the kinds of character in it."""
    kinds = ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10))
    known = sum(size for test, size in kinds if any(map(test, text)))
    return len(text) * math.log10(known + 33 * any(not c.isalnum() for c in text) or 95)


def guess_cost(value: str, words: Mapping[str, float] = WORD_COST) -> float:
    """log10 of the guesses for a value under its cheapest segmentation."""
    n, low = len(value), value.lower()
    spans: dict[int, list[tuple[int, float]]] = {}  # by end: start and cost

    def add(start: int, end: int, cost: float) -> None:
        spans.setdefault(end, []).append((start, cost))

    for start in range(n):
        for end in range(start + 2, min(n, start + LONGEST_WORD) + 1):
            if (cost := words.get(low[start:end])) is not None:
                add(start, end, cost + 0.3 * (value[start:end] != low[start:end]))
        if m := DATE.match(value, start):
            add(start, m.end(), 2.1 if m.end() - start == 4 else 4.6)
    for m in REPEAT.finditer(value):
        if m.end() - m.start() >= 3:
            add(m.start(), m.end(), _brute(m[1]) + math.log10((m.end() - m.start()) / len(m[1])))
    start = 0
    for end in range(1, n + 1):
        if end == n or low[end - 1 : end + 1] not in NEXT_KEY:
            if end - start >= 3:
                add(start, end, math.log10(47 * 4 * (end - start)))
            start = end

    each = _brute(value) / max(n, 1)
    best = [0.0] * (n + 1)
    for end in range(1, n + 1):
        best[end] = min([best[end - 1] + each, *(best[s] + cost for s, cost in spans.get(end, ()))])
    return best[n]


def find_spans(text: str, words: Mapping[str, float] = WORD_COST) -> list[tuple[int, int, int]]:
    """start, kind (its place in KINDS) and end of each span, in order."""
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text) if guess_cost(m[1], words) >= SECRET_GUESSES]
    return sorted(found)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


SCANNED = "n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string"


def scanned(texts: pd.Series, words: Mapping[str, float]) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = find_spans(text, words)
        counts = [sum(kind == k for _, kind, _ in spans) for k in range(4)]
        base = _listed([s for s in spans if s[1] != 3])
        rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), _listed(spans)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_guess", "base_sha256", "spans"])


def masked(texts: pd.Series, words: Mapping[str, float]) -> pd.Series:
    def mask(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for start, _, end in find_spans(text, words):
            if end > at:
                parts += [text[at:start], "[secret]" if start >= at else ""]
                at = end
        return "".join([*parts, text[at:]])

    return texts.map(mask).astype(object)


def secret_spans(docs: DataFrame, dictionary: Iterable[str] = ()) -> DataFrame:
    """Per document, the number of spans of each kind, all spans as kind:start:end (code
    points, end exclusive), and the SHA-256 of the list of those found by form."""
    words = docs.sparkSession.sparkContext.broadcast(word_costs(dictionary))

    @F.pandas_udf(SCANNED)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return scanned(texts, words.value)

    return docs.select("doc_id", scan(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")


def mask_secrets(docs: DataFrame, dictionary: Iterable[str] = ()) -> DataFrame:
    """docs with every secret in its text replaced by "[secret]"."""
    words = docs.sparkSession.sparkContext.broadcast(word_costs(dictionary))

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return masked(texts, words.value)

    return docs.withColumn("text", mask("text"))
