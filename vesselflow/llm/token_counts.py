"""Count the tokens of texts as a BPE tokenizer with word ends gives them.

Most words of a text are one token each. Which strings of the vocabulary those are is
proved once in every worker by encoding each of them alone; a word part among them
counts as one without being merged. Only other word parts go through the tokenizer's
merges, and their counts are remembered, so a text costs little more than splitting
it at white space. White space separates tokens and the tokenizer's clean-up never
reaches across it, so the counts of the words add up to the count of the text.

Words with characters outside ASCII are cleaned and split by the tokenizer's own rules
first. A text that holds one of its special strings is encoded as a whole.

Defined results: a missing text counts as empty (0 tokens); equal rows give equal
rows; an empty table gives an empty result; texts of any length are counted whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word parts of lower-case ASCII text, as the tokenizer splits it before merging.
ASCII_PARTS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")
PLAIN = re.compile(rb"[!-~]+")  # characters that the tokenizer's byte alphabet leaves as they are
WORD_END = "</w>"
REMEMBERED = 1_000_000  # words whose counts a worker keeps at once


def whole_tokens(tokenizer) -> dict[bytes, int]:
    """The ASCII word parts that the tokenizer gives as one token: each candidate of the
    vocabulary (a lower-case string with a word end) is encoded alone."""
    found = [t[: -len(WORD_END)] for t in tokenizer.get_vocab() if t.endswith(WORD_END)]
    found = [t for t in found if t.isascii() and (m := ASCII_PARTS.fullmatch(t.encode())) and m[0]]
    encoded = tokenizer.encode_batch(found, add_special_tokens=False)
    return {t.encode(): 1 for t, e in zip(found, encoded) if len(e.ids) == 1}


class WordCounts(dict):
    """Tokens of each white-space separated, lower-cased word, worked out when asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.whole = tokenizer, tokenizer.model, whole_tokens(tokenizer)
        self.clean, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str

    def merged(self, text: str) -> int:
        """Tokens of a text without special strings: cleaned, split and merged."""
        parts = self.split(self.clean(text))
        return sum(1 if part.encode() in self.whole else len(self.model.tokenize(part)) for part, _ in parts)

    def __missing__(self, word: bytes) -> int:
        if PLAIN.fullmatch(word):
            whole, merge = self.whole, self.model.tokenize
            n = sum(1 if part in whole else len(merge(part.decode())) for part in ASCII_PARTS.findall(word))
        else:
            n = self.merged(word.decode())
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n
        return n


_counters: dict[str, tuple[WordCounts, list[bytes]]] = {}


def _counter(definition: str) -> tuple[WordCounts, list[bytes]]:
    """This worker's counter for the tokenizer, made on first use, and its special strings."""
    if definition not in _counters:
        from tokenizers import Tokenizer

        special = [t["content"].encode().lower() for t in json.loads(definition).get("added_tokens", [])]
        _counters[definition] = WordCounts(Tokenizer.from_str(definition)), special
    return _counters[definition]


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) per document.

    definition is the content of the tokenizer's JSON file, so only the caller needs
    the file. The tokenizer lower-cases, drops white space and marks word ends.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts, special = _counter(shared.value)

        def count(text: str) -> int:
            data = text.encode().lower()
            if any(s in data for s in special):
                return len(counts.tokenizer.encode(text, add_special_tokens=False).ids)
            return sum(map(counts.__getitem__, data.split()))

        for texts in batches:
            yield texts.map(count).astype("int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
