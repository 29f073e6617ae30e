"""Resample documents so that they resemble a target text collection.

A text's features are its words and pairs of neighbouring words, hashed into buckets. A
bucket's gain says how much more frequent it is in the target than among the documents,
and a document's weight is the mean gain of its features. Random noise of the Gumbel
distribution, fixed by the document's id, turns the highest sums of weight and noise into
a draw without replacement in proportion to the weights.

The draw needs exact ranks over all documents, by parallel sorting with regular sampling:
every task sorts its rows, the sorted runs give rows at regular distances, and these give
splitters. Rows between two splitters are at most twice their even share. They are
gathered, sorted in their task, and ranked from the number of rows before them.

Defined results: a missing or empty text has no features and weight 0; repeated rows are
documents of their own, in any order among themselves; equal scores are ordered by id;
an empty table gives an empty result; an empty target makes rare buckets gain a little.
Only the columns for id and text are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vesselflow.llm.words import in_pieces, text_bytes

BUCKETS = 10_000
LEAST_WORDS = 20  # a document has to have to be drawn
MOST_RUNS = 512  # sorted runs; each gives as many splitter candidates as there are runs
LONGEST = 64  # bytes of words that are hashed together
PIECE = 4 << 20  # bytes of text that are hashed together, or one text

_is_word = np.zeros(256, bool)
_is_word[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def _byte_table() -> np.ndarray:
    """What each low byte of a CRC-32 contributes to the next one."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> np.uint32(1))
    return table


_table = _byte_table()


def _appended(crc: np.ndarray, data: np.ndarray | int) -> np.ndarray:
    """The inner state of a checksum after one more byte."""
    return _table[(crc ^ data) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))


def _shift_tables() -> np.ndarray:
    """[n, k, b]: the state that byte k of a state, if it is b, becomes n zero bytes later."""
    tables = [np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])]
    for _ in range(LONGEST):
        tables.append(_appended(tables[-1], np.uint32(0)))
    return np.stack(tables).reshape(-1)


_shifts = _shift_tables()


def feature_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of each word and of each word with the one before it and a space between, and
    how many words come before each text; a text's first word has no pair (its hash there
    is meaningless)."""
    data, offsets = text_bytes(texts)
    data = _lower[data]
    edges = np.flatnonzero(np.diff(_is_word[data], prepend=False, append=False))
    starts, lengths = edges[::2], np.diff(edges)[::2]
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    order = np.argsort(-np.minimum(lengths, LONGEST + 1), kind="stable")
    short = order[np.searchsorted(-lengths[order], -LONGEST) if len(order) else 0 :]
    long = order[: len(order) - len(short)]
    reach = np.searchsorted(-lengths[short], -np.arange(LONGEST), "left")  # words longer than that
    at, states = starts[short], state[short]
    for place in range(LONGEST):
        if not (n := reach[place]):
            break
        states[:n] = _appended(states[:n], data[at[:n] + place])
    state[short] = states
    words = ~state
    for i in long:
        words[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]])
    before = ~_appended(~np.concatenate((words[:0], np.zeros(min(1, len(words)), np.uint32), words[:-1])), np.uint32(0x20))
    base = np.minimum(lengths, LONGEST) * 1024
    pairs = words.copy()
    for k in range(4):
        pairs ^= _shifts[base + k * 256 + ((before >> np.uint32(8 * k)) & np.uint32(0xFF))]
    for i in long:
        pairs[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]], int(before[i]))
    return words, pairs, np.searchsorted(starts, offsets)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in in_pieces(batch, 0, PIECE):
                words, pairs, offsets = feature_hashes(piece.column(0))
                paired = np.ones(len(words), bool)
                paired[offsets[:-1][np.diff(offsets) > 0]] = False
                total += np.bincount(words % BUCKETS, minlength=BUCKETS) + np.bincount(pairs[paired] % BUCKETS, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def weighed(docs: DataFrame, target: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, n_words, n_features and weight (in thousandths) of each document."""
    texts = lambda table: table.select(F.col(text).cast("string").alias("text"))
    own, wanted = bucket_counts(texts(docs)).astype(float), bucket_counts(texts(target)).astype(float)
    ratio = (wanted + 1) * (own.sum() + BUCKETS) / ((own + 1) * (wanted.sum() + BUCKETS))
    gains = np.floor(1000 * np.log(ratio)).astype(np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in in_pieces(batch, 1, PIECE):
                words, pairs, offsets = feature_hashes(piece.column(1))
                paired = gains[pairs % BUCKETS]
                n = np.diff(offsets)
                paired[offsets[:-1][n > 0]] = 0
                features = np.maximum(2 * n - 1, 0)
                sums = np.diff(np.concatenate(([0], np.cumsum(gains[words % BUCKETS] + paired)))[offsets])
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(n), pa.array(features), pa.array(sums // np.maximum(features, 1))], names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema[row_id].dataType.simpleString()
    return docs.select(F.col(row_id).alias("id"), F.col(text).cast("string")).mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")


def ranked(rows: DataFrame) -> DataFrame:
    """rows with their exact rank from 1, by score from the highest on, then id."""
    runs = rows.coalesce(MOST_RUNS).sortWithinPartitions(F.desc("score"), "id").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    run, place = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = {r["run"]: r["count"] for r in runs.groupBy(run.alias("run")).count().collect()}
    p = len(sizes)
    if not p:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    steps = F.element_at(F.lit([-(-sizes.get(i, 1) // p) for i in range(max(sizes) + 1)]), (run + 1).cast("int"))
    regular = runs.where(place % steps == 0).select("score", "id").toArrow().sort_by([("score", "descending"), ("id", "ascending")])
    splitters = regular.take(pa.array(range(p, len(regular), p), pa.int64())).to_pylist()

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row with the number of splitters up to it; batches are sorted."""
        for batch in batches:
            falling, ids = -batch.column("score").to_numpy(), batch.column("id").to_numpy(zero_copy_only=False)
            cuts = []
            for splitter in splitters:
                begin, end = np.searchsorted(falling, -splitter["score"], "left"), np.searchsorted(falling, -splitter["score"], "right")
                cuts.append(begin + np.searchsorted(ids[begin:end], splitter["id"], "left"))
            segment = np.searchsorted(np.array(cuts, np.int64), np.arange(len(batch)), "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment, pa.int32())], names=[*batch.schema.names, "segment"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    parted = runs.select(*rows.columns).mapInArrow(exchange, f"{kinds}, segment int").checkpoint()
    counts = {r["segment"]: r["count"] for r in parted.groupBy("segment").count().collect()}
    before = np.concatenate(([0], np.cumsum([counts.get(i, 0) for i in range(len(splitters) + 1)])))
    within = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "id"))
    return parted.withColumn("rank", within + F.element_at(F.lit([int(n) for n in before]), F.col("segment") + 1)).drop("segment")


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, n_features, weight, score and rank of each document; rank, from 1 on, is that of
    the drawn ones, `percent` hundredths of those with enough words."""
    noise_id = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary")
    uniform = (F.conv(F.substring(F.sha2(noise_id, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weighed(docs, target, row_id, text).withColumn("score", F.col("weight") + noise).checkpoint()
    enough = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(enough).count() * percent // 100
    columns = [F.col("id").alias(row_id), "n_features", "weight", "score"]
    ranks = ranked(scored.where(enough)).select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
    return ranks.union(scored.where(~enough).select(*columns, F.lit(None).cast("long")))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """The drawn documents with all their columns."""
    chosen = importance_draw(docs, target, percent, seed).where("rank IS NOT NULL").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(chosen, docs["doc_id"] == chosen["drawn_id"], "left_semi")
