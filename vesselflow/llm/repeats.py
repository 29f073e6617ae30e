"""Remove passages of 200 bytes or more that stand more than once in a corpus.

A suffix array of a whole corpus fits no task, so repeats are first gathered where they
can be compared. In every stretch of 200 bytes, the smallest hash of its 41-byte grams
marks an anchor. Equal stretches have the same anchor at the same place, so every repeat
is found among the surroundings (up to 359 bytes) of anchors with equal grams. Most grams
stand only once; their anchors go first. Of the others:

* Where all surroundings are equal, they are repeats as a whole.
* Others are compared group by group: the suffixes that begin at the anchor are put into
  a suffix array, and a stack turns the common prefixes of neighbours into a tree of
  intervals. For each interval, how far its members extend alike to the left, and where
  they begin to differ, gives the maximal repeats with all their occurrences.
* Groups with very many different surroundings (around a line that many texts share) are
  split first: a repeat that holds the gram goes on for 80 bytes before or behind it, so
  surroundings are compared with those that agree in either. What is still too many is
  split by the hash of each 200-byte stretch, counted across the cluster.

Equal surroundings are one row from then on, so copies don't add up in a task.

Defined results: a missing text is empty; repeats within one text count, across texts
they don't run on; equal rows are repeats of each other; an empty table gives an empty
result; texts are searched whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.near_duplicates import runs
from vesselflow.llm.words import BASE, INVERSE, mixed, powers, text_bytes
from vesselflow.operators.sizing import broadcast_if_small
from vesselflow.plans.workspace import discard, new_work_dir

LEAST = 200  # bytes that must be equal
GRAM = 41
REACH = LEAST - GRAM + 1  # grams in a stretch of LEAST bytes
BEFORE = REACH - 1  # bytes before an anchor that stretches around it can reach
PIECE = 1 << 18  # bytes that are searched for anchors at once
ROWS = 250  # texts whose bytes are copied at once
TOGETHER = 20_000  # surroundings that one suffix array takes in (some 30 MB); larger groups are split
FREQUENT = 10_000  # a gram with a larger share of the anchors than one in so many is looked up without a shuffle
SIDE = (LEAST - GRAM + 1) // 2  # bytes that repeats reach to on at least one side of the gram

_values = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, 256, dtype=np.uint64)
_up, _down = powers(BASE, PIECE + 1024), powers(INVERSE, PIECE + 1024)


class Rolling:
    """Hashes of any stretches of some bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_values[data] * _up[: len(data)])))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _down[start])


def over_stretches(best: np.ufunc, values: np.ndarray) -> None:
    """Put the best of each value and the REACH - 1 after it in its place."""
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        best(values[:-step], values[step:], out=values[:-step])
        width += step


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of the anchors, hashes of their grams, and of their surroundings, for texts
    that stand in data from each offset to the byte before the next."""
    ends = offsets[1:] - 1
    for core in range(0, len(data), PIECE):
        low, high = max(0, core - BEFORE), min(len(data), core + PIECE + LEAST)
        n = high - low - GRAM + 1
        if n < REACH:
            continue
        rolling = Rolling(data[low:high])
        grams = mixed((rolling.sums[GRAM:] - rolling.sums[:-GRAM]) * _down[:n])
        least = grams.copy()
        over_stretches(np.minimum, least)
        least[n - REACH + 1 :] = 0
        for end in ends[np.searchsorted(ends, low) : np.searchsorted(ends, high)] - low:
            least[max(0, end - LEAST + 1) : end + 1] = 0  # stretches that leave their text
        most = np.concatenate((np.zeros(BEFORE, np.uint64), least))
        over_stretches(np.maximum, most)  # among the stretches around each gram
        at = np.flatnonzero(most[:n] == grams)
        at = at[(at + low >= core) & (at + low < core + PIECE)]
        yield at + low, grams[at], surroundings(rolling, offsets - low, at)


def surroundings(rolling: Rolling, offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of what is around these anchors, up to the ends of their texts."""
    text = np.searchsorted(offsets, at, "right") - 1
    start, end = np.maximum(offsets[text], at - BEFORE), np.minimum(offsets[text + 1] - 1, at + LEAST)
    return rolling(start, end) ^ mixed(((at - start) * 512 + end - at).astype(np.uint64))


def hashes_of(data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What find_anchors gives for anchors known already, in order."""
    grams, around = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for core in range(0, len(data), PIECE):
        here = anchors[slice(*np.searchsorted(anchors, (core, core + PIECE)))]
        if len(here):
            low = max(0, core - BEFORE)
            rolling = Rolling(data[low : core + PIECE + LEAST])
            grams.append(rolling(here - low, here - low + GRAM))
            around.append(surroundings(rolling, offsets - low, here - low))
    return np.concatenate(grams), np.concatenate(around)


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, so that copies of their texts stay small."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def all_anchors(texts: DataFrame) -> DataFrame:
    """doc, at, end (of the surroundings), gram and around of each anchor."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            data, offsets = text_bytes(batch.column(1))
            for at, gram, around in find_anchors(data, offsets):
                text = np.searchsorted(offsets, at, "right") - 1
                own, size = at - offsets[text], np.diff(offsets)[text] - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text)), pa.array(own, pa.int32()), pa.array(np.minimum(own + LEAST, size), pa.int32()),
                    pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)),
                ], names=["doc", "at", "end", "gram", "around"])

    return texts.select("doc", "text").mapInArrow(anchors, "doc long, at int, end int, gram long, around long")


class Side(NamedTuple):
    """The bytes on one side of an anchor, nearest first."""

    data: bytes
    number: int  # of the bytes, padded to a common length
    size: int

    @classmethod
    def of(cls, data: bytes) -> Side:
        return cls(data, int.from_bytes(data.ljust(LEAST, b"\0"), "big"), len(data))

    def shared(self, other: Side) -> int:
        """The length of the common prefix."""
        return min(self.size, other.size, LEAST - ((self.number ^ other.number).bit_length() + 7) // 8)


def maximal_repeats(segments: list[tuple[bytes, int]]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """The repeats of at least LEAST bytes around a gram that all segments share, given each
    segment's bytes without the gram and the gram's place in it: for each set of segments
    that agree up to the same place behind the gram, the bytes behind it and the members
    that agree far enough before it, each with the number of bytes before it."""
    right = [Side.of(data[at:]) for data, at in segments]
    left = [Side.of(data[:at][::-1]) for data, at in segments]
    suffixes = sorted(range(len(segments)), key=lambda i: right[i].data)
    place = {i: k for k, i in enumerate(sorted(suffixes, key=lambda i: left[i].data))}
    # Open intervals: length of the common prefix and first member. A shorter prefix closes the longer ones.
    opened: list[tuple[int, int]] = []
    for i in range(1, len(suffixes) + 1):
        prefix = right[suffixes[i - 1]].shared(right[suffixes[i]]) if i < len(suffixes) else -1
        begin = i - 1
        while opened and opened[-1][0] > prefix:
            length, begin = opened.pop()
            members = sorted(suffixes[begin:i], key=place.__getitem__)
            reach = [0, *(left[a].shared(left[b]) for a, b in zip(members, members[1:])), 0]
            found = [(m, far) for m, far in zip(members, map(max, reach, reach[1:])) if far + length >= BEFORE]
            if found:
                yield length, found
        if prefix >= 0 and (not opened or opened[-1][0] < prefix):
            opened.append((prefix, begin))


SEGMENT = "key long, gram long, around long, anchor int, segment binary"
COVERED = "gram long, around long, start int, end int"


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeats_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What repeats cover in each of the surroundings, sorted by key, of equal grams."""

    def batch_of(found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], names=["gram", "around", "start", "end"])

    found: list[tuple[int, int, int, int]] = []
    for group in runs(batches):
        key, around, anchor, segment = (group[name].to_pylist() for name in ("gram", "around", "anchor", "segment"))
        covered: dict[int, list[tuple[int, int]]] = {}
        for length, members in maximal_repeats(list(zip(segment, anchor))):
            for member, far in members:
                covered.setdefault(member, []).append((-far, GRAM + length))
        found += [(key[k], around[k], *span) for k, spans in covered.items() for span in _merged(spans)]
        if len(found) > 5000:
            yield batch_of(found)
            found = []
    yield batch_of(found)


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every stretch of LEAST bytes in the surroundings, where it begins before the gram,
    and a hash of both. (Without the gram, BEFORE bytes are left of it.)"""
    for whole in batches:
        for row in range(0, len(whole), 500):
            batch = whole.slice(row, 500)
            segments = batch.column("segment")
            data = np.frombuffer(b"".join(segments.to_pylist()), np.uint8)
            sizes = pc.binary_length(segments).to_numpy()
            many = sizes - BEFORE + 1
            of = np.repeat(np.arange(len(batch)), many)
            place = np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many)
            start, begin = place - batch.column("anchor").to_numpy()[of], (np.cumsum(sizes) - sizes)[of] + place
            hashes = Rolling(data)(begin, begin + BEFORE) ^ mixed(start.astype(np.uint64)) ^ batch.column("gram").to_numpy().view(np.uint64)[of]
            rows = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [batch.column("gram").take(rows), batch.column("around").take(rows), pa.array(start, pa.int32()), pa.array(hashes.view(np.int64))],
                names=["gram", "around", "start", "hash"])


def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings, without the gram, of the anchors that are listed for each text."""
    for batch in in_parts(batches):
        data, offsets = text_bytes(batch.column(0))
        lists = batch.column(1)
        anchors = np.sort(lists.flatten().to_numpy() + np.repeat(offsets[:-1], lists.value_lengths().to_numpy()))
        grams, around = hashes_of(data, offsets, anchors)
        text = np.searchsorted(offsets, anchors, "right") - 1
        starts, ends = np.maximum(offsets[text], anchors - BEFORE), np.minimum(offsets[text + 1] - 1, anchors + LEAST)
        held = data.tobytes()
        yield pa.RecordBatch.from_arrays([
            pa.array(grams.view(np.int64)), pa.array(grams.view(np.int64)), pa.array(around.view(np.int64)), pa.array(anchors - starts, pa.int32()),
            pa.array([held[s:a] + held[a + GRAM : e] for s, a, e in zip(starts.tolist(), anchors.tolist(), ends.tolist())], pa.binary()),
        ], names=["key", "gram", "around", "anchor", "segment"])


def by_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings once for each side that is long enough, the key made of its SIDE bytes."""
    for whole in batches:
        for row in range(0, len(whole), 500):
            batch = whole.slice(row, 500)
            sizes, anchors = pc.binary_length(batch.column("segment")).to_numpy(), batch.column("anchor").to_numpy()
            rolling = Rolling(np.frombuffer(b"".join(batch.column("segment").to_pylist()), np.uint8))
            middle, grams = np.cumsum(sizes) - sizes + anchors, batch.column("gram").to_numpy().view(np.uint64)
            for long_enough, begin, mark in ((anchors >= SIDE, middle - SIDE, 1), (sizes - anchors >= SIDE, middle, 2)):
                here = np.flatnonzero(long_enough)
                keys = mixed(rolling(begin[here], begin[here] + SIDE) + np.uint64(mark)) ^ grams[here]
                rows = batch.take(pa.array(here))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *rows.columns[1:]], names=rows.schema.names)


def union_of_spans(lists: pa.ListArray) -> pa.ListArray:
    """The maximal runs that the spans of each list cover; both are start * 2**32 + end."""
    spans, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    order = np.lexsort((spans, row))
    spans, row = spans[order], row[order]
    starts, ends = (row << 32) + (spans >> 32), np.maximum.accumulate((row << 32) + (spans & 0xFFFFFFFF))
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(spans)), bool), starts[1:] > ends[:-1])))
    last = np.append(first[1:], len(spans))[: len(first)] - 1
    runs = (starts[first] & 0xFFFFFFFF) << 32 | (ends[last] & 0xFFFFFFFF)
    offsets = np.searchsorted(row[first], np.arange(len(lists) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(runs))


def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column's lists of spans as runs."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], union_of_spans(batch.columns[-1])], names=[*batch.schema.names[:-1], "runs"])


def with_grams(anchors: DataFrame, grams: DataFrame) -> DataFrame:
    """The anchors whose gram is in grams, which has columns gram and n, its anchors.
    A gram that holds more than 1 / FREQUENT of all anchors would crowd a task of a
    shuffle; there are fewer than FREQUENT of them, so they are broadcast."""
    frequent = F.col("n") * FREQUENT > anchors.count()
    few = F.broadcast(grams.where(frequent).select("gram"))
    others = anchors.join(few, "gram", "left_anti").join(grams.where(~frequent).select("gram"), "gram")
    return anchors.join(few, "gram").unionByName(others)


def repeated_runs(texts: DataFrame) -> DataFrame:
    """doc and runs (start * 2**32 + end of each maximal covered run, in order) for each text
    with a repeat. texts has columns doc, a number for each different text, and text."""
    spark = texts.sparkSession
    folder, first = new_work_dir(spark, "repeats"), new_work_dir(spark, "anchors")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    all_anchors(texts).write.parquet(first)
    found = spark.read.parquet(first)
    again = stored(found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "grams")
    found = stored(with_grams(found, again), "anchors")
    discard(spark, first)

    # Of equal surroundings, one stands for all. If there are more, it is a repeat as a whole.
    kinds = stored(found.groupBy("gram", "around").agg(
        F.count("*").alias("n"), *(F.first(name).alias(name) for name in ("doc", "at", "end"))), "kinds")
    several = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.select("gram", "doc", "at").join(several, "gram")
    cuts = stored(wanted.groupBy("doc", (F.col("kinds") > TOGETHER).alias("crowded")).agg(F.collect_list("at").alias("cuts")), "cuts")

    def segments(cuts: DataFrame) -> DataFrame:
        return texts.join(broadcast_if_small(cuts.select("doc", "cuts")), "doc").select("text", "cuts").mapInArrow(cut_segments, SEGMENT)

    grouped = segments(cuts.where("NOT crowded"))
    sides = stored(segments(cuts.where("crowded")).mapInArrow(by_sides, SEGMENT), "sides")
    alike = sides.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    sides = sides.join(alike, "key")
    grouped = grouped.union(sides.where(F.col("kinds") <= TOGETHER).drop("kinds")).repartition("key").sortWithinPartitions("key")
    crowded = sides.where(F.col("kinds") > TOGETHER).drop("key", "kinds").dropDuplicates(["gram", "around"])
    hashed = stored(crowded.mapInArrow(stretches, "gram long, around long, start int, hash long"), "stretches")
    again = hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    # Starts lie within BEFORE bytes before the gram, so these lists are short.
    start = F.col("start") + BEFORE
    starts = hashed.join(again, "hash").groupBy("gram", "around").agg(F.collect_set(F.shiftleft(start.cast("long"), 32) + start + LEAST).alias("spans"))
    split = starts.mapInArrow(merge_spans, "gram long, around long, runs array<long>").select("gram", "around", F.explode("runs").alias("run")).select(
        "gram", "around", (F.shiftright("run", 32) - BEFORE).cast("int").alias("start"), (F.col("run").bitwiseAND(0xFFFFFFFF) - BEFORE).cast("int").alias("end"))
    whole = kinds.where("n > 1").select(
        "gram", "around", (-F.least(F.lit(BEFORE), "at")).alias("start"), (F.col("end") - F.col("at")).alias("end"))
    covered = grouped.mapInArrow(repeats_in_groups, COVERED).union(split).union(whole)

    spans = found.select("gram", "around", "doc", "at").join(covered, ["gram", "around"])
    span = F.shiftleft((F.col("at") + F.col("start")).cast("long"), 32) + F.col("at") + F.col("end")
    runs_of = spans.select("doc", span.alias("span")).groupBy("doc").agg(F.collect_list("span").alias("spans"))
    runs_of = runs_of.mapInArrow(merge_spans, "doc long, runs array<long>")
    result = runs_of.checkpoint()
    discard(spark, folder)
    return result


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of each document without every byte
    that a repeated stretch of 200 bytes covers."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), text.alias("text"))
    found = repeated_runs(texts.select("doc", "text")).withColumnRenamed("doc", "of")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                kept, at, removed = hashlib.sha256(), 0, [(cut >> 32, cut & 0xFFFFFFFF) for cut in cuts.as_py() or []]
                for start, end in removed:
                    kept.update(data[at:start])
                    at = end
                kept.update(data[at:])
                rows.append((len(data), sum(end - start for start, end in removed), len(removed), kept.hexdigest()))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    joined = texts.join(broadcast_if_small(found), F.col("doc") == F.col("of"), "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
