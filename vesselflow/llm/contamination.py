"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names (capitalised words) and units become
typed placeholders, everything else stays as lower-case words. Windows of five template
words are hashed and joined with those of the benchmark. Windows with at most one word
beside their placeholders would match any table of numbers, so there the values count. An item counts as found in a
document when enough of its windows stand there and the placeholders agree: each value
of the item is replaced by one and the same value throughout, so a question asked with
other numbers is caught, but not a text that merely has the same turns of phrase. A
document may hold a question several times with different values, so the placeholders
are compared for each place where the item may begin.

Defined results: missing and empty texts, and items with fewer words than a window,
match nothing; equal documents and equal items each give their own rows; an empty
table on either side gives an empty result; texts are searched whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.words import SPACES, HashSet, hash_windows, hash_words

WINDOW = 5
PUNCTUATION = b"!\"#$&'()*+,-/:;<=>?@[\\]^_`{|}~."
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons l ml liter liters litre litres gallon "
    "gallons s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars euro euros cent cents percent % mph kmh"
).split()
NAME, NUMBER, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)

# Windows of the benchmark up to which workers get their hashes (8 bytes each) to skip
# the windows of documents that match none. A larger benchmark is joined without that.
MOST_HASHES = 2_000_000

WINDOWS = "id long, at long, named boolean, hash long, size long, slots array<struct<place:int,kind:int,value:long>>"
SLOTS = pa.list_(pa.struct([("place", pa.int32()), ("kind", pa.int32()), ("value", pa.int64())]))


def template_windows(batches: Iterator[pa.RecordBatch], wanted: HashSet | None = None) -> Iterator[pa.RecordBatch]:
    """For texts with an id, the windows of their templates (only wanted ones, if given):
    the place of the first word, the hash, the number of windows in the text, and the
    value hash of every placeholder by its place in the window. Each text has two
    templates: one with names as placeholders (named), and one with names as plain
    words, which also matches where capitals are lost or everything is in capitals."""
    units = HashSet(hash_words(pa.array([" ".join(UNITS)]), fold=True).hashes)
    for batch in batches:
        words = hash_words(batch.column(1), SPACES + PUNCTUATION, fold=True)
        if len(words.starts) < WINDOW:
            continue
        first, second = words.data[words.starts], words.data[np.minimum(words.starts + 1, len(words.data) - 1)]
        upper = lambda b: (b >= 65) & (b <= 90)
        kind = np.zeros(len(first), np.uint64)
        kind[units.find(words.hashes)] = UNIT
        kind[(first >= 48) & (first <= 57)] = NUMBER
        with_names = np.where(upper(first) & ~upper(second) & (kind == 0), NAME, kind)
        sizes = np.diff(words.offsets) - WINDOW + 1
        for named, kinds in ((True, with_names), (False, kind)):
            hashes = hash_windows(np.where(kinds > 0, kinds, words.hashes), WINDOW)
            typed = np.cumsum(np.concatenate(([0], kinds > 0)))
            bare = typed[WINDOW:] - typed[:-WINDOW] >= WINDOW - 1
            hashes = np.where(bare, hash_windows(words.hashes, WINDOW), hashes)
            hashes = hashes if named else ~hashes
            at = np.arange(len(hashes)) if wanted is None else wanted.find(hashes)
            text = np.searchsorted(words.offsets, at, "right") - 1
            inside = at + WINDOW <= words.offsets[text + 1]
            at, text = at[inside], text[inside]
            slots = [[
                {"place": k, "kind": int(kinds[i + k]), "value": int(words.hashes[i + k].view(np.int64))}
                for k in range(WINDOW) if kinds[i + k] and not bare[i]
            ] for i in at]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text)), pa.array(at - words.offsets[text]), pa.array(np.full(len(at), named)),
                pa.array(hashes[at].view(np.int64)), pa.array(sizes[text]), pa.array(slots, SLOTS),
            ], names=["id", "at", "named", "hash", "size", "slots"])


def find_occurrence(size: int, matches: list[dict], least: float) -> tuple[int, bool] | None:
    """The number of windows of an item of `size` windows in its best occurrence in a
    document, and whether all occurrences have other values; None if there is none.

    matches: for each window of the item (at) that stands in the document, where the item
    would begin (start) and which values took the place of which (swaps). For every such
    beginning, each window is taken where it stands nearest to its expected place: first
    only those exactly there, then those moved by up to half an item (words were put in
    or left out), then all (its parts stand apart).
    """
    places: dict[int, dict[int, list]] = defaultdict(dict)
    for m in matches:
        places[m["at"]][m["start"]] = [(s["kind"], s["item"], s["doc"]) for s in m["swaps"]]
    starts = {at: sorted(found) for at, found in places.items()}
    most, reworded = 0, True
    for begin, _ in Counter(start for found in starts.values() for start in found).most_common():
        nearest = []
        for at, found in starts.items():
            i = bisect_left(found, begin)
            start = min(found[max(i - 1, 0) : i + 1], key=lambda start: abs(start - begin))
            nearest.append((abs(start - begin), places[at][start]))
        for reach in (0, (size + WINDOW) // 2, float("inf")):
            taken = [swaps for distance, swaps in nearest if distance <= reach]
            if len(taken) < size * least:
                continue
            swaps = {swap for window in taken for swap in window}
            values = len({(kind, item) for kind, item, _ in swaps})
            if 10 * (len(swaps) - values) <= 2 * values:
                most = max(most, len(taken))
                reworded = reworded and any(item != doc for _, item, doc in swaps)
        if most == size and not reworded:
            break
    return (most, reworded) if most else None


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id, item_id, n_windows, share and reworded for each benchmark item found in a
    document: how many of the item's windows stand there, their share of all its windows
    (at least `least`), and whether placeholders hold other values than the item's
    wherever it occurs.
    A document and item are recognised by their ids."""
    as_id = lambda df, key: df.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = as_id(benchmark, "item_id").mapInArrow(template_windows, WINDOWS).checkpoint()
    hashes = items.select("hash").distinct()
    wanted = None
    if 0 < hashes.count() <= MOST_HASHES:
        found = hashes.toArrow().column(0).to_numpy().view(np.uint64)
        wanted = docs.sparkSession.sparkContext.broadcast(found)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return template_windows(batches, None if wanted is None else HashSet(wanted.value))

    hits = as_id(docs, "doc_id").mapInArrow(search, WINDOWS).select(
        F.col("id").alias("doc_id"), F.col("at").alias("doc_at"), "hash", F.col("slots").alias("doc_slots"))
    items = items.select(F.col("id").alias("item_id"), "at", "named", "hash", "size", "slots")
    swaps = F.transform("slots", lambda slot, i: F.struct(
        slot["kind"].alias("kind"), slot["value"].alias("item"), F.get("doc_slots", i)["value"].alias("doc")))
    match = F.struct("at", (F.col("doc_at") - F.col("at")).alias("start"), swaps.alias("swaps"))
    pairs = hits.join(items, "hash").groupBy("doc_id", "item_id", "named").agg(
        F.first("size").alias("size"), F.collect_list(match).alias("matches"),
    ).where(F.size(F.array_distinct("matches.at")) >= F.col("size") * least)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_pylist()
            found = [find_occurrence(size, matches.as_py(), least) for size, matches in zip(sizes, batch.column(3))]
            here = [i for i, occurrence in enumerate(found) if occurrence]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(here, pa.int64())), batch.column(1).take(pa.array(here, pa.int64())),
                pa.array([found[i][0] for i in here], pa.int64()), pa.array([found[i][0] / sizes[i] for i in here], pa.float64()),
                pa.array([found[i][1] for i in here], pa.bool_()),
            ], names=["doc_id", "item_id", "n_windows", "share", "reworded"])

    found = pairs.select("doc_id", "item_id", "size", "matches").mapInArrow(
        check, "doc_id long, item_id long, n_windows long, share double, reworded boolean")
    return found.groupBy("doc_id", "item_id").agg(
        F.max("n_windows").alias("n_windows"), F.max("share").alias("share"), F.min("reworded").alias("reworded"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs in which no benchmark item was found."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"].cast("long") == leaked["leaked_id"], "left_anti")
