"""Mine hard negatives: rows of another label that are nearly as near as a positive.

Components are rounded down to whole steps, so scores are exact whole numbers. Rows are
searched by Fagin's threshold algorithm, block by block: every dimension has a list of the
block's rows by their component. For an anchor, each list is read from the end that its
component's sign prefers. Every row met is scored in full. The components where the
lists stand give a threshold that no row still unseen exceeds; once it lies strictly
below what is wanted, the rest need not be read.

1. Each anchor's positives: the best other rows of its label.
2. Each positive opens a window of scores, from `low` to `high` hundredths of its own. The
   best rows of other labels in a window are its hard negatives. The lists are read until
   the threshold is below the last wanted row of every window.

Defined results: rows without a label, or whose vector is missing or holds a missing or
non-finite number, take no part, nor do those of another size than most; components
beyond 16,384 count as that; rows with the same id count as one; equal scores are
ordered by id; an empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.vectors import BLOCK_ROWS, best, matrix, search_blocks, usable_vectors

STEPS = 256  # for each unit of a component
LARGEST = 1 << 22  # steps; sums of products stay exact in doubles
DEPTH = 32  # rows of each list that are read first


class SortedLists:
    """The rows of a block by each of their components."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.order = np.argsort(values, axis=0)

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows not met before, their scores, and the most that any row still unseen can have.
        Once fewer rows are unseen than the lists would be read on, these come together."""
        n, used = len(self.ids), np.flatnonzero(anchor)
        unseen, begin, depth = np.ones(n, bool), 0, DEPTH if len(used) else n
        while begin < n:
            end = n if np.count_nonzero(unseen) <= depth * len(used) else min(begin + depth, n)
            met = np.zeros(n, bool)
            if end < n:
                places = np.arange(begin, end)[:, None]
                met[self.order[np.where(anchor[used] > 0, n - 1 - places, places), used]] = True
                last = self.order[np.where(anchor[used] > 0, n - end, end - 1), used]
                threshold = float(self.values[last, used] @ anchor[used])
            else:
                met[:], threshold = True, -np.inf
            rows = np.flatnonzero(met & unseen)
            unseen[rows] = False
            yield rows, (self.values @ anchor)[rows] if 4 * len(rows) > n else self.values[rows] @ anchor, threshold
            if not unseen.any():
                return
            begin, depth = end, depth * 2


def best_in_windows(lists: SortedLists, anchor: np.ndarray, allowed: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the k best allowed rows in it and their scores."""
    rows, scores = np.zeros(0, np.int64), np.zeros(0)
    floor = lows.min()
    for more, new, threshold in lists.read(anchor):
        keep = allowed[more] & (new >= floor)
        rows, scores = np.concatenate((rows, more[keep])), np.concatenate((scores, new[keep]))
        enough = True
        for low, high in zip(lows, highs):
            if low <= high and threshold >= low:
                inside = scores[(scores >= low) & (scores <= high)]
                enough &= len(inside) >= k and threshold < np.partition(inside, -k)[-k]
        if enough:
            break
    order = np.lexsort((lists.ids[rows], -scores))
    rows, scores = rows[order], scores[order]
    found = []
    for low, high in zip(lows, highs):
        inside = np.flatnonzero((scores >= low) & (scores <= high))[:k]
        found.append((rows[inside], scores[inside]))
    return found


def hard_negatives(
    table: DataFrame, is_anchor: Column, row_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score."""
    found = usable_vectors(table.where(F.col(label).isNotNull()), row_id, vector, F.xxhash64(label).alias("label"), is_anchor.alias("asks"))
    blocks = max(1, -(-found.count // BLOCK_ROWS))
    empty = F.lit(None).cast("array<struct<id:bigint,score:double>>").alias("wanted")
    rows = found.rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "vector", "label", empty)
    anchors = found.rows.where("asks").select("id", "vector", "label")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    def steps(vectors: pa.Array) -> np.ndarray:
        return np.clip(np.floor(matrix(vectors) * STEPS), -LARGEST, LARGEST)

    def by_label(block: pa.Table) -> dict[int, SortedLists]:
        ids, labels, values = block["id"].to_numpy(), block["label"].to_numpy(), steps(block["vector"])
        return {int(one): SortedLists(ids[of], labels[of], values[of]) for one in np.unique(labels) for of in [labels == one]}

    def find_positives(block: dict[int, SortedLists], asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        anywhere, out = np.array([np.inf]), []
        for anchor, values, own in zip(asked.column("id").to_numpy(), steps(asked.column("vector")), asked.column("label").to_numpy()):
            if (lists := block.get(int(own))) is not None:
                ((rows, scores),) = best_in_windows(lists, values, lists.ids != anchor, -anywhere, anywhere, positives)
                out += zip([anchor] * len(rows), lists.ids[rows], scores)
        yield batch_of(out, ["anchor_id", "other", "score"])

    def all_rows(block: pa.Table) -> SortedLists:
        return SortedLists(block["id"].to_numpy(), block["label"].to_numpy(), steps(block["vector"]))

    def find_negatives(lists: SortedLists, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        out = []
        columns = asked.column("id").to_numpy(), steps(asked.column("vector")), asked.column("label").to_numpy(), asked.column("wanted").to_pylist()
        for anchor, values, own, wanted in zip(*columns):
            scores = np.array([int(w["score"]) for w in wanted])
            windows = best_in_windows(lists, values, lists.labels != own, -(-low * scores // 100), high * scores // 100, negatives)
            for positive, (rows, found) in zip(wanted, windows):
                out += zip([anchor] * len(rows), lists.ids[rows], found, [positive["id"]] * len(rows), [positive["score"]] * len(rows))
        yield batch_of(out, ["anchor_id", "other", "score", "positive_id", "positive_score"])

    asking = anchors.select(everywhere.alias("block"), "id", "vector", "label", empty)
    near = best(search_blocks(rows, asking, by_label, find_positives, "anchor_id long, other long, score double"), ["anchor_id"], positives)
    wanted = near.groupBy(F.col("anchor_id").alias("of")).agg(F.collect_list(F.struct(F.col("other").alias("id"), "score")).alias("wanted")).checkpoint()
    # A positive with a score below 0 has an empty window.
    asking = anchors.join(wanted, F.col("id") == F.col("of")).select(everywhere.alias("block"), "id", "vector", "label", "wanted")
    schema = "anchor_id long, other long, score double, positive_id long, positive_score double"
    hard = best(search_blocks(rows, asking, all_rows, find_negatives, schema), ["anchor_id", "positive_id", "positive_score"], negatives)
    return hard.select(
        "anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))


def batch_of(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """A batch of ids and scores, told apart by their names."""
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.float64() if "score" in name else pa.int64()) for name, column in zip(names, columns)], names=names)
