"""Nearest vectors by inner product, through a few random projections.

Inner products become distances when each vector gets one more component that gives all
the same length. A Gaussian projection to a few dimensions keeps distances in this sense:
the squared projected distance, divided by the squared distance, follows a chi-square
distribution. So once the next candidates, in the order of their projected distance, are
farther away than that distribution allows for anything nearer than the k-th best so
far, the search stops. The chosen chance to miss a neighbour is the only parameter.

1. A bounded sample is projected and cut into cells by a kd-tree. Every row goes to its
   cell; a cell with very many rows, such as copies, is several blocks.
2. The sample also gives each query a first bound for its k-th best. The query goes to the
   blocks whose cells pass the test with that bound.
3. Each block has a kd-tree of its projected rows. A query takes its leaves from the
   nearest on and scores their rows with the original vectors, until the test holds.

Defined results: rows whose vector is missing, zero or holds a missing or non-finite
number take no part, nor do those of another size than most; rows with the same id count
as one; equal scores are ordered by id; an empty table gives an empty result. Only the
columns for id and vector are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.vectors import BLOCK_ROWS, best, matrix, one_each, search_blocks, usable_vectors

DIMENSIONS = 8  # of the projection; even
MISS = 0.01  # accepted chance to miss a neighbour
SAMPLE = 8192  # vectors, about, that the cells and the first bounds are taken from
LEAF = 128  # rows of a leaf
TOGETHER = 512  # queries that are searched at once


def chi_square_limit(miss: float) -> float:
    """The value that a chi-square variable with DIMENSIONS degrees of freedom exceeds with
    probability `miss`."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        above = exp(-middle / 2) * sum((middle / 2) ** i / factorial(i) for i in range(DIMENSIONS // 2))
        low, high = (middle, high) if above > miss else (low, middle)
    return high


class Projection:
    """Projects vectors after giving all of them the length of the longest."""

    def __init__(self, size: int, largest: float):
        self.axes = np.random.Generator(np.random.PCG64(17)).normal(size=(size + 1, DIMENSIONS))
        self.largest = largest

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.largest - np.einsum("ij,ij->i", vectors, vectors), 0))
        return vectors @ self.axes[:-1] + rest[:, None] * self.axes[-1]

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.axes[:-1]

    def reach(self, vectors: np.ndarray, scores: np.ndarray, limit: float) -> np.ndarray:
        """The squared projected distance beyond which rows with more than these scores
        aren't expected. Rounding can't put copies on different sides of it."""
        lengths = np.einsum("ij,ij->i", vectors, vectors) + self.largest
        return limit * np.maximum(lengths - 2 * scores, 0) + 1e-9 * lengths


def kd_parts(points: np.ndarray, most: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, list]:
    """The leaves of a kd-tree with at most `most` points each, the bounds of their cells, and
    the tree itself: (dimension, value, part below, part above), or a leaf's number."""
    leaves, lows, highs = [], [], []

    def split(rows: np.ndarray, low: np.ndarray, high: np.ndarray):
        if len(rows) > most:
            axis = int(np.ptp(points[rows], axis=0).argmax())
            at = float(np.median(points[rows, axis]))
            below = points[rows, axis] < at
            if below.any():  # else more than half of the points are equal here
                middle_high, middle_low = high.copy(), low.copy()
                middle_high[axis] = middle_low[axis] = at
                return axis, at, split(rows[below], low, middle_high), split(rows[~below], middle_low, high)
        leaves.append(rows)
        lows.append(low)
        highs.append(high)
        return len(leaves) - 1

    everywhere = np.full(points.shape[1], np.inf)
    tree = split(np.arange(len(points)), -everywhere, everywhere)
    return leaves, np.array(lows), np.array(highs), tree


def cell_of(tree, points: np.ndarray) -> np.ndarray:
    """The leaf whose cell each point lies in."""
    out = np.zeros(len(points), np.int64)

    def sort_in(node, rows: np.ndarray) -> None:
        if isinstance(node, int):
            out[rows] = node
        elif len(rows):
            below = points[rows, node[0]] < node[1]
            sort_in(node[2], rows[below])
            sort_in(node[3], rows[~below])

    sort_in(tree, np.arange(len(points)))
    return out


def gaps(points: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    out = np.zeros((len(points), len(lows)))
    for axis in range(points.shape[1]):
        at = points[:, axis, None]
        out += np.maximum(np.maximum(lows[:, axis] - at, at - highs[:, axis]), 0) ** 2
    return out


class Block:
    """The rows of a block by the leaves of their kd-tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        points = projection.rows(vectors)
        leaves, *_ = kd_parts(points, LEAF)
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.projection = ids[order], vectors[order], projection
        self.ends = np.cumsum([0, *map(len, leaves)])
        self.lows = np.array([points[rows].min(axis=0) for rows in leaves])
        self.highs = np.array([points[rows].max(axis=0) for rows in leaves])

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """query, row and score of up to k rows, and those equal to the last, for each query,
        none below its bound."""
        far = gaps(self.projection.queries(vectors), self.lows, self.highs)
        order = np.argsort(far, axis=1)
        scores = np.full((len(ids), len(self.ids)), -np.inf)
        top, active, at, step = np.repeat(bounds[:, None], k, axis=1), np.arange(len(ids)), 0, 1
        while len(active) and at < len(self.lows):
            # No leaf from here on is nearer than the next one.
            reach = self.projection.reach(vectors[active], top[active, 0], limit)
            active = active[far[active, order[active, at]] <= reach]
            leaves = order[active, at : at + step]
            for leaf in np.unique(leaves):
                who = active[(leaves == leaf).any(axis=1)]
                begin, end = self.ends[leaf : leaf + 2]
                found = vectors[who] @ self.vectors[begin:end].T
                found[ids[who][:, None] == self.ids[begin:end]] = -np.inf
                scores[who, begin:end] = found
                top[who] = np.partition(np.concatenate((top[who], found), axis=1), -k, axis=1)[:, -k:]
            at, step = at + step, step * 2
        last = top[:, 0]
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(last), last, 0)))
        query, row = np.nonzero((scores >= (last - slack)[:, None]) & (scores > -np.inf))
        # Equal vectors get equal scores only if each is summed on its own.
        exact = np.concatenate([
            (vectors[query[i : i + 50_000]] * self.vectors[row[i : i + 50_000]]).sum(axis=1) for i in range(0, len(query), 50_000)] or [np.zeros(0)])
        order = np.lexsort((self.ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        chosen = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[chosen], row[chosen], exact[chosen]


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 20, row_id: str = "vec_id", vector: str = "embedding", miss: float = MISS) -> DataFrame:
    """query_id, rank (from 1), the row's id and score: for each row that is_query holds for,
    the k other rows with the largest inner products."""
    spark = table.sparkSession
    found = usable_vectors(table.where(F.exists(vector, lambda x: x != 0)), row_id, vector, is_query.alias("asks"))
    rows, limit = found.rows, chi_square_limit(miss)
    projection = Projection(found.size, found.largest)
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / max(1, found.count)))
    sample = one_each(rows.where(chosen).select("id", "vector").toArrow())
    sample_ids, sample_vectors = sample["id"].to_numpy(), matrix(sample["vector"]) if len(sample) else np.zeros((0, found.size))
    points = projection.rows(sample_vectors)
    _, lows, highs, tree = kd_parts(points, max(16, int(BLOCK_ROWS * len(points) / max(1, found.count))))
    shared = spark.sparkContext.broadcast((projection, sample_ids, sample_vectors, lows, highs, tree))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row with its cell."""
        projection, *_, tree = shared.value
        for batch in batches:
            if len(batch):
                cells = cell_of(tree, projection.rows(matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([pa.array(cells), *batch.columns], names=["cell", "id", "vector"])

    kind = rows.schema["vector"].dataType.simpleString()
    placed = rows.select("id", "vector").mapInArrow(place, f"cell long, id long, vector {kind}").checkpoint()
    # At most as many cells as the sample has leaves.
    parts = {r["cell"]: -(-r["count"] // BLOCK_ROWS) for r in placed.groupBy("cell").count().collect()}
    firsts = np.concatenate(([0], np.cumsum([parts.get(cell, 0) for cell in range(len(lows))])))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with a bound for its k-th best, for every block that may hold better ones."""
        projection, sample_ids, sample_vectors, lows, highs, _ = shared.value
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                ids, vectors = part.column(0).to_numpy(), matrix(part.column(1))
                scores = np.concatenate((vectors @ sample_vectors.T, np.full((len(ids), k), -np.inf)), axis=1)
                scores[:, : len(sample_ids)][ids[:, None] == sample_ids] = -np.inf
                bounds = np.partition(scores, -k, axis=1)[:, -k]
                bounds -= 1e-9 * (1 + np.abs(np.where(np.isfinite(bounds), bounds, 0)))
                query, cell = np.nonzero(gaps(projection.queries(vectors), lows, highs) <= projection.reach(vectors, bounds, limit)[:, None])
                blocks = np.diff(firsts)[cell]
                again = np.repeat(np.arange(len(query)), blocks)
                block = firsts[cell[again]] + np.arange(len(again)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                who = pa.array(query[again])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block), part.column(0).take(who), part.column(1).take(who), pa.array(bounds).take(who)], names=["block", "id", "vector", "bound"])

    first_of = F.element_at(F.lit([int(f) for f in firsts]), (F.col("cell") + 1).cast("int"))
    parts_of = F.element_at(F.lit([int(p) for p in np.diff(firsts)]), (F.col("cell") + 1).cast("int"))
    rows_of = placed.select((first_of + F.pmod(F.xxhash64("id"), parts_of)).alias("block"), "id", "vector", F.lit(None).cast("double").alias("bound"))
    queries = rows.where("asks").select("id", "vector").mapInArrow(ask, f"block long, id long, vector {kind}, bound double")

    def build(block: pa.Table) -> Block:
        return Block(block["id"].to_numpy(), matrix(block["vector"]), shared.value[0])

    def search(block: Block, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(asked), TOGETHER):
            part = asked.slice(at, TOGETHER)
            ids = part.column("id").to_numpy()
            query, row, score = block.nearest(ids, matrix(part.column("vector")), part.column("bound").to_numpy(), k, limit)
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(block.ids[row]), pa.array(score)], names=["query_id", "other", "score"])

    near = best(search_blocks(rows_of, queries, build, search, "query_id long, other long, score double"), ["query_id"], k)
    return near.select("query_id", "rank", F.col("other").alias(row_id), "score")
