"""Search blocks of vectors: every block's rows lie in one task, which then reads the
queries sent to it a batch at a time. So a task holds one block, however many queries
come, and a block has a bounded number of rows, however many of them are alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192


class Vectors(NamedTuple):
    """rows: id, vector and what else was asked for; count: of the rows; size: of each
    vector; largest: the largest squared length."""

    rows: DataFrame
    count: int
    size: int
    largest: float


def usable_vectors(table: DataFrame, row_id: str, vector: str, *others: Column) -> Vectors:
    """The rows whose vector has finite numbers only. Where vectors differ in size, those of
    the most frequent size count (of several, the smallest)."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table.select(F.col(row_id).cast("long").alias("id"), F.col(vector).alias("vector"), *others)
    rows = rows.where(F.col("id").isNotNull() & finite & (F.size("vector") > 0))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("largest"))
    top = sizes.orderBy(F.desc("n"), "size").first()
    if top is None:
        return Vectors(rows, 0, 0, 0.0)
    return Vectors(rows.where(F.size("vector") == top["size"]), top["n"], top["size"], top["largest"])


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors, all of one size, as the rows of a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def one_each(rows: pa.Table) -> pa.Table:
    """The rows without those whose id came before."""
    return rows.take(pa.array(np.sort(np.unique(rows["id"].to_numpy(), return_index=True)[1])))


def search_blocks(
    rows: DataFrame, queries: DataFrame, build: Callable[[pa.Table], object],
    search: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str,
) -> DataFrame:
    """What search(build(the rows of a block), some of its queries) yields, for all blocks.
    Of a block's rows with the same id, one counts.
    Both tables name a row's block in their column `block` and have the same columns."""
    columns = [c for c in rows.columns if c != "block"]
    both = rows.select("block", F.lit(False).alias("asks"), *columns).unionByName(queries.select("block", F.lit(True).alias("asks"), *columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, built = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            key, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                if key[start] != block:
                    block, held, built = key[start], [], None
                part = batch.slice(start, end - start)
                if not asks[start]:
                    held.append(part)
                elif held or built is not None:
                    if built is None:
                        built, held = build(one_each(pa.Table.from_batches(held))), []
                    yield from search(built, part)

    return both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)


def best(found: DataFrame, of: list[str], k: int) -> DataFrame:
    """For each group `of`, its k rows of the highest score, ties to the smaller `other`, with
    their rank from 1. Rows found twice, for repeated input rows, count once."""
    from pyspark.sql.window import Window

    once = found.repartition(of[0]).groupBy(*of, "other").agg(F.max("score").alias("score"))
    order = Window.partitionBy(*of).orderBy(F.desc("score"), "other")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
