"""Group documents whose sets of five-word shingles are alike.

1. Each distinct set gets a signature of minimum hashes. Sets that agree in a band of
   the signature are candidates.
2. Candidates are compared by batches of the signature. After each batch a pair goes if,
   given the hashes that agreed so far, the probability that it reaches the similarity
   is below the chosen miss probability.
3. The full sets of the survivors are compared exactly, and links that hold are joined
   into components.

Equal sets are one node throughout, so copies cost a row each. A bucket of very many
different sets goes to the next step as a whole, where both comparisons are made. There,
a large group is cut into blocks and each pair of blocks is a task's unit of work, so no
task holds an unbounded group. Only links that join two parts of a block are passed on;
those within a part would not change the components.

Defined results: a document without words is linked with nothing; one with fewer than
five words has its whole sequence as its only shingle; equal rows are in one group; an
empty table gives an empty result; texts are compared whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.components import components
from vesselflow.llm.words import hash_windows, hash_words
from vesselflow.operators.sizing import broadcast_if_small

SHINGLE = 5
HASHES, BAND, BATCH = 96, 4, 16  # minimum hashes, those in a band, and those compared at once
MISS = 1e-6  # accepted probability of losing a pair at the threshold, for each batch
BUCKET_SETS = 1024  # sets up to which the pairs of a bucket are compared on their own
BLOCK_SETS, BLOCK_SHINGLES = 4096, 1_000_000  # sets and shingles of a group that are compared at once

_factors, _offsets = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, (2, HASHES), dtype=np.uint64)
_factors |= np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = hash_words(texts)
    windows = hash_windows(words.hashes, SHINGLE)
    for start, end in zip(words.offsets[:-1], words.offsets[1:]):
        if end - start < SHINGLE:
            yield hash_windows(words.hashes[start:end], end - start) if end > start else windows[:0]
        else:
            yield np.unique(windows[start : end - SHINGLE + 1])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of the shingles under each hash function."""
    least = np.full(HASHES, np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[at : at + 4096, None] * _factors + _offsets).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), _digest(s), signature(s).tobytes()) for s in shingle_sets(batch.column(1))]
        sizes, digests, signatures = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            names=["doc_id", "n_shingles", "shingle_set", "signature"])


def least_matches(similarity: float, miss: float = MISS) -> list[int]:
    """For each batch, the agreeing hashes so far below which a pair goes. With m of n
    agreeing, the similarity has a beta posterior, whose part above the threshold t is
    the probability of at most m successes in n + 1 trials of chance t."""
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, 0
        while (total := total + comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)) < miss:
            m += 1
        bounds.append(m)
    return bounds


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by their column `key`."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        if not len(table):
            continue
        keys = table["key"].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)


def linked(signatures: np.ndarray, blocks: np.ndarray, bounds: list[int], confirm=None) -> np.ndarray:
    """The part each row belongs to, named by one of its rows. Rows are compared unless they
    are already in one part, or in one block of a pair of blocks (that pair's own task
    does this). confirm(i, j) settles survivors; without it they count as links."""
    n = len(signatures)
    part = np.arange(n)
    within = len(set(blocks.tolist())) == 1
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        others = others[(part[others] != part[i]) & (within | (blocks[others] != blocks[i]))]
        agree = np.zeros(len(others), np.int64)
        for at, bound in zip(range(0, HASHES, BATCH), bounds):
            if not len(others):
                break
            agree += (signatures[others, at : at + BATCH] == signatures[i, at : at + BATCH]).sum(axis=1)
            keep = agree >= bound
            others, agree = others[keep], agree[keep]
        if confirm is None:
            if len(others):
                part[np.isin(part, part[others])] = part[i]
            continue
        for j in others[np.argsort(-agree, kind="stable")]:
            if part[j] != part[i] and confirm(i, j):
                part[part == part[j]] = part[i]
    return part


EDGES = "a binary, b binary"


def _edges(sets: list[bytes], part: np.ndarray) -> pa.RecordBatch:
    """A link from each set to the smallest of its part."""
    least: dict[int, bytes] = {}
    for name, p in zip(sets, part.tolist()):
        least[p] = min(name, least.get(p, name))
    ends = [(name, least[p]) for name, p in zip(sets, part.tolist()) if name != least[p]]
    return pa.RecordBatch.from_arrays([pa.array([e[k] for e in ends], pa.binary()) for k in (0, 1)], names=["a", "b"])


def in_blocks(df: DataFrame, group: str, blocks: Column) -> DataFrame:
    """df with `block`, one of the given number by its set, and `key`, for each pair of
    blocks that its rows take part in; sorted by key within partitions."""
    df = df.withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("shingle_set"), F.col("blocks")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        F.col(group), F.least("block", other), F.greatest("block", other)))
    return df.withColumn("key", F.explode(pairs)).drop("blocks", group).repartition("key").sortWithinPartitions("key")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id that links reach) and kept (for
    the document that names its group), linking documents whose sets share at least
    `percent` hundredths of their union."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = texts.mapInArrow(sketch, f"doc_id {id_type}, n_shingles long, shingle_set binary, signature binary").checkpoint()
    sets = sketches.where("n_shingles > 0").groupBy("shingle_set").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
    ).checkpoint()
    bounds = least_matches(percent / 100)

    bands = F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)), lambda k: F.xxhash64(
        k, F.substring("signature", k * (4 * BAND) + 1, F.lit(4 * BAND))))
    members = sets.select("shingle_set", F.explode(bands).alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
    candidates = members.join(broadcast_if_small(shared), "band").checkpoint()
    crowded = candidates.where(F.col("members") > BUCKET_SETS)
    least = crowded.groupBy("band").agg(F.min("shingle_set").alias("least"))
    crowded = crowded.join(least, "band").select(F.col("shingle_set").alias("a"), F.col("least").alias("b"))
    candidates = candidates.where(F.col("members") <= BUCKET_SETS).join(sets.select("shingle_set", "signature"), "shingle_set")

    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches):
            yield _edges(group["shingle_set"].to_pylist(), linked(_signatures(group), np.zeros(len(group)), bounds))

    candidates = candidates.select(F.col("band").alias("key"), "shingle_set", "signature").repartition("key").sortWithinPartitions("key")
    groups = components(candidates.mapInArrow(survivors, EDGES).union(crowded)).checkpoint()

    # The full sets and signatures of the survivors, made again from one text of each.
    grouped = groups.withColumnRenamed("node", "shingle_set").join(sets.drop("signature"), "shingle_set").checkpoint()
    sizes = grouped.groupBy("root").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).alias("parts"))
    chosen = grouped.join(sizes, "root").select("doc_id", F.col("shingle_set").alias("chosen_set"), "root", "parts")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(0)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array([of(s) for s in found], pa.binary()) for of in (_digest, lambda s: signature(s).tobytes(), np.ndarray.tobytes))],
                names=["chosen_set", "root", "parts", "shingle_set", "signature", "members"])

    full = texts.join(broadcast_if_small(chosen), "doc_id").select("text", "chosen_set", "root", "parts").mapInArrow(
        full_sets, "chosen_set binary, root binary, parts long, shingle_set binary, signature binary, members binary",
    ).where(F.col("shingle_set") == F.col("chosen_set")).drop("chosen_set")

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches):
            members = [np.frombuffer(s, np.uint64) for s in group["members"].to_pylist()]
            numbers = np.unique(np.concatenate(members), return_inverse=True)[1]
            places = np.split(numbers, np.cumsum([len(s) for s in members])[:-1])
            marks, marked = np.zeros(numbers.max() + 1, bool), [-1]

            def alike(i: int, j: int) -> bool:
                if marked[0] != i:
                    marks[:] = False
                    marks[places[i]], marked[0] = True, i
                both = int(np.count_nonzero(marks[places[j]]))
                return 100 * both >= percent * (len(places[i]) + len(places[j]) - both)

            yield _edges(group["shingle_set"].to_pylist(), linked(_signatures(group), group["block"].to_numpy(), bounds, alike))

    full = in_blocks(full, "root", F.col("parts")).select("key", "block", "shingle_set", "signature", "members")
    links = components(full.mapInArrow(confirmed, EDGES)).checkpoint()

    roots = links.withColumnRenamed("node", "shingle_set").join(sets.select("shingle_set", "doc_id"), "shingle_set")
    names = roots.groupBy("root").agg(F.min("doc_id").alias("named"))
    named = sets.select("shingle_set", "doc_id").join(roots.join(names, "root").select("shingle_set", "named"), "shingle_set", "left")
    named = named.select("shingle_set", F.coalesce("named", "doc_id").alias("component_id"))
    result = sketches.select("doc_id", "n_shingles", "shingle_set").join(named, "shingle_set", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """docs with one document of each group of near duplicates."""
    copies = near_duplicates(docs, percent).where(~F.col("kept")).select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
