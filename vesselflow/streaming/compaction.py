"""Merge the small files that a streaming sink leaves behind, one or more a batch.

Spark's sink lists its files in a commit log that only the stream may write. So merged
files lie beside them, in a hidden folder of the table, with the names of the files that
they replace. A marker, created last, makes a merge count; read_table() then takes the
merged files instead. Nothing is moved or deleted: the stream goes on with its log, and
readers see the same rows before, during and after a merge, also of one that fails.

Files that were replaced can be removed by whoever owns the table, once no reader that began
before the merge is left; replaced_files() names them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vesselflow.fs import create_marker, list_files
from vesselflow.sources.tables import MERGED_FOLDER, MERGED_MARK, committed_files, merged_parts

TARGET_BYTES = 256 * 1024 * 1024


def merge_stream_files(
    spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES, partition_by: Sequence[str] = ()
) -> int:
    """Merge the files of a stream table that are smaller than half the target size, earlier
    merges included, into files of about the target size. Returns how many files or former
    merges were replaced; 0 if there is nothing to merge.

    A table has one merging job at a time; its stream and its readers need not stop.
    partition_by names the columns that the sink partitions by.
    """
    root = path.rstrip("/")
    parts, replaced = merged_parts(spark, root)
    sizes = {name.rsplit("/", 1)[-1]: size for name, size, _ in list_files(spark, root) if not name.startswith("_")}
    files = {f: sizes.get(f.rsplit("/", 1)[1], 0) for f in committed_files(spark, root) if f.rsplit("/", 1)[1] not in replaced}
    small = {f: size for f, size in files.items() if 2 * size < target_bytes}
    old = {part: sum(size for name, size, _ in list_files(spark, f"{part}/rows") if name.endswith(".parquet")) for part in parts}
    old = {part: size for part, size in old.items() if 2 * size < target_bytes}
    if len(small) + len(old) < 2:
        return 0

    tables = [spark.read.parquet(f"{part}/rows") for part in old]
    if small:
        tables.append(spark.read.option("basePath", root).parquet(*small))
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    part = f"{root}/{MERGED_FOLDER}/{uuid.uuid4().hex[:12]}"
    count = max(1, -(-(sum(small.values()) + sum(old.values())) // target_bytes))
    # Batches of a stream differ in size, but a scan packs their files into pieces of about one
    # size. These are joined as they are; only a partitioned table needs its rows dealt anew.
    joined = rows.repartition(count, *partition_by) if partition_by else rows.coalesce(count)
    joined.write.partitionBy(*partition_by).parquet(f"{part}/rows")
    names = [(name.rsplit("/", 1)[1],) for name in (*small, *old)]
    spark.createDataFrame(names, "value string").coalesce(1).write.text(f"{part}/sources")
    create_marker(spark, f"{part}/{MERGED_MARK}")
    return len(names)


def add_rows(rows: DataFrame, path: str) -> None:
    """Add rows to a stream's table from outside the stream, as merged files that replace
    none. They are seen all at once, or not at all if the write fails."""
    part = f"{path.rstrip('/')}/{MERGED_FOLDER}/{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{part}/rows")
    rows.sparkSession.createDataFrame([], "value string").write.text(f"{part}/sources")
    create_marker(rows.sparkSession, f"{part}/{MERGED_MARK}")


def table_files(spark: SparkSession, path: str) -> int:
    """How many data files read_table() reads for a stream table."""
    parts, replaced = merged_parts(spark, path)
    merged = sum(name.endswith(".parquet") for part in parts for name, *_ in list_files(spark, f"{part}/rows"))
    return merged + sum(file.rsplit("/", 1)[1] not in replaced for file in committed_files(spark, path))


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of a stream table that read_table() no longer reads."""
    replaced = merged_parts(spark, path)[1]
    return [file for file in committed_files(spark, path) if file.rsplit("/", 1)[1] in replaced]
