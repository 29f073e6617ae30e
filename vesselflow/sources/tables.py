"""Tables of a warehouse folder: one Parquet dataset per table, <root>/<name>.parquet.

read_table() also reads the tables that the library's jobs keep: those replaced as a whole
(sinks.write_table) hold two generations, of which one is current, and those that streams
append to may have part of their files merged (streaming.compaction).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from vesselflow.fs import is_directory, list_names
from vesselflow.sources.kafka import ANY_FILE_AGE

GENERATIONS = ("generation-a", "generation-b")
GENERATION_MARK = "_generation-"
MERGED_FOLDER, MERGED_MARK = "_merged", "_complete"


def table_path(root: str, name: str) -> str:
    """<root>/<name>.parquet."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder. Filters and projections applied to the
    result are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(root, name))


def generation_folder(path: str, number: int) -> str:
    """The folder of a table's n-th generation; each second one uses the same."""
    return f"{path.rstrip('/')}/{GENERATIONS[number % 2]}"


def current_generation(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The number and folder of a table's last complete generation, or 0 and None. Other
    tools can read that folder as a plain Parquet table."""
    numbers = [
        int(name[len(GENERATION_MARK):]) for folder in (generation_folder(path, n) for n in (0, 1))
        for name in list_names(spark, folder) if name.startswith(GENERATION_MARK)
    ]
    return (max(numbers), generation_folder(path, max(numbers))) if numbers else (0, None)


def committed_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of a table folder, by a streaming sink's commit log if there is one."""
    return [unquote(file) for file in spark.read.parquet(path).inputFiles()]


def merged_parts(spark: SparkSession, path: str) -> tuple[list[str], set[str]]:
    """The folders of a stream table's merged files, and the names of the files and folders
    that their rows come from. Merges that did not complete don't count."""
    root = f"{path.rstrip('/')}/{MERGED_FOLDER}"
    parts = [f"{root}/{name}" for name in list_names(spark, root)]
    parts = [part for part in parts if MERGED_MARK in list_names(spark, part)]
    replaced = {r.value for r in spark.read.text([f"{part}/sources" for part in parts]).collect()} if parts else set()
    return [part for part in parts if part.rsplit("/", 1)[1] not in replaced], replaced


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table folder: the current generation of a table that is replaced as a whole,
    else its Parquet files. For the output folder of a streaming file sink Spark reads
    the sink's commit log (_spark_metadata), so files of batches that never committed are
    not seen. Of files that were merged, the merged ones are read instead."""
    _, generation = current_generation(spark, path)
    if generation:
        return spark.read.parquet(generation)
    parts, replaced = merged_parts(spark, path)
    if not parts:
        return spark.read.parquet(path)
    tables = [spark.read.parquet(f"{part}/rows") for part in parts]
    rest = [file for file in committed_files(spark, path) if file.rsplit("/", 1)[1] not in replaced]
    if rest:
        tables.append(spark.read.option("basePath", path).parquet(*rest))
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


def stream_table(
    spark: SparkSession, root: str, name: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a table of a warehouse folder: its files are read as they appear.

    A table stored as a folder of Parquet files is streamed as that folder; a
    table stored as a single file is streamed from the warehouse folder with a
    file-name filter, since a file stream source watches folders. Files of any age
    are read, for which the query remembers the name of every file it has read.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
