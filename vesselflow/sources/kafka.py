"""Kafka records of the position-event topic, live or archived.

The ingestion works on an *envelope* frame with Kafka's source columns (value,
topic, partition, offset, and optionally key, timestamp, timestamp_type). A live
topic gives it through Spark's Kafka source; records archived as Parquet files
(for replays, backfills and tests) give the same frame through a file stream.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.schemas import KAFKA_RECORD_SCHEMA

DEFAULT_TOPIC = "ais-events"

# Files of any age are read, however old they are when they arrive.
ANY_FILE_AGE = "36500d"


def kafka_source_options(
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    started_at: int | None = None,
    **extra: str,
) -> dict[str, str]:
    """Options of the Kafka stream source for one subscribed topic.

    starting_offsets applies only on the first start; after that the query resumes
    from its checkpoint. Each query resolves "latest" for itself when it starts; with
    started_at (in ms since 1970) all queries begin with the first record from then on,
    so a record that arrives between two starts is missing from neither. Extra options (e.g. maxOffsetsPerTrigger for back-pressure,
    failOnDataLoss) pass through unchanged.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if starting_offsets == "latest" and started_at is not None:
        opts |= {"startingTimestamp": str(started_at), "startingOffsetsByTimestampStrategy": "latest"}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    **extra: str,
) -> DataFrame:
    """Stream the records of a topic. All queries on the returned frame have one common
    start. Needs the spark-sql-kafka connector matching the Spark build on the classpath."""
    options = kafka_source_options(servers, topic, starting_offsets, int(time.time() * 1000), **extra)
    return spark.readStream.format("kafka").options(**options).load()


def read_envelope_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_FILE_AGE,
) -> DataFrame:
    """Stream Kafka records archived as Parquet files in a folder.

    New files are picked up as they arrive; a restarted query skips files its
    checkpoint has already seen. pattern selects the files of the folder. Files that
    are max_file_age older than the newest one seen are skipped; the default skips
    none, for which the query remembers the name of every file it has read.
    """
    reader = spark.readStream.schema(KAFKA_RECORD_SCHEMA).option("pathGlobFilter", pattern)
    reader = reader.option("maxFileAge", max_file_age)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def latest_offsets(records: DataFrame) -> DataFrame:
    """(topic, partition, offset): the last offset of each partition in a set of
    records. One small aggregate, partial on every task."""
    return records.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))


# Up to this many partitions the start positions are written into the plan as one
# condition; beyond it they are joined as a small broadcast table.
INLINE_POSITIONS = 64


def after_offsets(records: DataFrame, start: list[tuple[str, int, int]]) -> DataFrame:
    """Records past the given (topic, partition, last offset) positions; records
    of a partition not listed are all kept (it was empty at the start).

    There is one position per partition. A few are written into the plan as a
    condition; many are joined as a broadcast table (a topic has at most
    thousands of partitions). Either way the filter runs per record, without a
    shuffle, on batches and streams alike.
    """
    if len(start) <= INLINE_POSITIONS:
        cond = F.lit(True)
        for topic, partition, offset in start:
            here = (F.col("topic") == topic) & (F.col("partition") == int(partition))
            cond = F.when(here, F.col("offset") > int(offset)).otherwise(cond)
        return records.where(cond)
    spark = records.sparkSession
    positions = spark.createDataFrame(
        [(t, int(p), int(o)) for t, p, o in start], "_topic STRING, _partition INT, _start BIGINT"
    )
    joined = records.join(
        F.broadcast(positions),
        (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")),
        "left",
    )
    kept = joined.where(F.col("_start").isNull() | (F.col("offset") > F.col("_start")))
    return kept.drop("_topic", "_partition", "_start")
