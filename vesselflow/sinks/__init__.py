"""Sinks: Parquet tables (whole or by partition), streaming file sinks, Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vesselflow.fs import create_marker
from vesselflow.sources.kafka import DEFAULT_TOPIC
from vesselflow.sources.tables import GENERATION_MARK, current_generation, generation_folder


def write_table(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Write df as a Parquet table, replacing whatever read_table() gave for it before.

    The rows are written beside the former ones, into the generation folder that readers
    don't use, and a marker makes that one current in a single step. So a write that fails
    leaves the table as it was, df may come from the table itself, and readers that have
    begun go on with the former rows until the next write but one. A table has one writer
    at a time. max_records_per_file caps file sizes when a task holds very many rows.
    """
    spark, number = df.sparkSession, current_generation(df.sparkSession, path)[0] + 1
    folder = generation_folder(path, number)
    writer = df.write.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(folder)
    if not create_marker(spark, f"{folder}/{GENERATION_MARK}{number}"):
        raise RuntimeError(f"another job is writing {path}")


def write_partitions(df: DataFrame, path: str, partition_by: list[str], replace_partitions: bool) -> None:
    """Write df partitioned into key=value folders.

    With replace_partitions, only the partitions present in df are replaced and
    every other partition of the table is left as it is (dynamic partition
    overwrite); without it, the rows are appended.
    """
    writer = df.write.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    query_name: str | None = None,
    trigger: dict | None = None,
) -> DataStreamWriter:
    """A Parquet file sink appending each micro-batch of df, with its own checkpoint.

    The sink's commit log (_spark_metadata) and the checkpoint together make each
    batch land exactly once, also across restarts and lost executors. Returns the
    configured writer; call start() on it.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer


def kafka_records(events: DataFrame, value: str = "value", topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The records publish_kafka writes: one unkeyed record per row, value the
    event's JSON text, on the given topic."""
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(value).cast("string").alias("value"),
        F.lit(topic).alias("topic"),
    )


def kafka_sink_options(servers: str, acks: str = "all") -> dict[str, str]:
    """Producer options: every record acknowledged by the broker before a task
    succeeds (a failed task is retried, so delivery is at least once)."""
    return {"kafka.bootstrap.servers": servers, "kafka.acks": acks}


def publish_kafka(events: DataFrame, servers: str, topic: str = DEFAULT_TOPIC, value: str = "value") -> None:
    """Publish each row's JSON value to a Kafka topic as one unkeyed record.

    Needs the spark-sql-kafka connector matching the Spark build on the classpath.
    Records of different tasks are not ordered relative to each other.
    """
    kafka_records(events, value, topic).write.format("kafka").options(**kafka_sink_options(servers)).save()
