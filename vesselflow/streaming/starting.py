"""Start a stream of archived Kafka records at the latest offsets, as Kafka's
startingOffsets="latest" does for a live topic.

On the first start (no checkpoint yet) the last offset of every partition is
resolved once from the records present and stored beside the checkpoint; the
stream then reads only records past those positions. A restart reuses the
stored positions, so records that arrived between the first start and a restart
are not skipped.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from vesselflow.fs import path_exists
from vesselflow.sources.kafka import after_offsets, latest_offsets

POSITIONS_FILE = "starting_offsets"


def resolve_start(spark: SparkSession, present: DataFrame, checkpoint_root: str) -> list[tuple[str, int, int]]:
    """The stored start positions of a job, or, on its first start, the latest
    offsets of the records present now (then stored)."""
    folder = f"{checkpoint_root.rstrip('/')}/{POSITIONS_FILE}"
    if path_exists(spark, f"{folder}/_SUCCESS"):
        text = spark.read.text(folder).collect()
        return [tuple(x) for x in json.loads("".join(r.value for r in text))]
    rows = [(r.topic, int(r.partition), int(r.offset)) for r in latest_offsets(present).collect()]
    spark.createDataFrame([(json.dumps(rows),)], "value STRING").coalesce(1).write.mode("overwrite").text(folder)
    return rows


def from_latest(spark: SparkSession, stream: DataFrame, present: DataFrame, checkpoint_root: str) -> DataFrame:
    """stream restricted to records past the job's start positions."""
    return after_offsets(stream, resolve_start(spark, present, checkpoint_root))
