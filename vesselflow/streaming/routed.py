"""Single-pass stream ingestion: one query, one parse, one routed table.

start_ingest runs two sink queries, so every record is read from the source and
parsed twice. Here one query parses each record once and writes a single
Parquet file sink partitioned by route ('accepted' / 'rejected'), with one
checkpoint and one commit log: still exactly once, at half the source reads and
JSON parsing. The accepted and rejected tables are then reads of one partition
each (partition pruning skips the other).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vesselflow.functions.parsing import utc_time_from_text
from vesselflow.operators.envelopes import processing_time, decode_envelopes
from vesselflow.schemas import EVENT_FIELDS, LINEAGE_COLUMNS
from vesselflow.sinks import append_stream
from vesselflow.sources.tables import read_table
from vesselflow.streaming.guard import check_sink_checkpoint, claim_sink


def routed_rows(envelopes: DataFrame, now: datetime | str | None = None, policy: str = "malformed") -> DataFrame:
    """route, the six typed fields (NULL when rejected), raw_value (kept for
    rejected records only), lineage and ingested_at, one row per record."""
    decoded = decode_envelopes(envelopes, policy)
    rejected = F.col("rejected")
    fields = [
        utc_time_from_text(F.col(c)).alias(c) if c == "base_date_time" else F.col(c) for c in EVENT_FIELDS
    ]
    return decoded.select(
        F.when(rejected, "rejected").otherwise("accepted").alias("route"),
        *fields,
        F.when(rejected, F.col("raw_value")).alias("raw_value"),
        *LINEAGE_COLUMNS,
        processing_time(now).alias("ingested_at"),
    )


def start_routed_ingest(
    envelopes: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    now: datetime | str | None = None,
    policy: str = "malformed",
) -> StreamingQuery:
    """Start the single-pass ingestion into one table partitioned by route."""
    spark = envelopes.sparkSession
    check_sink_checkpoint(spark, table_path, checkpoint)
    writer = append_stream(routed_rows(envelopes, now, policy), table_path, checkpoint, trigger=trigger)
    query = writer.partitionBy("route").start()
    claim_sink(spark, table_path, str(query.id))
    return query


def routed_accepted(spark: SparkSession, table_path: str) -> DataFrame:
    """The accepted table of a routed ingestion (same columns as the two-sink job)."""
    table = read_table(spark, table_path).where(F.col("route") == "accepted")
    return table.select(*EVENT_FIELDS, *LINEAGE_COLUMNS, F.col("ingested_at").alias("processed_at"))


def routed_rejected(spark: SparkSession, table_path: str) -> DataFrame:
    """The dead-letter table of a routed ingestion (same columns as the two-sink job)."""
    table = read_table(spark, table_path).where(F.col("route") == "rejected")
    return table.select("raw_value", *LINEAGE_COLUMNS, F.col("ingested_at").alias("rejected_at"))
