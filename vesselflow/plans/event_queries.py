"""Event queries over a warehouse folder holding kafka_records, the records of the
position-event topic as a Kafka source delivers them (topic, partition, offset,
timestamp, timestamp_type, key, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vesselflow.operators import envelopes
from vesselflow.operators.inspection import latest_records, latest_records_sql, register_view
from vesselflow.sources.tables import load_table

ACCEPTED_VIEW = "ais"


def kafka_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """The stored Kafka records of the events topic."""
    return load_table(spark, root, "kafka_records")


def parse_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Every record decoded: lineage, raw text, malformed flag and payload fields."""
    return envelopes.parse_envelopes(kafka_envelopes(spark, root))


def routing_blank_policy(spark: SparkSession, root: str) -> DataFrame:
    """Every record routed by the blank policy: only missing or blank payloads rejected."""
    return envelopes.route(kafka_envelopes(spark, root), policy="blank")


def trace_accepted_to_source(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted event traced to its record's raw payload and broker time."""
    return envelopes.trace_to_source(kafka_envelopes(spark, root))


def accepted_table(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The accepted table as one batch run builds it: every row shares processed_at
    (current_timestamp() is fixed once per batch query)."""
    return envelopes.accepted_events(envelopes.parse_envelopes(kafka_envelopes(spark, root)), now)


def accepted_sql_view(spark: SparkSession, root: str) -> DataFrame:
    """The accepted table exposed as the SQL view 'ais', queried back through SQL."""
    view = register_view(accepted_table(spark, root), ACCEPTED_VIEW)
    return spark.sql(f"SELECT * FROM `{view}`")


def latest_accepted_records(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recently processed accepted records with their Kafka lineage."""
    return latest_records(accepted_table(spark, root), 10)


def latest_accepted_records_sql(spark: SparkSession, root: str) -> DataFrame:
    """latest_accepted_records through the 'ais' SQL view."""
    register_view(accepted_table(spark, root), ACCEPTED_VIEW)
    return latest_records_sql(spark, ACCEPTED_VIEW, 10)


def rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Malformed records counted by why they are malformed."""
    return envelopes.rejection_counts(kafka_envelopes(spark, root))
