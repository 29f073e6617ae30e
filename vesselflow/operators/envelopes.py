"""Kafka records to position events: decode, parse, and route accepted / rejected.

The same functions serve a batch frame of records and a streaming one: each is
a per-record projection or filter, so a stream stays stateless and a batch never
shuffles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.json_events import is_malformed, parse_payload, payload_fields
from vesselflow.functions.parsing import is_utf8, payload_text, utc_time_from_text
from vesselflow.functions.rules import usable_position
from vesselflow.operators.evaluation import with_computed
from vesselflow.schemas import EVENT_FIELDS, LINEAGE_COLUMNS

# Routing policies. "malformed" (the default) rejects every malformed payload;
# "blank" rejects only a missing or blank one and accepts everything else, which
# is how a plain NULL test on Spark's JSON parse result behaves.
POLICIES = ("malformed", "blank")


def decode_envelopes(records: DataFrame, policy: str = "malformed", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every record for routing: lineage, raw_value, malformed (the strict
    rule), rejected (by the routing policy) and the six payload fields.

    Under "malformed" the fields are NULL for a rejected record. Under "blank"
    every non-blank record is accepted with the fields as Spark's JSON reader
    gives them (wrongly typed fields NULL, the rest kept; base_date_time as the
    value's text), which is how a plain NULL test on the parse result behaves.
    keep names further record columns to carry along.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown routing policy {policy!r}; expected one of {POLICIES}")
    value = F.col("value")
    staged = with_computed(
        records.select(*LINEAGE_COLUMNS, *keep, value), {"_parsed": parse_payload(value), "_utf8": is_utf8(value)}
    )
    malformed = is_malformed(F.col("_parsed"), value, F.col("_utf8"))
    rejected = malformed if policy == "malformed" else is_blank_value(value)
    return staged.select(
        *LINEAGE_COLUMNS,
        *keep,
        payload_text(value).alias("raw_value"),
        malformed.alias("malformed"),
        rejected.alias("rejected"),
        *payload_fields(F.col("_parsed"), rejected),
    )


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Decode every record: lineage, raw text, the malformed flag and the six
    payload fields (base_date_time as the JSON string; all fields NULL when
    malformed). Kafka's key and broker timestamp are dropped; one row per record.

    raw_value is the value as UTF-8 text with each invalid byte replaced by
    U+FFFD, NULL for a NULL value.
    """
    return decode_envelopes(records).drop("rejected")


# White space as a blank payload may hold it (space, tab, line feed, vertical
# tab, form feed, carriage return).
WHITE_SPACE = " \t\n\x0b\x0c\r"


def is_blank_text(text: Column) -> Column:
    """Empty or only white space. Trimming stops at the first visible character
    from each end, so a long payload costs no more than a short one."""
    return F.btrim(text, F.lit(WHITE_SPACE)) == ""


def is_blank_value(value: Column) -> Column:
    """The record has no payload: NULL, empty or only white space."""
    return value.isNull() | is_blank_text(value.cast("string"))


def route(records: DataFrame, policy: str = "malformed") -> DataFrame:
    """(topic, partition, offset, route) with route 'accepted' or 'rejected'.

    Under the "blank" policy only missing or blank payloads are rejected, so its
    rejected set is always part of the default policy's.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown routing policy {policy!r}; expected one of {POLICIES}")
    if policy == "blank":
        rejected = is_blank_value(F.col("value"))
        return records.select(*LINEAGE_COLUMNS, F.when(rejected, "rejected").otherwise("accepted").alias("route"))
    parsed = parse_envelopes(records)
    return parsed.select(
        *LINEAGE_COLUMNS, F.when(F.col("malformed"), "rejected").otherwise("accepted").alias("route")
    )


def processing_time(now: datetime | str | None) -> Column:
    """The processing time: current_timestamp() (one value per micro-batch), or a
    fixed time for repeatable runs."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def _rejected(parsed: DataFrame) -> Column:
    return F.col("rejected") if "rejected" in parsed.columns else F.col("malformed")


def accepted_events(parsed: DataFrame, now: datetime | str | None = None) -> DataFrame:
    """The accepted table's rows from parse_envelopes (or decode_envelopes)
    output: the six fields with base_date_time read as 'yyyy-MM-dd HH:mm:ss' UTC
    (other text gives NULL and keeps the row), lineage, and processed_at. No range
    rule applies."""
    fields = [
        utc_time_from_text(F.col(c)).alias(c) if c == "base_date_time" else F.col(c)
        for c in EVENT_FIELDS
    ]
    accepted = parsed.where(~_rejected(parsed))
    return accepted.select(*fields, *LINEAGE_COLUMNS, processing_time(now).alias("processed_at"))


def rejected_events(parsed: DataFrame, now: datetime | str | None = None) -> DataFrame:
    """The dead-letter table's rows: raw text, lineage and rejected_at."""
    rejected = parsed.where(_rejected(parsed))
    return rejected.select("raw_value", *LINEAGE_COLUMNS, processing_time(now).alias("rejected_at"))


def accepted_clean_events(accepted: DataFrame) -> DataFrame:
    """Accepted events that also pass the batch position rules."""
    return accepted.where(usable_position())


def trace_to_source(records: DataFrame) -> DataFrame:
    """For each well-formed record: lineage, the parsed mmsi, the raw payload text
    and the broker time, so an accepted row can be traced to what Kafka holds."""
    value = F.col("value")
    staged = with_computed(
        records.select(*LINEAGE_COLUMNS, value, F.col("timestamp")), {"_parsed": parse_payload(value)}
    )
    malformed = is_malformed(F.col("_parsed"), value)
    return staged.where(~malformed).select(
        *LINEAGE_COLUMNS,
        F.col("_parsed.mmsi").alias("mmsi"),
        payload_text(value).alias("raw_value"),
        F.col("timestamp").alias("broker_time"),
    )


# Why a record is malformed, in the order the checks apply.
REJECTION_REASONS = ("missing", "blank", "not_utf8", "not_object", "wrong_type")


def rejection_reason(value: Column) -> Column:
    """The first reason a malformed value fails: missing (NULL), blank, not UTF-8,
    not a complete JSON object, else a field with the wrong JSON type."""
    text = value.cast("string")
    return (
        F.when(value.isNull(), "missing")
        .when(is_blank_text(text), "blank")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(F.json_object_keys(text).isNull(), "not_object")
        .otherwise("wrong_type")
    )


def rejection_counts(records: DataFrame) -> DataFrame:
    """(reason, records): how many malformed records fail for each reason, so a
    dead-letter table can be triaged. The count is partial on every task."""
    decoded = with_computed(records.select("value"), {"_parsed": parse_payload(F.col("value"))})
    malformed = decoded.where(is_malformed(F.col("_parsed"), F.col("value")))
    return malformed.groupBy(rejection_reason(F.col("value")).alias("reason")).agg(F.count(F.lit(1)).alias("records"))
