"""JSON position events: encoding for publication, strict parsing on ingestion.

An event is a JSON object with exactly the keys mmsi, base_date_time, longitude,
latitude, sog and cog; a missing value is an explicit JSON null.

A payload is *malformed* when it is NULL, blank, not UTF-8, does not start (after
blanks) with a complete JSON object, or a non-null field has the wrong JSON type:
mmsi must be an integer literal within a long, base_date_time a string and the
other four numbers. Text after the object, unknown keys and missing keys are
tolerated; keys are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vesselflow.functions.parsing import is_utf8
from vesselflow.schemas import CORRUPT_RECORD, EVENT_FIELDS, EVENT_PARSE_SCHEMA

# Spark's JSON reader options for payloads: record the text of a record that does
# not fit the schema, treat NaN / Infinity (bare or quoted) as wrong types, and
# accept only standard JSON (no single-quoted strings).
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def encode_event(
    mmsi: Column | str = "mmsi",
    base_date_time: Column | str = "base_date_time",
    longitude: Column | str = "longitude",
    latitude: Column | str = "latitude",
    sog: Column | str = "sog",
    cog: Column | str = "cog",
) -> Column:
    """The JSON text of one event, with the six keys in order and explicit nulls.

    mmsi is written as an integer literal (it is cast to a long first), so an id
    held as a double never turns into '123.0'.
    """
    parts = [mmsi, base_date_time, longitude, latitude, sog, cog]
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    cols[0] = cols[0].cast("bigint")
    struct = F.struct(*[c.alias(name) for c, name in zip(cols, EVENT_FIELDS)])
    return F.to_json(struct, {"ignoreNullFields": "false"})


def parse_payload(value: Column | str = "value") -> Column:
    """Parse Kafka value bytes into a struct of (mmsi, base_date_time VARIANT,
    longitude, latitude, sog, cog, _corrupt_record). NULL for a NULL or blank value."""
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v.cast("string"), EVENT_PARSE_SCHEMA, PARSE_OPTIONS)


def is_malformed(parsed: Column, value: Column, utf8: Column | None = None) -> Column:
    """The malformed rule on a parse_payload result and its source bytes; utf8
    may give is_utf8(value) when it is already computed."""
    bdt = parsed.getField("base_date_time")
    bad_time_type = bdt.isNotNull() & ~F.schema_of_variant(bdt).isin("STRING", "VOID")
    return (
        value.isNull()
        | ~(is_utf8(value) if utf8 is None else utf8)
        | parsed.isNull()
        | parsed.getField(CORRUPT_RECORD).isNotNull()
        | bad_time_type
    )


def payload_fields(parsed: Column, malformed: Column) -> list[Column]:
    """The six payload fields, base_date_time as the JSON string; all NULL when malformed."""
    out = []
    for name in EVENT_FIELDS:
        field = parsed.getField(name)
        if name == "base_date_time":
            field = F.variant_get(field, "$", "string")
        out.append(F.when(~malformed, field).alias(name))
    return out
