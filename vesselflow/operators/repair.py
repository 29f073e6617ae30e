"""Position events recovered from malformed records.

Many rejected payloads are readable objects with a field of the wrong JSON type, such as an
mmsi in quotation marks, or hold a few damaged bytes. Their fields are read leniently here;
what still can't be read stays in the dead-letter table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vesselflow.functions.json_events import PARSE_OPTIONS
from vesselflow.functions.parsing import BLANKS, utc_time_from_text
from vesselflow.operators.envelopes import processing_time
from vesselflow.operators.evaluation import with_computed
from vesselflow.operators.sizing import broadcast_if_small
from vesselflow.schemas import ACCEPTED_COLUMNS, CORRUPT_RECORD, EVENT_FIELDS, LINEAGE_COLUMNS

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
LOOSE_SCHEMA = T.StructType(
    [*(T.StructField(name, T.VariantType()) for name in EVENT_FIELDS), T.StructField(CORRUPT_RECORD, T.StringType())])


def _is_missing(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _number_text(value: Column) -> Column:
    """The text of a JSON number, which may stand alone in a string; else NULL."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(kind == "STRING", F.when(inner.rlike(JSON_NUMBER), inner)).when(
        kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), text)


def _whole_number(text: Column) -> Column:
    """A number without a fraction as a long; else NULL."""
    exact = text.try_cast("decimal(38,18)")
    return F.when(exact == F.floor(exact), exact.try_cast("decimal(38,0)").try_cast("bigint"))


def repaired_events(rejected: DataFrame) -> DataFrame:
    """Per row of the dead-letter table: its lineage, repaired, and the event's six fields,
    all NULL without repair. A row is repaired if its text starts with a JSON object whose
    fields are NULL, missing or readable: numbers may stand in strings, and mmsi may be any
    number with a whole value. A base_date_time that is no valid time gives NULL."""
    parsed = with_computed(
        rejected.select(*LINEAGE_COLUMNS, "raw_value"), {"parsed": F.from_json("raw_value", LOOSE_SCHEMA, PARSE_OPTIONS)})
    raw = {name: F.col(f"parsed.{name}") for name in EVENT_FIELDS}
    read = {
        name: F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")) if name == "base_date_time"
        else _whole_number(_number_text(value)) if name == "mmsi" else _number_text(value).try_cast("double")
        for name, value in raw.items()
    }
    repaired = F.col("parsed").isNotNull() & F.col(f"parsed.{CORRUPT_RECORD}").isNull()
    for name, value in raw.items():
        repaired = repaired & (_is_missing(value) | F.col(name).isNotNull())
    fields = with_computed(parsed, read).withColumn("repaired", F.coalesce(repaired, F.lit(False)))
    kept = {name: utc_time_from_text(name) if name == "base_date_time" else F.col(name) for name in EVENT_FIELDS}
    return fields.select(*LINEAGE_COLUMNS, "repaired", *[F.when(F.col("repaired"), c).alias(name) for name, c in kept.items()])


def missing_repairs(repairs: DataFrame, accepted: DataFrame, now=None) -> DataFrame:
    """The repaired events that the accepted table lacks, as its rows. Each record's event is
    given once, so appending them again after a repeated run adds nothing."""
    events = repairs.where("repaired").dropDuplicates(LINEAGE_COLUMNS)
    keys = broadcast_if_small(events.select(*LINEAGE_COLUMNS))
    present = accepted.select(*LINEAGE_COLUMNS).join(keys, LINEAGE_COLUMNS, "left_semi")
    return events.join(present, LINEAGE_COLUMNS, "left_anti").withColumn("processed_at", processing_time(now)).select(*ACCEPTED_COLUMNS)
