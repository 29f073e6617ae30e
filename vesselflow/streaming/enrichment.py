"""Stream events joined with what the archive knows of their vessels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.parsing import BLANKS, text_to_id, utc_time_from_text
from vesselflow.operators.envelopes import accepted_events, parse_envelopes
from vesselflow.schemas import EVENT_FIELDS, LINEAGE_COLUMNS

PARTICULARS = ["vessel_name", "call_sign", "vessel_type", "length", "width"]


def vessel_particulars(lines: DataFrame) -> DataFrame:
    """Per mmsi of the archive lines, the last known value of each particular, blanks around
    it trimmed: that of the latest valid base_date_time at which it is not blank, and the
    first in code point order of several. NULL without a value. Unusable positions count too.

    Each task reduces its lines to one row per vessel before the shuffle."""
    known = lines.select(text_to_id("mmsi").alias("mmsi"), utc_time_from_text("base_date_time").alias("time"),
                         *[F.btrim(c, F.lit(BLANKS)).alias(c) for c in PARTICULARS])

    def last(name: str):
        # The smallest pair of age and value is the latest value.
        pair = F.struct((-F.unix_seconds("time")).alias("age"), F.col(name).alias("value"))
        return F.min(F.when(F.col("time").isNotNull() & (F.col(name) != ""), pair)).getField("value").alias(name)

    return known.where("mmsi IS NOT NULL").groupBy("mmsi").agg(*[last(c) for c in PARTICULARS])


def with_vessels(records: DataFrame, vessels: DataFrame) -> DataFrame:
    """The well-formed events of a stream (or table) of Kafka records with the particulars of
    their vessels, one row per mmsi; none is lost or doubled."""
    events = accepted_events(parse_envelopes(records)).select(*LINEAGE_COLUMNS, *EVENT_FIELDS)
    return events.join(vessels.select("mmsi", *PARTICULARS), "mmsi", "left").select(*LINEAGE_COLUMNS, *EVENT_FIELDS, *PARTICULARS)
