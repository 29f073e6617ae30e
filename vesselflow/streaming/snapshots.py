"""Tables that always hold the current result of an aggregate over the event stream.

The aggregate's groups live in the state store beside the checkpoint, so a restarted
query goes on from them and a record counts once. Each micro-batch replaces the whole
table, which stays small: one row per vessel, or per day and topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vesselflow.functions.parsing import strict_date, utc_text_from_time, utc_time_from_text
from vesselflow.functions.rules import usable_position
from vesselflow.operators.envelopes import decode_envelopes
from vesselflow.operators.evaluation import with_computed
from vesselflow.schemas import EVENT_FIELDS
from vesselflow.sinks import write_table


def _timed_events(records: DataFrame) -> DataFrame:
    """Decoded records with the broker's timestamp, base_date_time as a time."""
    decoded = decode_envelopes(records, keep=("timestamp",))
    return with_computed(decoded, {"base_date_time": utc_time_from_text("base_date_time")})


def daily_health(records: DataFrame) -> DataFrame:
    """Per topic, partition and UTC day of the broker's timestamp: records, rejected (the
    malformed ones) and max_delay_seconds, by how much an event's own time lay behind the
    broker's at most (NULL without a valid time; negative for times ahead)."""
    day = strict_date(F.substring(utc_text_from_time("timestamp"), 1, len("yyyy-MM-dd")))
    delay = F.unix_seconds("timestamp") - F.unix_seconds("base_date_time")
    return _timed_events(records).groupBy("topic", "partition", day.alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("malformed").alias("rejected"),
        F.max(delay).alias("max_delay_seconds"),
    )


def last_positions(records: DataFrame) -> DataFrame:
    """Per vessel, its usable event with the latest base_date_time; of several, the one with
    the latest broker timestamp, then the highest partition and offset. Late records never
    replace a newer position."""
    usable = _timed_events(records).where(~F.col("malformed") & F.col("base_date_time").isNotNull() & usable_position())
    order = ["base_date_time", "timestamp", "partition", "offset"]
    fields = [c for c in EVENT_FIELDS if c not in ("mmsi", *order)]
    last = usable.groupBy("mmsi").agg(F.max(F.struct(*order, *fields)).alias("last"))
    return last.select("mmsi", *[F.col("last")[c].alias(c) for c in (*EVENT_FIELDS[1:], "partition", "offset")])


def start_snapshot(aggregate: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the Parquet table at path equal to a streaming aggregate."""

    def replace(table: DataFrame, batch_id: int) -> None:
        write_table(table, path)

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    return (writer.trigger(**trigger) if trigger else writer).start()
