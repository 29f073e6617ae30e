"""Column lists, schemas and text formats shared by the batch and streaming jobs.

Position reports come from two places: daily CSV archives (one line per report,
all values text) and JSON events on a Kafka topic. Both carry the same six
payload fields; the archive adds a heading and descriptive vessel columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of an archive line, in file order, as the raw zone holds them.
ARCHIVE_COLUMNS = [
    "file_path",
    "mmsi",
    "base_date_time",
    "longitude",
    "latitude",
    "sog",
    "cog",
    "heading",
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type",
    "status",
    "length",
    "width",
    "draft",
    "cargo",
    "transceiver",
]

# Numeric archive columns cast in place by the batch cleaning; mmsi becomes a
# long, the rest doubles. Every other column stays text.
ID_COLUMN = "mmsi"
DOUBLE_COLUMNS = ["longitude", "latitude", "sog", "cog", "heading"]

# The six fields of a position event, in the order they are encoded.
EVENT_FIELDS = ["mmsi", "base_date_time", "longitude", "latitude", "sog", "cog"]

# Time text of archives and events: whole seconds, no zone (UTC by convention).
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Day text of archive requests and archive file names.
DATE_PATTERN = "yyyy-MM-dd"

# Kafka lineage columns kept on every ingested row.
LINEAGE_COLUMNS = ["topic", "partition", "offset"]

ARCHIVE_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ARCHIVE_COLUMNS])

# The records a Kafka source delivers (the columns of spark.readStream.format("kafka")).
KAFKA_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# Event payload as parsed from JSON. base_date_time is read as a VARIANT so that a
# non-string value can be told apart from a string; the corrupt-record column is
# filled by Spark's JSON reader when the text is not a well-typed object.
CORRUPT_RECORD = "_corrupt_record"
EVENT_PARSE_SCHEMA = T.StructType(
    [
        T.StructField("mmsi", T.LongType()),
        T.StructField("base_date_time", T.VariantType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("sog", T.DoubleType()),
        T.StructField("cog", T.DoubleType()),
        T.StructField(CORRUPT_RECORD, T.StringType()),
    ]
)

# The parts of a live-feed frame the client reads.
FEED_POSITION_SCHEMA = T.StructType(
    [
        T.StructField("UserID", T.LongType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Sog", T.DoubleType()),
        T.StructField("Cog", T.DoubleType()),
    ]
)
FEED_FRAME_SCHEMA = T.StructType(
    [
        T.StructField("error", T.StringType()),
        T.StructField("MessageType", T.StringType()),
        T.StructField(
            "Message",
            T.StructType([T.StructField("PositionReport", FEED_POSITION_SCHEMA)]),
        ),
    ]
)

# The accepted (dead-letter) table written by the streaming ingestion.
ACCEPTED_COLUMNS = EVENT_FIELDS + LINEAGE_COLUMNS + ["processed_at"]
REJECTED_COLUMNS = ["raw_value"] + LINEAGE_COLUMNS + ["rejected_at"]
