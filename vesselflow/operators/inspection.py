"""Inspection of the ingested tables: latest records, SQL views and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vesselflow.schemas import ACCEPTED_COLUMNS

DEFAULT_VIEW = "ais"


def latest_records(accepted: DataFrame, n: int = 10) -> DataFrame:
    """The n most recently processed accepted rows, with their Kafka lineage.

    All rows of one micro-batch share processed_at, so ties are broken by topic,
    partition and offset, newest first. orderBy followed directly by limit is
    planned as a top-k (TakeOrderedAndProject): each task keeps n rows, no full
    sort of the table.
    """
    order = [F.col(c).desc() for c in ("processed_at", "topic", "partition", "offset")]
    return accepted.select(*ACCEPTED_COLUMNS).orderBy(*order).limit(n)


def register_view(df: DataFrame, name: str = DEFAULT_VIEW) -> str:
    """Expose a table as a temporary SQL view for ad hoc queries; returns the name."""
    df.createOrReplaceTempView(name)
    return name


def latest_records_sql(spark: SparkSession, view: str = DEFAULT_VIEW, n: int = 10) -> DataFrame:
    """latest_records written as SQL over a registered view."""
    cols = ", ".join(f"`{c}`" for c in ACCEPTED_COLUMNS)
    return spark.sql(
        f"SELECT {cols} FROM `{view}` "
        "ORDER BY processed_at DESC, topic DESC, `partition` DESC, `offset` DESC "
        f"LIMIT {int(n)}"
    )


SCHEMA_LISTING = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
)


def schema_listing(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of df: 1-based position, name and SQL type name.

    Only the analysed schema is used; no data is read.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_LISTING)
