"""Type inference over text columns, as a CSV reader with inferSchema does.

Each column gets the narrowest type that every non-NULL value of the whole input
can be read as. Numbers widen int -> bigint -> double; timestamps and booleans do
not mix with numbers or with each other (the column becomes string); a column
without any value is string.

The work is one aggregate over (column, value) pairs: each value is classified
once into a kind, and a bitwise OR of the kinds per column is reduced on each
task before the shuffle, which then moves one row per column and task; the
pass costs one scan whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.parsing import FLOAT_TEXT

INT_TEXT = r"^[+-]?[0-9]+$"

# Kind bits of a single value.
INT, BIGINT, DOUBLE, TIMESTAMP, BOOLEAN, STRING = 1, 2, 4, 8, 16, 32


# Characters a number or timestamp can start with.
NUMERIC_START = list("0123456789+-.")
# Words (any case) that read as a number or a boolean.
SPECIAL_DOUBLES = ("nan", "infinity")
BOOLEANS = ("true", "false")


def value_kind(c: Column) -> Column:
    """The narrowest kind one text value can be read as (0 for NULL).

    The first character picks the branch, so the regex and time-parse tests only
    run on text that can be a number or a time, and only short words are
    lower-cased: most free text is classified by one character test.
    """
    first = F.substring(c, 1, 1)
    integer = F.when(c.try_cast("int").isNotNull(), INT).when(c.try_cast("bigint").isNotNull(), BIGINT)
    numeric = (
        F.when(c.rlike(INT_TEXT), integer.otherwise(DOUBLE))
        .when(c.rlike(FLOAT_TEXT), DOUBLE)
        .when(F.try_to_timestamp(c).isNotNull(), TIMESTAMP)
        .otherwise(STRING)
    )
    short = F.length(c) <= 8
    return (
        F.when(c.isNull(), F.lit(0))
        .when(first.isin(*NUMERIC_START), numeric)
        .when(short & F.lower(c).isin(*SPECIAL_DOUBLES), DOUBLE)
        .when(short & F.lower(c).isin(*BOOLEANS), BOOLEAN)
        .otherwise(STRING)
    )


def kind_name(mask: Column) -> Column:
    """The column type for the OR of its values' kinds."""
    numeric = (mask.bitwiseAND(INT | BIGINT | DOUBLE) != 0).cast("int")
    families = numeric + (mask.bitwiseAND(TIMESTAMP) != 0).cast("int") + (mask.bitwiseAND(BOOLEAN) != 0).cast("int")
    return (
        F.when((mask.bitwiseAND(STRING) != 0) | (families != 1), "string")
        .when(mask.bitwiseAND(BOOLEAN) != 0, "boolean")
        .when(mask.bitwiseAND(TIMESTAMP) != 0, "timestamp")
        .when(mask.bitwiseAND(DOUBLE) != 0, "double")
        .when(mask.bitwiseAND(BIGINT) != 0, "bigint")
        .otherwise("int")
    )


def infer_text_types(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(position, column_name, inferred_type, values) for the given text columns.

    The columns are unpivoted to (position, value) pairs so that one small
    classification expression serves every column, then reduced per position.
    """
    columns = list(columns or df.columns)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(c).alias("value")) for i, c in enumerate(columns)])
    )
    values = df.select(pairs.alias("p")).select("p.position", "p.value")
    kinds = values.groupBy("position").agg(
        F.count("value").alias("values"), F.bit_or(value_kind(F.col("value"))).alias("kinds")
    )
    names = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("position"))
    return kinds.select(
        F.col("position"), names.alias("column_name"), kind_name(F.col("kinds")).alias("inferred_type"), "values"
    )
