"""Size checks that decide whether a join side may be broadcast.

A side is broadcast only after counting its rows and bytes: below both limits every
executor gets a copy and the large side is joined without a shuffle; above them the
join is left to Spark's planner (sort-merge, or a broadcast chosen by adaptive
execution from runtime statistics).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default limits for a broadcast side.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 48 * 1024 * 1024


def _width(kind: T.DataType) -> int:
    """Bytes of a value without those of texts and lists in it."""
    return 8 * (1 + len(kind.fields)) if isinstance(kind, T.StructType) else 8


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes each row takes in memory. Texts within lists count as 8 each."""
    total = F.lit(16)
    for field in df.schema.fields:
        column, kind = F.col(f"`{field.name}`"), field.dataType
        total = total + _width(kind)
        if isinstance(kind, (T.StringType, T.BinaryType)):
            total = total + F.coalesce(F.octet_length(column), F.lit(0))
        elif isinstance(kind, T.ArrayType):
            total = total + F.coalesce(F.size(column), F.lit(0)) * _width(kind.elementType)
    return total


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """df with a broadcast hint when it has at most max_rows rows and max_bytes bytes,
    else df unchanged.

    The count runs as its own job, so df should be cheap to compute (a small
    dimension table, or a distinct set of keys from a column-pruned scan).
    """
    n, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(row_bytes(df))).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= max_bytes else df


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when df has at most max_rows rows; reads no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows
