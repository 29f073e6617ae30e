"""Compute expensive per-row expressions once, however many later filters test them.

Catalyst rewrites a filter over a projection to test the projected expressions
directly (so the filter can run first). For cheap expressions that is a gain;
for a JSON parse or a regex-checked cast tested by several predicates it means
the expression runs once per predicate and once more for the output. Producing
such columns from a one-row generator (inline of a single struct) keeps them out
of later filters: each is evaluated exactly once per row, inside the same
code-generated stage. Predicates on the other, pass-through columns are still
pushed down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """df with the given columns (added, or replacing ones of the same name)
    computed once per row; the original column order is kept, new columns last."""
    names = list(columns)
    passthrough = [c for c in df.columns if c not in columns]
    generated = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()])))
    out = df.select(*passthrough, generated)
    order = [c for c in df.columns] + [n for n in names if n not in df.columns]
    return out.select(*order)
