"""Keeping rows by a condition computed in the same projection.

``df.where(cond)`` over a projection lets the optimizer push the filter below
the projection, rewriting ``cond`` in terms of the projection's expressions:
an expensive parse (a timestamp, a tokenised log line) is then evaluated once
for the filter and again for the output. ``keep_where`` emits each row as a
zero- or one-element array and flattens it, which the optimizer cannot push
below, so every row is computed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, columns: list[str] | None = None) -> DataFrame:
    """The rows of ``df`` where ``condition`` holds, with ``columns`` (all by default)."""
    columns = columns or df.columns
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))))
