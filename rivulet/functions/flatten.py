"""Fields inside struct columns, and columns computed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def leaf(struct_col: str, path: str) -> Column:
    """The field at a dotted ``path`` inside ``struct_col`` (null if any level is null)."""
    c = F.col(struct_col)
    for part in path.split("."):
        c = c.getField(part)
    return c


def with_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once a row, where they are added.

    A filter on a plain column repeats its whole expression, and does so before any
    shuffle that the rows went through.  That is dear for a parsed text.
    """
    return rows.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))
