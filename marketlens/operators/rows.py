"""Helpers for rows with costly computed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settled(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once per row.

    Spark moves a later filter below the columns it reads and so computes them again, which
    for nested expressions multiplies the work. It does not do so across a generator.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
