"""Join helpers: broadcast a side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlens.session import shared_dir

# A dimension row is about 200 bytes, so this bound keeps a broadcast under
# roughly 100 MB; beyond it the join falls back to a shuffle join, where
# adaptive execution splits a hot key.
DIMENSION_BROADCAST_MAX_ROWS = 500_000
# Rows of a few numbers that one task takes in well under a second.
ROWS_PER_PARTITION = 100_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small derived table once and cut its lineage with a reliable checkpoint."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_compact(df: DataFrame) -> DataFrame:
    """``materialize`` for narrow rows that are joined again and again, in no more partitions than they need.

    Every exchange writes files for each partition that it reads, so a small table in hundreds of
    partitions costs far more disk and tasks than its rows do.
    """
    seen = Observation()
    stored = materialize(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    needed = 1 + seen.get.get("rows", 0) // ROWS_PER_PARTITION
    return stored.coalesce(needed) if needed < stored.rdd.getNumPartitions() else stored


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is within ``max_rows``, else unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df
