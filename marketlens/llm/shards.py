"""Cut a table into shards that follow the order of a key, the same way on every run."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 1 << 16


def ordered_shards(keys: DataFrame, key: str, count: int) -> list[int]:
    """First key of each shard, ascending; about ``count`` shards with even row counts.

    Rows are counted in at most ``MAX_BINS`` equal key ranges, so what reaches the driver is
    bounded whatever the table's size, and the cuts depend on the keys alone. Where one such
    range holds more rows than a shard should, its shard is larger.
    """
    low, high = keys.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    shift = 0
    while (high >> shift) - (low >> shift) >= MAX_BINS:
        shift += 1
    bins = sorted(tuple(r) for r in keys.where(F.col(key).isNotNull())
                  .groupBy(F.shiftright(key, shift).alias("bin"))
                  .agg(F.min(key), F.count("*")).collect())
    total, before, firsts = sum(b[2] for b in bins), 0, []
    for _, first, rows in bins:
        if before * count >= len(firsts) * total:
            firsts.append(first)
        before += rows
    return firsts


def with_shard(df: DataFrame, key: str, firsts: list[int]) -> DataFrame:
    """Add ``shard``, the number of the shard that holds the row's key; null keys go first."""
    if len(firsts) < 2:
        return df.withColumn("shard", F.lit(0))
    # Each row looks up the shards that touch its key range; that table is bounded by
    # MAX_BINS and so is broadcast.
    spark = df.sparkSession
    low, high = firsts[0], firsts[-1]
    shift = 0
    while (high >> shift) - (low >> shift) >= MAX_BINS:
        shift += 1
    ranges = {}
    for shard, (first, after) in enumerate(pairwise([*firsts, None])):
        last = high if after is None else after - 1
        for cell in range(first >> shift, (last >> shift) + 1):
            ranges.setdefault(cell, []).append((first, shard))
    table = spark.createDataFrame(
        [(cell, touching[0][1], [first for first, _ in touching[1:]])
         for cell, touching in ranges.items()], "cell long, base int, cuts array<long>")
    cell = F.least(F.greatest(F.shiftright(key, shift), F.lit(low >> shift)), F.lit(high >> shift))
    shard = F.col("base") + F.size(F.filter("cuts", lambda cut: cut <= F.col(key)))
    return (df.withColumn("cell", cell).join(F.broadcast(table), "cell", "left")
            .withColumn("shard", F.coalesce(shard, F.lit(0))).drop("cell", "base", "cuts"))
