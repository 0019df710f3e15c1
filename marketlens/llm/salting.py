"""Joins that spread frequent keys over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most this many keys can each hold more than 1 / HOT_KEYS of all rows, so their table is
# small enough to broadcast whatever the data.
HOT_KEYS = 2000
SALTS = 64


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """Inner join of ``rows`` with ``counted``, which holds each key once and its row count ``n``.

    Rows of a hot key are dealt over ``SALTS`` tasks by the column ``spread_by``; ``n`` goes.
    """
    total = counted.agg(F.sum("n")).first()[0] or 0
    is_hot = F.col("n") > max(total / HOT_KEYS, SALTS)
    hot = counted.where(is_hot).select(*keys, F.lit(True).alias("hot"))
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")).otherwise(0)
    dealt = rows.join(F.broadcast(hot), keys, "left").withColumn("salt", salt).drop("hot")
    salts = F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0))
    return dealt.join(counted.withColumn("salt", F.explode(salts)).drop("n"), [*keys, "salt"]).drop("salt")
