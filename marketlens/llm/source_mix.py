"""Mix sources to target weights, measured in words.

Every document gets a hash-random key. Its place in its source's random order follows from
distributed prefix sums: keys fall into equal ranges, the ranges' word counts are summed
first, then the documents inside each range. A source's budget cuts that order at the
nearest document; larger budgets take whole further passes (epochs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import bounded_broadcast, materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
ROWS_PER_RANGE = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and share the words of
    all sources. No target exceeds ``MAX_EPOCHS`` times its source; the excess goes to the
    others by weight. Filling sources in the order in which they reach that limit, the level
    that the rest would get is highest where exactly the limited ones are full. The windows
    hold one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), rank % len(weights) + 1)
    weighted = totals.select("source", "source_size", weight.alias("weight"),
                             (F.col("source_size") * float(MAX_EPOCHS)).alias("most"))
    everything = Window.partitionBy(F.lit(1))
    filled = (Window.partitionBy(F.lit(1)).orderBy(F.col("most") / F.col("weight"), "source")
              .rowsBetween(Window.unboundedPreceding, -1))
    full = F.coalesce(F.sum("most").over(filled), F.lit(0.0))
    gone = F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    level = ((F.sum("source_size").over(everything) - full)
             / (F.sum("weight").over(everything) - gone))
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) for every document.

    ``copies`` is how often the mix takes the document, ``taken`` the words that makes. A
    null text has size 0. Equal input gives equal output on every run. Rows that repeat a
    doc_id are separate documents.
    """
    sizes = materialize(documents.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = materialize(source_targets(sizes, weights))
    bits = max(0, (sizes.count() // ROWS_PER_RANGE).bit_length())
    key = F.xxhash64("doc_id", F.lit("mix"))
    keyed = sizes.select("*", key.alias("key"),
                         (F.shiftright(key, 64 - bits) if bits else F.lit(0)).alias("range"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    inside = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = keyed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = (placed.alias("d")
              .join(ranges.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))
                    & (F.col("d.range") == F.col("r.range")))
              .select("d.*", "offset").alias("d")
              .join(bounded_broadcast(targets).alias("t"),
                    F.col("d.source").eqNullSafe(F.col("t.source")))
              .select("doc_id", "size", "source_size", "target",
                      (F.col("offset") + F.col("before")).alias("before")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    # The cut falls at the document boundary nearest to what is left of the budget.
    last = F.when((F.col("size") > 0) & (F.col("before") + F.col("size") / 2 <= rest), 1).otherwise(0)
    return joined.select("doc_id", "size", "source_size", "target",
                         (epochs + last).cast("long").alias("copies")).select(
        "doc_id", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))
