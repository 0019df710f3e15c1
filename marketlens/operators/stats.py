"""Order statistics that stay exact without holding a whole group in one task.

``value_summaries`` first counts each distinct value per group (a partial
aggregation that shrinks a hot group map-side). A sketch of the distinct values cuts each
group into ranges of about equal size; a small histogram of these ranges tells in which one the
middle ranks lie, and how many values come before it. Only that range is sorted. So a task
sorts about a ``RANGES``-th of a group's distinct values, whatever the group's share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import bounded_broadcast, materialize

RANGES = 64


def _matched(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, where nulls match each other."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    return left.join(bounded_broadcast(materialize(renamed)),
                     [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).drop(*[f"_{k}" for k in keys])


def _in_ranges(counts: DataFrame, group: list[str]) -> DataFrame:
    """A table of distinct values ``v`` and their counts ``_c``, each value with its ``_range`` in its group."""
    cuts = counts.groupBy(*group).agg(
        F.percentile_approx("v", [i / RANGES for i in range(1, RANGES)], 20 * RANGES).alias("_cuts"))
    return _matched(counts, cuts, group).withColumn(
        "_range", F.size(F.filter("_cuts", lambda cut: cut < F.col("v")))).drop("_cuts")


def _range_totals(ranged: DataFrame, group: list[str]) -> DataFrame:
    """Per range: the rows in it (``_in``), in the ranges before it (``_before``) and in the whole group (``_n``)."""
    in_order = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.groupBy(*group, "_range").agg(F.sum("_c").alias("_in"))
            .withColumn("_before", F.coalesce(F.sum("_in").over(in_order), F.lit(0)))
            .withColumn("_n", F.sum("_in").over(Window.partitionBy(*group))))


def _medians(counts: DataFrame, group: list[str]) -> DataFrame:
    """The median of each group of a table of distinct values ``v`` and their counts ``_c``."""
    ranged = _in_ranges(counts, group)
    before, n = F.col("_before"), F.col("_n")
    lower, upper = F.floor((n + 1) / 2), F.floor(n / 2) + 1
    middle = (_range_totals(ranged, group)
              .where((before < upper) & (lower <= before + F.col("_in"))).drop("_in"))
    within = Window.partitionBy(*group, "_range").orderBy("v").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    upto = F.col("_upto")
    ranked = _matched(ranged, middle, [*group, "_range"]).withColumn("_upto", before + F.sum("_c").over(within))

    def at(rank: Column) -> Column:
        return F.max(F.when((upto - F.col("_c") < rank) & (rank <= upto), F.col("v")))

    return ranked.groupBy(*group).agg(((at(lower) + at(upper)) / 2).alias("_median"))


def _value_counts(df: DataFrame, group: list[str], column: str) -> DataFrame:
    return materialize(df.where(F.col(column).isNotNull()).groupBy(*group, F.col(column).alias("v"))
                       .agg(F.count("*").alias("_c")))


def medians(df: DataFrame, group: list[str], column: str) -> DataFrame:
    """Each group with the exact ``median`` of its non-null values; groups without any are left out."""
    return _medians(_value_counts(df, group, column), group).withColumnRenamed("_median", "median")


def value_ranks(df: DataFrame, group: list[str], column: str) -> DataFrame:
    """Each distinct non-null value of a group, with how many rows of the group lie below it.

    Columns: ``group``, ``column``, smaller, total (rows of the group) and median (of the group).
    """
    counts = _value_counts(df, group, column)
    ranged = _in_ranges(counts, group)
    below = Window.partitionBy(*group, "_range").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = _matched(ranged, _range_totals(ranged, group), [*group, "_range"]).select(
        *group, F.col("v").alias(column),
        (F.col("_before") + F.coalesce(F.sum("_c").over(below), F.lit(0))).alias("smaller"),
        F.col("_n").alias("total"))
    return _matched(ranked, _medians(counts, group).withColumnRenamed("_median", "median"), group)


def value_summaries(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per group and for every column at once: row count, non-null count, exact sum and median.

    ``df`` is read once: every value is tagged with its column and counted per
    (group, column, value). Output columns per input column ``c``:
    ``c_rows`` (rows, nulls included), ``c_n`` (non-null values), ``c_sum``
    (double, from an exact decimal sum where every value fits one) and ``c_median`` (double, null without values).
    """
    tagged = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("v"))
        for i, c in enumerate(columns)])).alias("x")).select(*keys, "x.k", "x.v")
    counts = materialize(tagged.groupBy(*keys, "k", "v").agg(F.count(F.lit(1)).alias("_c")))
    known = F.col("v").isNotNull()
    exact = F.col("v").try_cast("decimal(24,6)")
    total = F.when(F.count_if(known & exact.isNull()) == 0, F.sum(exact * F.col("_c")).cast("double")).otherwise(
        F.sum(F.col("v") * F.col("_c")))
    sums = counts.groupBy(*keys, "k").agg(F.sum("_c").alias("rows"), F.sum(F.when(known, F.col("_c")).otherwise(0)).alias("n"),
                                          total.alias("sum"))
    medians = _medians(counts.where(known), [*keys, "k"]).withColumnsRenamed({k: f"_{k}" for k in [*keys, "k"]})
    both = sums.join(medians, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, "k"]], "left")
    return both.groupBy(*keys).agg(*[
        F.max(F.when(F.col("k") == i, F.col(source))).alias(f"{c}_{name}")
        for i, c in enumerate(columns)
        for name, source in (("rows", "rows"), ("n", "n"), ("sum", "sum"), ("median", "_median"))])


def mean_of_means(c: Column) -> Column:
    """Plain mean of already averaged values, summed exactly so the result is reproducible."""
    exact = c.try_cast("decimal(38,18)")
    return F.when(F.count(exact) == F.count(c), F.sum(exact).cast("double") / F.count(c)).otherwise(F.avg(c))
