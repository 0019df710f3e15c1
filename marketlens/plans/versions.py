"""The stored history of listings: dated versions in place of daily copies.

The table is stored in buckets of listings. An update takes whole days: their sightings replace those
that the table had of these days, whether the days are new, late or run again, and in any order. Only
listings seen on these days, now or before, get new versions; all others are written back as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import history, listings
from marketlens.plans import catalog
from marketlens.session import new_work_dir
from marketlens.sources import lake

# At 100 TB use some thousands; a stored table keeps its number.
BUCKETS = 16


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored versions, with the days on which each was seen; empty before the first update."""
    return lake.read_layer(spark, path, schemas.LISTING_VERSIONS, missing_ok=True)


def update_history(spark: SparkSession, path: str, bronze: DataFrame, days: list[dt.date] | None = None,
                   buckets: int = BUCKETS) -> None:
    """Make the stored versions follow ``bronze``, which holds all sightings of ``days`` and no others.

    Without ``days`` the table is built anew from ``bronze``, which also mends one whose update was
    interrupted. Updates of one table must not overlap.
    """
    versions = history.listing_versions(history.daily_states(bronze)) if days is None else _corrected(
        read_history(spark, path), history.daily_states(bronze), days)
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(buckets)).cast("int")
    lake.replace_partitions(versions.withColumn("bucket", bucket).repartition(buckets, "bucket"), path,
                            [(number,) for number in range(buckets)], ("bucket",))


def _corrected(stored: DataFrame, fresh: DataFrame, days: list[dt.date]) -> DataFrame:
    """The stored versions with the states of ``days`` replaced by the ``fresh`` ones."""
    touched = F.arrays_overlap("days", F.array(*map(F.lit, days)).cast("array<date>"))
    seen = fresh.select("product_id").union(stored.where(touched).select("product_id")).distinct()
    others = history.states_of_versions(stored.join(seen, "product_id", "left_semi")).where(~F.col("date").isin(days))
    return (history.listing_versions(others.unionByName(fresh))
            .unionByName(stored.join(seen, "product_id", "left_anti")))


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the versions as they stood with the pages landed on time, then correct the days of late pages."""
    path = new_work_dir(spark, "versions")
    pages, envelopes = catalog.pages(spark, root), catalog.envelopes(spark, root)
    on_time = listings.landed_that_day(F.col("fetched_at"))
    first = listings.bronze_products(pages.where(on_time), envelopes)
    update_history(spark, path, first)
    late = [day for day, in pages.where(~on_time).select("date").distinct().collect()]
    if late:
        whole = listings.bronze_products(pages.where(F.col("date").isin(late)), envelopes)
        update_history(spark, path, whole.where(F.col("date").isin(late)), late)
    return read_history(spark, path).drop("days")
