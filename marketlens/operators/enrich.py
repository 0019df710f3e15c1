"""Silver listings: bronze sightings enriched with their leaf category and age.

The category dimension is small and bounded by the taxonomy, not by the
listing volume, so it is broadcast after its size has been checked; bronze
rows are never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.dates import listing_age_days
from marketlens.operators.joins import bounded_broadcast, materialize

SILVER_COLUMNS = schemas.columns(schemas.SILVER_PRODUCTS)


def prepare_dimension(categories: DataFrame) -> DataFrame:
    """The join side of the dimension: every version's id, name and hierarchy, broadcast when small.

    Versions are not de-duplicated: a leaf with two versions matches twice.
    """
    side = materialize(categories.select("category_id", "category_name", "category_hierarchy"))
    return bounded_broadcast(side)


def silver_products(bronze: DataFrame, categories: DataFrame, strict: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Each bronze row once per matching category version (or once, unmatched), with its age.

    Columns are those of ``schemas.SILVER_PRODUCTS``, then ``keep``.
    An unreadable creation date gives a null age; with ``strict`` it fails the job.
    """
    joined = bronze.join(prepare_dimension(categories), "category_id", "left")
    age = listing_age_days(F.col("date"), F.col("created_at"))
    if strict:
        unreadable = F.col("created_at").isNotNull() & age.isNull()
        failure = F.raise_error(F.concat(F.lit("unreadable creation date of listing "),
                                         F.coalesce(F.col("product_id"), F.lit("?")),
                                         F.lit(": "), F.col("created_at")))
        age = F.coalesce(F.when(unreadable, failure).cast("long"), age)
    return joined.select(*[c for c in SILVER_COLUMNS if c != "days_since_creation"],
                         age.alias("days_since_creation"), *keep)


def unmatched_category_listings(bronze: DataFrame, categories: DataFrame) -> DataFrame:
    """Sightings per day whose category id matches no known leaf version."""
    known = bounded_broadcast(materialize(categories.select("category_id").distinct()))
    return (bronze.join(known, "category_id", "left_anti")
            .groupBy("date", "category_id")
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.count_distinct("product_id").alias("listings")))
