"""Readers for landed raw objects.

Raw objects arrive either as Parquet tables of landed objects (one row per
stored object or fetched page) or as plain files in an object store. Both
become the same DataFrame shapes, declared in ``marketlens.schemas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.session import keep_repeated_keys

LANDED_TABLES = {
    "category_snapshots": schemas.CATEGORY_SNAPSHOTS,
    "listing_envelopes": schemas.LISTING_ENVELOPES,
    "listing_pages": schemas.LISTING_PAGES,
}
STORED_TABLES = LANDED_TABLES | {"page_requests": schemas.PAGE_REQUESTS}


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, or the stored request plan (``{root}/{name}.parquet``), with its declared schema."""
    keep_repeated_keys(spark)
    return spark.read.schema(STORED_TABLES[name]).parquet(f"{root}/{name}.parquet")


def read_landed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All landed tables under ``root`` by name."""
    return {name: read_landed(spark, root, name) for name in LANDED_TABLES}


def read_object_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Stored objects under ``path`` as (object_key, landed_at, body), one row per file.

    This adapts a folder of raw JSON objects (for example daily category
    snapshots) to the landed-object shape; each file is read whole.
    """
    reader = spark.read.option("wholetext", True).option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"))
