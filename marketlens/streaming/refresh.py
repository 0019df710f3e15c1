"""Incremental refresh of bronze, silver and (optionally) gold as listing objects land.

The landed listing tables are read as file streams. Landed rows, bronze and silver are stored by
listing day and search bucket, a hash of a search's area and leaf. Every micro-batch

1. adds its rows to the landed store, keyed by the batch id, so a replayed batch overwrites
   exactly its own files;
2. finds the buckets it touched (late landings touch buckets of their own, older day);
3. recomputes bronze and silver of those buckets from everything landed so far in them and
   replaces only their files: a late page costs one bucket, not its whole day;
4. with a run day, recomputes the gold category rows of the touched days that
   fall in the run day's window and replaces only those day partitions.

Each call first brings stored buckets in line with changed categories and a moved run day.

A search lies in one bucket, and a bucket is always recomputed from all of its landed rows. So the result
does not depend on how landings are split into batches, and a page that
failed and later landed again good restores its search. The streaming
checkpoint is the only progress state: stopping and restarting resumes after
the last committed batch, with no lost or doubled rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marketlens import schemas
from marketlens.operators import enrich, listings, marts, taxonomy
from marketlens.operators.ingest import envelope_day, envelope_leaf
from marketlens.operators.joins import bounded_broadcast, materialize
from marketlens.session import keep_repeated_keys
from marketlens.sources.lake import (day_folder, existing_paths, partition_folder, read_days, read_folders,
                                     read_layer, replace_days, replace_partitions, write_present_partitions,
                                     write_table_overwrite)

# Buckets of a day. A stored lake keeps the number that it was built with.
SEARCH_BUCKETS = 16
_PARTS = ("date", "bucket")
_BUCKET = StructField("bucket", IntegerType(), True)


def _search_bucket(category_id: Column) -> Column:
    return F.pmod(F.xxhash64("area_id", category_id), F.lit(SEARCH_BUCKETS)).cast("int").alias("bucket")


class _Lake:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.landed_pages = f"{self.root}/landed/listing_pages"
        self.landed_envelopes = f"{self.root}/landed/listing_envelopes"
        self.categories = f"{self.root}/bronze/categories"
        self.bronze = f"{self.root}/bronze/products"
        self.silver = f"{self.root}/silver/products"
        self.gold_by_day = f"{self.root}/gold/categories_by_day"


def _sorted_parts(parts: Iterable[tuple]) -> list[tuple[dt.date | None, int]]:
    """Distinct (day, bucket) pairs in order; a null day comes last."""
    return sorted(set(parts), key=lambda part: (part[0] is None, part[0] or dt.date.min, part[1]))


def _stored(spark: SparkSession, path: str, schema: StructType, parts: list[tuple]) -> DataFrame:
    """Rows stored so far in these (day, bucket) pairs, with their bucket."""
    return read_folders(spark, path, StructType([*schema.fields, _BUCKET]),
                        [partition_folder(path, part, _PARTS) for part in parts])


def _refresh_parts(spark: SparkSession, lake: _Lake, parts: list[tuple[dt.date | None, int]], dim: DataFrame,
                   run_day: dt.date | None, window_days: int) -> None:
    """Recompute silver of (day, bucket) pairs from stored bronze, and the gold days that are due.

    Gold is due for their days in the run day's window or stored before, and for window days
    that have silver but no gold yet because they landed outside an earlier window.
    """
    days = {day for day, _ in parts}
    if parts:
        stored = _stored(spark, lake.bronze, schemas.BRONZE_PRODUCTS, parts)
        replace_partitions(enrich.silver_products(stored, dim, keep=("bucket",)), lake.silver, parts, _PARTS)
    window = []
    if run_day is not None:
        first, last = marts.window_bounds(run_day, window_days)
        window = [first + dt.timedelta(days=i) for i in range(window_days)]
    dated = sorted({*window, *(d for d in days if d is not None)})
    with_silver = set(existing_paths(spark, [day_folder(lake.silver, d) for d in dated]))
    with_gold = set(existing_paths(spark, [day_folder(lake.gold_by_day, d) for d in dated]))
    due = [d for d in dated if (d in days and (d in window or day_folder(lake.gold_by_day, d) in with_gold))
           or (d in window and day_folder(lake.silver, d) in with_silver
               and day_folder(lake.gold_by_day, d) not in with_gold)]
    if due:
        silver = read_days(spark, lake.silver, schemas.SILVER_PRODUCTS, due)
        replace_days(marts.gold_categories(silver, due[-1], (due[-1] - due[0]).days + 1),
                     lake.gold_by_day, due)


def _parts_of_changed_leaves(spark: SparkSession, lake: _Lake,
                             dim: DataFrame) -> list[tuple[dt.date | None, int]]:
    """Stored (day, bucket) pairs with a listing whose leaf differs between the stored dimension and ``dim``."""
    names = schemas.columns(schemas.BRONZE_CATEGORIES)
    old = read_layer(spark, lake.categories, schemas.BRONZE_CATEGORIES, missing_ok=True)
    new = dim.select(*names)
    changed = materialize(new.exceptAll(old).union(old.exceptAll(new)).select("category_id").distinct())
    bronze = read_layer(spark, lake.bronze, StructType([*schemas.BRONZE_PRODUCTS.fields, _BUCKET]), missing_ok=True)
    affected = bronze.join(bounded_broadcast(changed), "category_id", "left_semi").select(*_PARTS).distinct()
    return _sorted_parts(tuple(row) for row in affected.collect())


def _process_batch(spark: SparkSession, lake: _Lake, batch: DataFrame, batch_id: int,
                   dim: DataFrame, run_day: dt.date | None, window_days: int) -> None:
    pages = batch.where(F.col("_kind") == "page").select(
        *schemas.columns(schemas.LISTING_PAGES), _search_bucket(F.col("category_id")))
    envs = batch.where(F.col("_kind") == "envelope").select(
        *schemas.columns(schemas.LISTING_ENVELOPES), envelope_day(F.col("body")).alias("date"),
        _search_bucket(envelope_leaf()))
    keyed = F.lit(batch_id).alias("batch_id")
    # The batch is read anew for each action, so the buckets that it touches are noted while it is stored.
    written = [write_present_partitions(rows.select("*", keyed), path, (*_PARTS, "batch_id"))
               for rows, path in ((pages, lake.landed_pages), (envs, lake.landed_envelopes))]
    touched = _sorted_parts((day, bucket) for day, bucket, _ in set().union(*written))
    if not touched:
        return
    all_pages = _stored(spark, lake.landed_pages, schemas.LISTING_PAGES, touched)
    all_envs = _stored(spark, lake.landed_envelopes, schemas.LANDED_ENVELOPES_BY_DAY, touched)
    elements = listings.search_elements(all_pages, all_envs).withColumn(
        "bucket", _search_bucket(F.col("search_category_id")))
    # Else every task writes a file to each bucket that it has a search of, and silver reads and writes as many.
    bronze = listings.normalize_listings(elements, keep=("bucket",)).hint("rebalance", *_PARTS)
    replace_partitions(bronze, lake.bronze, touched, _PARTS)
    _refresh_parts(spark, lake, touched, dim, run_day, window_days)


def run_incremental_refresh(spark: SparkSession, pages_path: str, envelopes_path: str,
                            snapshots: DataFrame, lake_root: str, checkpoint_path: str,
                            run_day: str | dt.date | None = None,
                            window_days: int = marts.DEFAULT_WINDOW_DAYS,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every listing object landed so far, then return the silver table.

    ``pages_path`` and ``envelopes_path`` are folders of landed Parquet files
    (schemas ``LISTING_PAGES`` and ``LISTING_ENVELOPES``); new files are picked
    up on the next call. ``snapshots`` is the whole landed category table. With
    ``run_day`` the gold category rows of its window are kept current too;
    read them with ``read_incremental_gold``.
    """
    lake = _Lake(lake_root)
    day = marts.as_date(run_day) if run_day is not None else None
    keep_repeated_keys(spark)
    # The stored dimension is replaced last, so a stop in between finds the same changes again.
    new_dim = materialize(taxonomy.bronze_categories(snapshots))
    _refresh_parts(spark, lake, _parts_of_changed_leaves(spark, lake, new_dim), new_dim, day, window_days)
    write_table_overwrite(new_dim, lake.categories)
    dim = read_layer(spark, lake.categories, schemas.BRONZE_CATEGORIES)

    def source(path: str, schema, kind: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path).withColumn("_kind", F.lit(kind))

    stream = source(pages_path, schemas.LISTING_PAGES, "page").unionByName(
        source(envelopes_path, schemas.LISTING_ENVELOPES, "envelope"), allowMissingColumns=True)
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: _process_batch(
                 spark, lake, batch, batch_id, dim, day, window_days))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_incremental_silver(spark, lake_root)


def read_incremental_silver(spark: SparkSession, lake_root: str) -> DataFrame:
    """The silver table maintained by the incremental refresh."""
    return read_layer(spark, _Lake(lake_root).silver, schemas.SILVER_PRODUCTS)


def read_incremental_gold(spark: SparkSession, lake_root: str, run_day: str | dt.date,
                          window_days: int = marts.DEFAULT_WINDOW_DAYS) -> DataFrame:
    """The gold category table of ``run_day`` as maintained by the incremental refresh."""
    gold = read_layer(spark, _Lake(lake_root).gold_by_day, schemas.GOLD_CATEGORIES)
    return marts.in_window(gold, run_day, window_days)
