"""The incremental refresh equals the batch build, across batches, late landings and a restart."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens import schemas
from marketlens.plans import catalog
from marketlens.sources.landed import read_landed
from marketlens.streaming import refresh
from marketlens.streaming.refresh import read_incremental_gold, run_incremental_refresh
from tests.support import diff_rows, scale_dir, spark_rows

RUN_DAY = "2024-03-30"


def land(df, column, path, before=None, since=None, files=4):
    if before:
        df = df.where(F.col(column) < F.lit(before).cast("timestamp"))
    if since:
        df = df.where(F.col(column) >= F.lit(since).cast("timestamp"))
    df.repartitionByRange(files, column).write.mode("append").parquet(path)


def test_incremental_refresh_equals_batch(spark, tmp_path):
    root = scale_dir("sf0.001")
    pages, envs = read_landed(spark, root, "listing_pages"), read_landed(spark, root, "listing_envelopes")
    snaps = read_landed(spark, root, "category_snapshots")
    pages_dir, envs_dir = str(tmp_path / "pages"), str(tmp_path / "envelopes")
    lake, checkpoint = str(tmp_path / "lake"), str(tmp_path / "checkpoint")
    cut = "2024-03-22"
    land(pages, "fetched_at", pages_dir, before=cut)
    land(envs, "landed_at", envs_dir, before=cut)
    # The first call knows other category names and an earlier run day.
    renamed = snaps.withColumn("body", F.regexp_replace("body", '"name": ?"', '"name": "Old '))
    assert renamed.exceptAll(snaps).count()
    run_incremental_refresh(spark, pages_dir, envs_dir, renamed, lake, checkpoint, run_day="2024-03-12",
                            max_files_per_trigger=2)
    # Stop, land the rest (including late pages of earlier days), restart from the checkpoint.
    land(pages, "fetched_at", pages_dir, since=cut)
    land(envs, "landed_at", envs_dir, since=cut)
    silver = run_incremental_refresh(spark, pages_dir, envs_dir, snaps, lake, checkpoint,
                                     run_day=RUN_DAY, max_files_per_trigger=2)
    _, got = spark_rows(silver)
    _, want = spark_rows(catalog.silver_products(spark, root))
    assert not diff_rows(got, want)
    _, gold = spark_rows(read_incremental_gold(spark, lake, RUN_DAY))
    _, want_gold = spark_rows(catalog.gold_categories(spark, root, RUN_DAY))
    assert not diff_rows(gold, want_gold)
    # A restart with nothing new changes nothing.
    again = run_incremental_refresh(spark, pages_dir, envs_dir, snaps, lake, checkpoint,
                                    run_day=RUN_DAY)
    _, rerun = spark_rows(again)
    assert not diff_rows(rerun, got)


def test_envelopes_without_a_readable_date_stream_like_batch(spark, tmp_path):
    from tests.worked_example import write_lake
    root = str(tmp_path / "landed")
    write_lake(spark, root)
    # A made-up envelope whose body carries no 'date' key.
    undated = spark.createDataFrame(
        [("raw/products_category/unknown/area-1/100.json", 1, dt.datetime(2024, 8, 3, 5),
          json.dumps({"search_objects": [{"id": "u", "category_id": 100, "price": 3}]}))],
        schemas.LISTING_ENVELOPES)
    undated.write.mode("append").parquet(f"{root}/listing_envelopes.parquet")
    snaps = read_landed(spark, root, "category_snapshots")
    silver = run_incremental_refresh(spark, f"{root}/listing_pages.parquet",
                                     f"{root}/listing_envelopes.parquet", snaps,
                                     str(tmp_path / "lake"), str(tmp_path / "checkpoint"),
                                     max_files_per_trigger=1)
    _, got = spark_rows(silver)
    _, want = spark_rows(catalog.silver_products(spark, root))
    assert len(want) == 8 and not diff_rows(got, want)


def test_a_late_page_rewrites_its_bucket_only(spark, tmp_path):
    root = scale_dir("sf0.001")
    snaps = read_landed(spark, root, "category_snapshots")
    day = read_landed(spark, root, "listing_pages").where("date = '2024-03-20'")
    search = day.where("status = 200").select("area_id", "category_id").orderBy("area_id", "category_id").first()
    late = day.where((F.col("area_id") == search[0]) & (F.col("category_id") == search[1]))
    pages, envs, lake = (str(tmp_path / name) for name in ("pages", "envelopes", "lake"))
    read_landed(spark, root, "listing_envelopes").limit(0).write.parquet(envs)

    def refresh(rows):
        rows.write.mode("append").parquet(pages)
        silver = run_incremental_refresh(spark, pages, envs, snaps, lake, str(tmp_path / "checkpoint"))
        files = {str(f): f.stat().st_mtime_ns for f in (tmp_path / "lake").rglob("bucket=*/*.parquet")
                 if "/landed/" not in str(f)}
        return silver, files

    _, before = refresh(day.exceptAll(late))
    silver, after = refresh(late)
    changed = {file.split("/lake/")[1].rsplit("/", 1)[0] for file, _ in before.items() ^ after.items()}
    assert len(changed) == 2 and len({folder.split("bucket=")[1] for folder in changed}) == 1
    assert len({file.rsplit("/", 1)[0] for file in after}) > 4
    _, got = spark_rows(silver)
    _, want = spark_rows(catalog.silver_products(spark, root).where("date = '2024-03-20'"))
    assert got and not diff_rows(got, want)


def test_a_bucket_is_stored_in_one_file_however_many_tasks_read_it(spark, tmp_path):
    day, landed = dt.date(2024, 8, 1), dt.datetime(2024, 8, 1, 5)
    # Made-up listings of one search, landed as a page and as an envelope.
    body = json.dumps({"date": str(day), "search_objects": [{"id": "a", "price": 3}, {"id": "b", "price": None}]})
    pages, envs, lake = (str(tmp_path / name) for name in ("pages", "envelopes", "lake"))
    page = {"page_id": 1, "date": day, "area_id": 1, "category_id": 100, "start": 0, "status": 200,
            "fetched_at": landed, "body": body}
    spark.createDataFrame([page], schemas.LISTING_PAGES).write.parquet(pages)
    spark.createDataFrame([("raw/area-1/100.json", 1, landed, body)], schemas.LISTING_ENVELOPES).write.parquet(envs)
    silver = run_incremental_refresh(spark, pages, envs, spark.createDataFrame([], schemas.CATEGORY_SNAPSHOTS),
                                     lake, str(tmp_path / "checkpoint"))
    assert sorted(row.product_id for row in silver.collect()) == ["a", "a", "b", "b"]
    for layer in ("bronze", "silver"):
        assert len([*(tmp_path / "lake" / layer / "products").rglob("*.parquet")]) == 1


def test_a_batch_is_read_once_for_each_table_that_keeps_it(spark, tmp_path):
    landed = dt.datetime(2024, 8, 1, 5)
    # A made-up page and a made-up envelope of different days, as one batch that counts how often it is read.
    rows = [{"_kind": "page", "page_id": 1, "date": dt.date(2024, 8, 1), "area_id": 1, "category_id": 100, "start": 0,
             "status": 200, "fetched_at": landed, "body": '{"search_objects": [{"id": "a"}]}'},
            {"_kind": "envelope", "object_key": "raw/area-1/100.json", "area_id": 1, "landed_at": landed,
             "body": '{"date": "2024-07-31", "search_objects": [{"id": "b"}]}'}]
    fields = {f.name: f for f in [*schemas.LISTING_PAGES, *schemas.LISTING_ENVELOPES]}
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return tuple(row.get(name) for name in ["_kind", *fields])

    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(counted),
                                  StructType([StructField("_kind", StringType()), *fields.values()]))
    lake = refresh._Lake(str(tmp_path / "lake"))
    refresh._process_batch(spark, lake, batch, 0, spark.createDataFrame([], schemas.BRONZE_CATEGORIES), None, 30)
    assert reads.value == 2 * len(rows)
    silver = refresh.read_incremental_silver(spark, lake.root).select("date", "product_id").collect()
    assert sorted(map(tuple, silver)) == [(dt.date(2024, 7, 31), "b"), (dt.date(2024, 8, 1), "a")]
