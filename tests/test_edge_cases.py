"""One change to the worked example per case (values made up for the tests)."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.labels import price_label
from marketlens.operators import ingest, kpis, taxonomy
from marketlens.plans import catalog
from tests.worked_example import RUN_DAY, SIGHTINGS, TREE, write_lake

LANDED = dt.datetime(2024, 8, 1, 5, 0)


def lake_with(spark, workdir, **kw):
    write_lake(spark, workdir, **kw)
    return workdir


def tree_with(change):
    tree = copy.deepcopy(TREE)
    change(tree)
    return tree


def home(tree):
    return tree["categories"][1]


def test_repeated_snapshot_and_text_objects_change_nothing(spark, workdir):
    extra = [("raw/categories/2024-08-01 (1).json", LANDED, json.dumps(TREE)),
             ("raw/categories/notes.txt", LANDED, "not json")]
    root = lake_with(spark, workdir, extra_objects=extra)
    assert catalog.bronze_categories(spark, root).count() == 3
    assert catalog.raw_categories(spark, root).count() == 1


def test_renamed_leaf_doubles_its_sightings(spark, workdir):
    renamed = tree_with(lambda t: home(t)["subcategories"][0].update(name="Lights"))
    renamed["date"] = "2024-08-02"
    root = lake_with(spark, workdir, trees=(TREE, renamed))
    assert catalog.bronze_categories(spark, root).count() == 4
    assert catalog.silver_products(spark, root).count() == 11
    latest = catalog.silver_products_latest_version(spark, root)
    assert latest.count() == 7
    assert {r[0] for r in latest.where("category_id = 210").select("category_name").collect()} == {"Lights"}
    changes = catalog.category_tree_changes(spark, root).collect()
    assert [(r["category_id"], r["version_count"], r["names"]) for r in changes] == [
        (210, 2, ["Lamps", "Lights"])]


def test_null_under_content_does_not_fall_back(spark, workdir):
    rows = [list(r) for r in SIGHTINGS]
    root = lake_with(spark, workdir, sightings=[tuple(r) for r in rows])
    env = spark.read.parquet(f"{root}/listing_envelopes.parquet")
    body = {"search_objects": [{"id": "z", "category_id": 100, "price": 5,
                                "content": {"price": None, "title": "T"}}], "date": "2024-08-01"}
    extra = spark.createDataFrame([("raw/products_category/2024-08-01/area-1/100b.json", 1, LANDED,
                                    json.dumps(body))], schemas.LISTING_ENVELOPES)
    from marketlens.operators import listings
    out = listings.bronze_products(spark.createDataFrame([], schemas.LISTING_PAGES),
                                   env.unionByName(extra)).where("product_id = 'z'").collect()
    assert len(out) == 1 and out[0]["price"] is None and out[0]["title"] == "T"


def test_missing_location_gives_nulls_and_a_quarantine_row(spark, workdir):
    from marketlens.operators import listings
    body = {"search_objects": [{"id": "m", "category_id": 100, "creation_date": 1722470400000,
                                "price": "12", "currency": "EUR", "title": "t", "web_slug": "w",
                                "user": {"id": "u"}}], "date": "2024-08-01"}
    env = spark.createDataFrame([("raw/products_category/2024-08-01/area-7/100.json", 7, LANDED,
                                  json.dumps(body))], schemas.LISTING_ENVELOPES)
    pages = spark.createDataFrame([], schemas.LISTING_PAGES)
    row = listings.bronze_products(pages, env).collect()[0]
    assert (row["city"], row["postal_code"], row["country_code"]) == (None, None, None)
    assert row["price"] is None  # a text price is not a number
    assert row["created_at"] == "1722470400000"
    reasons = sorted(r["reason"] for r in listings.listing_quarantine(pages, env).collect())
    assert reasons == ["bad_date:creation_date", "missing:location"]
    q = listings.listing_quarantine(pages, env).collect()[0]
    assert (q["date"], q["area_id"], q["category_id"], q["product_id"]) == (
        dt.date(2024, 8, 1), 7, 100, "m")


def test_unknown_category_shows_under_unknown_parent(spark, workdir):
    rows = list(SIGHTINGS) + [("2024-08-01", 999, "x", False, "Thing", 1, "2024-07-30T00:00:00Z",
                               "Madrid", "28001", {})]
    root = lake_with(spark, workdir, sightings=rows)
    silver = catalog.silver_products(spark, root).where("category_id = 999").collect()
    assert len(silver) == 1 and silver[0]["category_name"] is None
    g = catalog.gold_categories(spark, root, RUN_DAY).where("category_parent_display_name = '<NA>'")
    assert [r["category_display_name"] for r in g.collect()] == ["<NA> (<NA> - 999)"]
    unmatched = catalog.unmatched_category_listings(spark, root).collect()
    assert [(r["category_id"], r["sightings"], r["listings"]) for r in unmatched] == [(999, 1, 1)]


def test_epoch_creation_date_gives_null_age(spark, workdir):
    rows = [tuple(list(SIGHTINGS[0][:6]) + ["1721635200000"] + list(SIGHTINGS[0][7:]))]
    root = lake_with(spark, workdir, sightings=rows)
    silver = catalog.silver_products(spark, root).collect()
    assert silver[0]["days_since_creation"] is None
    report = catalog.listing_quality_report(spark, root).collect()[0]
    assert report["bad_created_at"] == 1


def test_parent_id_is_copied_not_derived(spark, workdir):
    def claim(t):
        home(t)["subcategories"][1]["subcategories"][0]["subcategories"][0]["subcategories"][0][
            "parent_id"] = 5
    root = lake_with(spark, workdir, trees=(tree_with(claim),))
    row = catalog.bronze_categories(spark, root).where("category_id = 223").collect()[0]
    assert row["parent_id"] == 5
    assert row["category_search_path"] == "category_ids=200&object_type_ids=223"


def test_deep_tree_and_separator_in_name(spark, workdir):
    def deepen(t):
        folding = home(t)["subcategories"][1]["subcategories"][0]["subcategories"][0]["subcategories"][0]
        folding["subcategories"] = [{"id": 224, "name": "Camp", "parent_id": 223, "subcategories": []}]
        home(t)["subcategories"][0]["name"] = "A > B"
    root = lake_with(spark, workdir, trees=(tree_with(deepen),))
    dim = {r["category_id"]: r for r in catalog.bronze_categories(spark, root).collect()}
    assert 223 not in dim
    assert dim[224]["hierarchy_len"] == 6
    assert dim[224]["category_hierarchy"] == "Home > Furniture > Seating > Chairs > Folding > Camp"
    assert dim[224]["category_hierarchy_4"] == "Folding"
    assert dim[210]["hierarchy_len"] == 3 and dim[210]["category_hierarchy_2"] == "B"


def test_plan_page_requests_offsets(spark, workdir):
    root = lake_with(spark, workdir)
    dim = catalog.bronze_categories(spark, root)
    assert taxonomy.plan_page_requests(dim).where("category_id = 100").count() == 250
    small = taxonomy.plan_page_requests(dim, max_products=50).where("category_id = 210").collect()
    assert sorted(r["start"] for r in small) == [0, 40]
    assert small[0]["url"].startswith("https://search.example.test/general/search?category_ids=200")
    with pytest.raises(ValueError):
        taxonomy.plan_page_requests(dim, max_products=0)


def test_export_records_write_null_parent(spark, workdir):
    root = lake_with(spark, workdir)
    records = [json.loads(r["record"]) for r in catalog.export_category_records(spark, root).collect()]
    cars = [r for r in records if r["category_id"] == 100][0]
    assert "parent_id" in cars and cars["parent_id"] is None and len(cars) == 12


def _page(pid, day, cat, start, fetched, status, body, area=1):
    return (pid, area, dt.date.fromisoformat(day), cat, start, fetched, status, body)


def test_pages_assemble_in_offset_order_and_stamp_the_leaf(spark):
    t0 = dt.datetime(2024, 8, 1, 6, 0)
    p40 = json.dumps({"search_objects": [{"id": "q", "category_id": 777, "x": None}], "from": 40})
    p0 = json.dumps({"search_objects": [{"id": "p"}, {"id": "o"}], "from": 0})
    empty = json.dumps({"search_objects": [], "from": 80})
    pages = spark.createDataFrame([
        _page(3, "2024-08-01", 210, 40, t0, 200, p40),
        _page(1, "2024-08-01", 210, 0, t0 + dt.timedelta(minutes=5), 200, p0),
        _page(1, "2024-08-01", 210, 0, t0 + dt.timedelta(minutes=5), 200, p0),
        _page(2, "2024-08-01", 210, 80, t0, 200, empty),
    ], schemas.LISTING_PAGES)
    docs = ingest.raw_listings(pages).collect()
    assert len(docs) == 1
    elements = [json.loads(e) for e in docs[0]["search_objects"]]
    assert [e["id"] for e in elements] == ["p", "o", "q"]
    assert all(e["category_id"] == 210 for e in elements)
    assert "x" in elements[2] and elements[2]["x"] is None


def test_failed_page_loses_its_search_until_it_lands_again(spark):
    t0 = dt.datetime(2024, 8, 1, 6, 0)
    good = json.dumps({"search_objects": [{"id": "g"}], "from": 0})
    rows = [_page(1, "2024-08-01", 210, 0, t0, 503, "upstream timeout"),
            _page(2, "2024-08-01", 210, 40, t0, 200, good),
            _page(3, "2024-08-01", 220, 0, t0, 429, "Too Many Requests"),
            _page(4, "2024-08-01", 220, 40, t0, 200, '{"search_objects": [{"id"')]
    pages = spark.createDataFrame(rows, schemas.LISTING_PAGES)
    failed = sorted((r["category_id"], r["failed_pages"], r["first_failed_start"], r["last_status"])
                    for r in ingest.failed_fetches(pages).collect())
    assert failed == [(210, 1, 0, 503), (220, 2, 0, 429)]
    assert ingest.raw_listings(pages).count() == 0
    retried = spark.createDataFrame(
        rows + [_page(5, "2024-08-01", 210, 0, t0 + dt.timedelta(hours=1), 200, good)],
        schemas.LISTING_PAGES)
    assert [r["category_id"] for r in ingest.raw_listings(retried).collect()] == [210]
    assert [r["category_id"] for r in ingest.failed_fetches(retried).collect()] == [220]


def test_empty_envelope_gives_no_rows(spark):
    from marketlens.operators import listings
    env = spark.createDataFrame([("raw/products_category/2024-08-01/area-1/100.json", 1, LANDED,
                                  json.dumps({"search_objects": [], "date": "2024-08-01"}))],
                                schemas.LISTING_ENVELOPES)
    assert listings.bronze_products(spark.createDataFrame([], schemas.LISTING_PAGES), env).count() == 0


def test_price_label_rounds_half_even_on_shortest_text(spark):
    values = [(2.675,), (8750.0,), (42.666666666666664,), (0.125,), (2.6,), (12345678.0,), (0.0,)]
    df = spark.createDataFrame(values, "p double")
    labels = [r[0] for r in df.select(price_label(F.col("p"))).collect()]
    assert labels == ["2.68€", "8750.0€", "42.67€", "0.12€", "2.6€", "12345678.0€", "0.0€"]


def test_latest_day_is_one_date_for_the_whole_table(spark, workdir):
    root = lake_with(spark, workdir)
    g = catalog.gold(spark, root, RUN_DAY)
    latest = kpis.latest_day_category_rows(g)
    assert {r["date"] for r in latest.collect()} == {dt.date(2024, 8, 2)}
    assert latest.count() == 2


def test_snapshot_files_read_from_a_folder(spark, workdir):
    from marketlens.sources.landed import read_object_files
    folder = f"{workdir}/raw/categories"
    import os
    os.makedirs(folder)
    for name, text in [("2024-08-01.json", json.dumps(TREE)), ("notes.txt", "not json")]:
        with open(f"{folder}/{name}", "w", encoding="utf-8") as handle:
            handle.write(text)
    objects = read_object_files(spark, folder)
    assert objects.count() == 2
    snaps = ingest.raw_categories(objects).collect()
    assert [r["date"] for r in snaps] == [dt.date(2024, 8, 1)]
    assert taxonomy.bronze_categories(read_object_files(spark, folder, "*.json")).count() == 3


def test_strict_bronze_fails_on_a_missing_key(spark, workdir):
    from pyspark.errors import PySparkException
    from marketlens.operators import listings
    body = {"search_objects": [{"id": "m", "category_id": 100, "creation_date": "2024-07-30T00:00:00Z",
                                "price": 1, "currency": "EUR", "title": "t", "web_slug": "w",
                                "user": {"id": "u"}}], "date": "2024-08-01"}
    env = spark.createDataFrame([("raw/products_category/2024-08-01/area-1/100.json", 1, LANDED,
                                  json.dumps(body))], schemas.LISTING_ENVELOPES)
    pages = spark.createDataFrame([], schemas.LISTING_PAGES)
    assert listings.bronze_products(pages, env).count() == 1
    with pytest.raises(PySparkException, match="missing:location"):
        listings.bronze_products(pages, env, strict=True).collect()
    root = lake_with(spark, workdir)
    strict_rows = listings.bronze_products(catalog.pages(spark, root), catalog.envelopes(spark, root),
                                           strict=True)
    assert len(strict_rows.collect()) == 7


def test_strict_silver_fails_on_an_unreadable_date(spark, workdir):
    from pyspark.errors import PySparkException
    from marketlens.operators import enrich
    rows = [tuple(list(SIGHTINGS[0][:6]) + ["1721635200000"] + list(SIGHTINGS[0][7:]))]
    root = lake_with(spark, workdir, sightings=rows)
    bronze, dim = catalog.bronze(spark, root), catalog.dimension(spark, root)
    assert enrich.silver_products(bronze, dim).collect()[0]["days_since_creation"] is None
    with pytest.raises(PySparkException, match="unreadable creation date"):
        enrich.silver_products(bronze, dim, strict=True).collect()
