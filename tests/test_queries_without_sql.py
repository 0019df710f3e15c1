"""Queries without reference SQL, checked on the landed test tables by other means:
brute-force Python versions, exact round trips, and the accuracy bounds of the estimates."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from marketlens.plans import catalog
from tests.support import scale_dir
from tests.test_properties import brute_force_searches


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.001")


def test_raw_categories_brute_force(spark, root):
    table = pq.read_table(f"{root}/category_snapshots.parquet").to_pylist()
    chosen = {}
    for obj in table:
        name = obj["object_key"].rsplit("/", 1)[-1]
        if not obj["object_key"].endswith(".json"):
            continue
        day = name[:10]
        rank = (obj["landed_at"], obj["object_key"])
        if day not in chosen or rank > chosen[day][0]:
            chosen[day] = (rank, json.loads(obj["body"])["categories"])
    got = {r["date"].isoformat(): [json.loads(c) for c in r["categories"]]
           for r in catalog.raw_categories(spark, root).collect()}
    assert got == {day: cats for day, (_, cats) in chosen.items()}


def test_raw_listings_brute_force(spark, root):
    rows = [tuple(r.values()) for r in pq.read_table(f"{root}/listing_pages.parquet").to_pylist()]
    documents, failed = brute_force_searches(rows)
    got = {(r["date"], r["area_id"], r["category_id"]): [json.loads(e) for e in r["search_objects"]]
           for r in catalog.raw_listings(spark, root).collect()}
    assert got == documents
    got_failed = {(r["date"], r["area_id"], r["category_id"]) for r in
                  catalog.failed_fetch_report(spark, root).collect()}
    assert got_failed == set(failed)


def test_export_category_records_round_trip(spark, root):
    records = [json.loads(r["record"]) for r in catalog.export_category_records(spark, root).collect()]
    dim = [r.asDict() for r in catalog.bronze_categories(spark, root).collect()]
    def key(d):
        return json.dumps(d, sort_keys=True)
    assert sorted(map(key, records)) == sorted(map(key, dim))
    assert all(len(r) == 12 and "parent_id" in r for r in records)


def test_parent_count_pivot_rebuilds_the_daily_counts(spark, root):
    pivot = catalog.parent_count_pivot(spark, root)
    ranked = [r["category_parent_display_name"]
              for r in catalog.parents_by_volume(spark, root).orderBy("rank").collect()]
    assert pivot.columns == ["date", *ranked]
    counts = {(r["date"], r["category_parent_display_name"]): r["product_count"]
              for r in catalog.parent_daily_counts(spark, root).collect()}
    days = {d for d, _ in counts}
    cells = {(r["date"], p): r[p] for r in pivot.collect() for p in ranked}
    assert {d for d, _ in cells} == days
    assert all(cells[(d, p)] == counts.get((d, p), 0) for d in days for p in ranked)


def test_approximate_medians_stay_within_one_percent_of_rank(spark):
    root = scale_dir("sf0.01")
    rows = catalog.products(spark, root).collect()
    approx = {r["date"]: r for r in catalog.approx_daily_product_kpis(spark, root).collect()}
    exact = {r["date"]: r for r in catalog.daily_product_kpis(spark, root).collect()}
    for day, a in approx.items():
        assert (a["product_count"], a["price_mean"]) == (exact[day]["product_count"],
                                                         exact[day]["price_mean"])
        for column, field in (("price", "price_median"), ("days_since_creation", "avg_published_days")):
            values = sorted(r[column] for r in rows if r["date"] == day and r[column] is not None)
            n = len(values)
            target = math.ceil(n / 2)
            slack = max(1, math.ceil(0.01 * n))
            allowed = set(values[max(0, target - 1 - slack):target + slack])
            assert a[field] in allowed


def test_approximate_coverage_within_five_percent(spark):
    root = scale_dir("sf0.01")
    approx = catalog.approx_product_coverage(spark, root).collect()[0]
    exact = catalog.product_coverage(spark, root).collect()[0]
    assert approx["day_count"] == exact["day_count"]
    assert abs(approx["product_count"] - exact["product_count"]) <= 0.05 * exact["product_count"]
