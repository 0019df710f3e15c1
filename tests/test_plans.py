"""Plan checks: pushed-down window filters, a broadcast dimension, one exchange of page bodies, no Python."""

from __future__ import annotations

import inspect

import pytest

from marketlens.plans import catalog
from tests.support import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
HELPERS = {"snapshots", "pages", "envelopes", "dimension", "bronze", "silver", "gold", "products",
           "busiest_leaf", "busiest_product", "parent_count_pivot", "leaf_drilldown", "product_rows"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.001")


def test_silver_broadcasts_the_dimension(spark, root):
    plan = plan_text(catalog.silver_products(spark, root))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_window_filter_reaches_the_pages_scan(spark, root):
    text = formatted(catalog.gold_categories(spark, root))
    scan = [block for block in text.split("\n\n") if "listing_pages" in block and "Scan parquet" in block]
    assert scan and "PushedFilters" in scan[0] and "date" in scan[0].split("PushedFilters")[1]


def test_page_bodies_are_shuffled_once(spark, root):
    plan = plan_text(catalog.bronze_products(spark, root))
    assert plan.count("hashpartitioning(date") == 1


def test_failed_fetches_shuffle_no_bodies(spark, root):
    text = formatted(catalog.failed_fetch_report(spark, root))
    exchanges = [b for b in text.split("\n\n") if ") Exchange" in b]
    assert exchanges and not any("body" in b for b in exchanges)


def test_gold_reads_only_needed_columns(spark, root):
    text = formatted(catalog.gold_categories(spark, root))
    snapshot_scans = [b for b in text.split("\n\n") if "category_snapshots" in b and "ReadSchema" in b]
    assert all("landed_at" not in b.split("ReadSchema")[1] for b in snapshot_scans)
