"""Removing a seller leaves a lake as if the seller had never been there."""

from __future__ import annotations
from pathlib import Path

import pytest
from marketlens.plans import catalog
from tests.support import scale_dir

RUN_DAY = "2024-03-30"
DAYS = ["2024-03-12", "2024-03-13", "2024-03-20", "2024-03-21", "2024-03-29"]


@pytest.fixture(scope="module")
def bronze(spark):
    rows = catalog.bronze_products(spark, scale_dir("sf0.001")).where(f"date in {tuple(DAYS)}")
    return rows.collect()


def test_problem_checks_share_one_look_for_the_body(spark):
    root = scale_dir("sf0.001")
    plan = catalog.listing_quarantine(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    # Twice for each source of listings: whether the key is there, and its value.
    assert plan.count("$.content") <= 4
