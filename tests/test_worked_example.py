"""Every layer and KPI on the hand-worked example lake (values worked out by hand)."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators import kpis, marts
from marketlens.plans import catalog
from tests.worked_example import RUN_DAY, write_lake

D1, D2 = dt.date(2024, 8, 1), dt.date(2024, 8, 2)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("worked"))
    write_lake(spark, root)
    return root


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_bronze_categories(spark, lake):
    got = rows(catalog.bronze_categories(spark, lake), "category_id", "category_path_root",
               "category_search_path", "parent_id", "category_hierarchy", "hierarchy_len",
               "category_hierarchy_4")
    assert got == [
        (100, "cars", "category_ids=100", None, "Cars", 1, "--"),
        (210, "general", "category_ids=200&object_type_ids=210", 200, "Home > Lamps", 2, "--"),
        (223, "general", "category_ids=200&object_type_ids=223", 222,
         "Home > Furniture > Seating > Chairs > Folding", 5, "Folding"),
    ]


def test_bronze_descriptions_and_shapes(spark, lake):
    got = rows(catalog.bronze_products(spark, lake), "date", "product_id", "title", "description",
               "user_id", "postal_code")
    assert got == sorted([
        (D1, "a", "Hatchback", "s", "u-a", "28001"),
        (D1, "b", "Lamp", "d", "u-b", "28001"),
        (D1, "b", "Lamp", "d", "u-b", "28001"),
        (D1, "c", 'Lámpara, 12"', None, "u-c", None),
        (D1, "d", "Chair", None, "u-d", "08001"),
        (D2, "a", "Hatchback", "d", "u-a", "28001"),
        (D2, "b", "Lamp sale", "d", "u-b", "28001"),
    ])


def test_silver_ages_ignore_offsets(spark, lake):
    got = rows(catalog.silver_products(spark, lake), "date", "product_id", "days_since_creation")
    assert got == sorted([(D1, "a", 10), (D1, "b", 1), (D1, "b", 1), (D1, "c", 4), (D1, "d", -1),
                          (D2, "a", 11), (D2, "b", 2)])


def test_gold_categories_has_no_totals(spark, lake):
    g = catalog.gold_categories(spark, lake, RUN_DAY)
    got = rows(g, "date", "category_display_name", "price_mean", "price_max", "price_min",
               "product_id", "days_since_creation", "category_parent_display_name")
    assert got == sorted([
        (D1, "Cars (Cars - 100)", 9000.0, 9000.0, 9000.0, 1, 10.0, "Cars"),
        (D1, "Lamps (Home > Lamps - 210)", 20.0, 40.0, 10.0, 3, 2.0, "Home"),
        (D1, "Folding (Home > Furniture > Seating > Chairs > Folding - 223)", 100.0, 100.0, 100.0,
         1, -1.0, "Home"),
        (D2, "Cars (Cars - 100)", 8500.0, 8500.0, 8500.0, 1, 11.0, "Cars"),
        (D2, "Lamps (Home > Lamps - 210)", 8.0, 8.0, 8.0, 1, 2.0, "Home"),
    ])


def test_gold_categories_with_totals(spark, lake):
    g = catalog.gold_categories_with_totals(spark, lake, RUN_DAY)
    totals = rows(g.where("category_display_name = '--'"), "date", "product_id",
                  "category_parent_display_name")
    assert totals == [(D1, 5, "--"), (D2, 2, "--")]


def test_gold_locations_keep_null_postal_in_totals(spark, lake):
    got = rows(catalog.gold_locations(spark, lake, RUN_DAY), "date", "location_display_name",
               "price_mean", "price_max", "price_min", "product_id", "days_since_creation")
    assert got[0][:2] == (D1, "--") and got[0][2:] == (1832.0, 9000.0, 10.0, 5, 3.0)
    assert got[1][:2] == (D1, "<NA>, ES (08001)") and got[1][5] == 1
    assert got[2][:2] == (D1, "Madrid, ES (28001)")
    assert got[2][2] == pytest.approx(3006.6666667) and got[2][5:] == (3, 4.0)
    assert got[3] == (D2, "--", 4254.0, 8500.0, 8.0, 2, 6.5)
    assert got[4] == (D2, "Madrid, ES (28001)", 4254.0, 8500.0, 8.0, 2, 6.5)
    assert len(got) == 5


def test_daily_market_totals_equal_location_totals(spark, lake):
    totals = catalog.daily_market_totals(spark, lake, RUN_DAY)
    assert rows(totals, "date", "product_id") == [(D1, 5), (D2, 2)]


def test_window_bounds(spark, lake):
    silver = catalog.silver(spark, lake)
    assert rows(marts.gold_products(silver, "2024-08-01").select("date").distinct(), "date") == [(D1,)]
    assert rows(marts.gold_products(silver, "2024-08-30").select("date").distinct(), "date") == [(D1,), (D2,)]
    assert rows(marts.gold_products(silver, "2024-08-31").select("date").distinct(), "date") == [(D2,)]


def test_product_kpis(spark, lake):
    p = catalog.products(spark, lake, RUN_DAY)
    assert p.count() == 7
    got = rows(kpis.daily_product_kpis(p), "date", "product_count", "price_mean", "price_median",
               "avg_published_days")
    assert got == [(D1, 5, 1832.0, 40.0, 1.0), (D2, 2, 4254.0, 4254.0, 6.5)]
    mean_age = rows(kpis.daily_product_kpis(p, age_stat="mean"), "date", "avg_published_days")
    assert mean_age == [(D1, 3.0), (D2, 6.5)]
    assert rows(kpis.product_coverage(p), "product_count", "day_count") == [(5, 2)]
    history = rows(kpis.product_price_history(p).where("product_display_name = 'Hatchback (a)'"),
                   "date", "price")
    assert history == [(D1, 9000.0), (D2, 8500.0)]
    first = kpis.product_first_seen(p).where("product_display_name = 'Hatchback (a)'").collect()[0]
    assert (first["web_slug"], first["publication_date"]) == ("s-a", "2024-07-22")
    assert first["listing_url"] == "https://market.example.test/item/s-a"


def test_category_kpis(spark, lake):
    g = catalog.gold(spark, lake, RUN_DAY)
    pivot = kpis.parent_count_pivot(g)
    assert pivot.columns == ["date", "Home", "Cars"]
    assert rows(pivot, "date", "Home", "Cars") == [(D1, 4, 1), (D2, 1, 1)]
    assert rows(kpis.subcategories_per_parent(g), PARENT, "subcategory_count") == [("Cars", 2), ("Home", 3)]
    assert rows(kpis.subcategories_per_parent(g, distinct=True), PARENT, "subcategory_count") == [
        ("Cars", 1), ("Home", 2)]
    prices = dict(rows(kpis.parent_mean_price(g), PARENT, "price_mean"))
    assert prices["Cars"] == 8750.0 and prices["Home"] == pytest.approx(42.6666667)
    top = kpis.top_parent_by_price(g).collect()[0]
    assert (top[PARENT], top["price_label"]) == ("Cars", "8750.0€")
    ages = kpis.parents_by_age(g).orderBy("rank").collect()
    assert [(r[PARENT], r["days_since_creation"]) for r in ages] == [("Home", 1.0), ("Cars", 10.5)]
    assert rows(kpis.category_coverage(g), "parent_count", "leaf_count") == [(2, 3)]
    drill = rows(kpis.category_drilldown(g, "Home"), "date", "product_count", "price_mean")
    assert drill == [(D1, 4, 60.0), (D2, 1, 8.0)]
    weighted = rows(kpis.category_drilldown(g, "Home", weighted=True), "date", "price_mean")
    assert weighted == [(D1, 40.0), (D2, 8.0)]
    assert rows(kpis.top_parent_by_count(g), PARENT, "product_count") == [("Cars", 1)]
    volume = kpis.parents_by_volume(g).orderBy("rank").collect()
    assert [(r[PARENT], r["product_count"], r["rank"]) for r in volume] == [("Home", 5, 1), ("Cars", 2, 2)]


PARENT = "category_parent_display_name"
