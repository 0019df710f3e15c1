"""Property tests against brute-force Python versions (random inputs made up by hypothesis)."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens import schemas
from marketlens.operators import ingest, taxonomy

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])
NAMES = st.text(alphabet=["a", "B", "ñ", " ", ">", "é", "1"], min_size=1, max_size=6)


@st.composite
def node(draw, ids, depth):
    leaf = depth >= 7 or draw(st.booleans())
    children = [] if leaf else draw(st.lists(node(ids, depth + 1), min_size=1, max_size=3))
    n = {"id": next(ids), "name": draw(NAMES), "subcategories": children}
    if draw(st.booleans()):
        n["parent_id"] = draw(st.integers(0, 50))
    return n


@st.composite
def snapshot_docs(draw):
    ids = iter(range(1, 10_000))
    docs = []
    for i in range(draw(st.integers(1, 3))):
        roots = []
        for _ in range(draw(st.integers(1, 3))):
            root = draw(node(ids, 0))
            if not root["subcategories"]:
                root["vertical_id"] = draw(st.sampled_from(["cars", "goods"]))
            roots.append(root)
        docs.append({"categories": roots, "date": f"2024-03-{i + 1:02d}"})
    return docs


def brute_force_leaves(docs):
    found = set()
    latest = {}

    def walk(n, root_id, path):
        here = n["name"] if not path else f"{path} > {n['name']}"
        if not n["subcategories"]:
            yield (n["name"], n["id"], "general", f"category_ids={root_id}&object_type_ids={n['id']}",
                   n.get("parent_id"), here)
        for c in n["subcategories"]:
            yield from walk(c, root_id, here)

    for doc in docs:
        for root in doc["categories"]:
            if root["subcategories"]:
                leaves = [leaf for c in root["subcategories"] for leaf in walk(c, root["id"], root["name"])]
            else:
                leaves = [(root["name"], root["id"], root["vertical_id"], f"category_ids={root['id']}",
                           None, root["name"])]
            for leaf in leaves:
                found.add(leaf)
                if leaf[1] not in latest or latest[leaf[1]][0] <= doc["date"]:
                    latest[leaf[1]] = (doc["date"], leaf)
    return found, {v[1] for v in latest.values()}


def with_levels(leaf):
    parts = leaf[5].split(" > ")
    return leaf + (len(parts),) + tuple((parts + ["--"] * 5)[:5])


@SETTINGS
@given(docs=snapshot_docs())
def test_tree_flattening_matches_a_recursive_walk(spark, docs):
    landed = dt.datetime(2024, 3, 1)
    snaps = spark.createDataFrame(
        [(f"raw/categories/{d['date']}.json", landed, json.dumps(d)) for d in docs],
        schemas.CATEGORY_SNAPSHOTS)
    every, newest = brute_force_leaves(docs)
    got = {tuple(r) for r in taxonomy.bronze_categories(snaps).collect()}
    assert got == {with_levels(leaf) for leaf in every}
    current = {tuple(r) for r in taxonomy.current_category_versions(snaps).collect()}
    assert current == {with_levels(leaf) for leaf in newest}


STATUSES = st.sampled_from(["ok", "ok", "ok", "empty", "503", "429", "truncated"])


@st.composite
def landings(draw):
    rows, page_id = [], 0
    for category in range(1, draw(st.integers(1, 3)) + 1):
        for start in range(0, 40 * draw(st.integers(1, 4)), 40):
            for _ in range(draw(st.integers(1, 3))):
                page_id += 1
                kind = draw(STATUSES)
                items = [{"id": f"{category}-{start}-{page_id}-{k}", "category_id": draw(st.integers(0, 3)),
                          "n": None} for k in range(draw(st.integers(1, 2)))]
                body = {"ok": json.dumps({"search_objects": items, "from": start}),
                        "empty": json.dumps({"search_objects": [], "from": start}),
                        "503": "upstream timeout", "429": "Too Many Requests",
                        "truncated": json.dumps({"search_objects": items})[:15]}[kind]
                status = {"503": 503, "429": 429}.get(kind, 200)
                fetched = dt.datetime(2024, 3, 15, 6) + dt.timedelta(minutes=draw(st.integers(0, 5)))
                row = (page_id, 1, dt.date(2024, 3, 15), category, start, fetched, status, body)
                rows.extend([row] * draw(st.integers(1, 2)))
    return rows


def brute_force_searches(rows):
    used = {}
    for row in set(rows):
        key = (row[2], row[1], row[3], row[4])
        if key not in used or (row[5], row[0]) > (used[key][5], used[key][0]):
            used[key] = row
    searches = {}
    for (day, area, category, start), row in used.items():
        try:
            parsed = json.loads(row[7])
            objects = parsed["search_objects"] if isinstance(parsed, dict) else None
        except (ValueError, KeyError):
            objects = None
        good = row[6] == 200 and isinstance(objects, list)
        searches.setdefault((day, area, category), []).append((start, good, row[6], objects))
    documents, failed = {}, {}
    for key, pages in searches.items():
        pages.sort()
        bad = [p for p in pages if not p[1]]
        if bad:
            failed[key] = (len(bad), bad[0][0], bad[0][2])
        else:
            documents[key] = [dict(o, category_id=key[2]) for p in pages for o in p[3]]
    return documents, failed


@SETTINGS
@given(rows=landings())
def test_page_assembly_matches_a_brute_force_pick(spark, rows):
    pages = spark.createDataFrame(rows, schemas.LISTING_PAGES)
    documents, failed = brute_force_searches(rows)
    got = {(r["date"], r["area_id"], r["category_id"]): [json.loads(e) for e in r["search_objects"]]
           for r in ingest.raw_listings(pages).collect()}
    assert got == documents
    got_failed = {(r["date"], r["area_id"], r["category_id"]):
                  (r["failed_pages"], r["first_failed_start"], r["last_status"])
                  for r in ingest.failed_fetches(pages).collect()}
    assert got_failed == failed


def test_flat_and_wrapped_listings_normalize_alike(spark, tmp_path):
    from marketlens.plans import catalog
    from tests.worked_example import SIGHTINGS, write_lake
    flipped = [tuple(r[:3]) + (not r[3],) + tuple(r[4:]) for r in SIGHTINGS]
    write_lake(spark, str(tmp_path / "a"))
    write_lake(spark, str(tmp_path / "b"), sightings=flipped)
    a = sorted(map(tuple, catalog.bronze_products(spark, str(tmp_path / "a")).collect()), key=str)
    b = sorted(map(tuple, catalog.bronze_products(spark, str(tmp_path / "b")).collect()), key=str)
    assert a == b


def test_location_totals_count_detail_rows_and_null_postal_codes(spark):
    from pyspark.sql import functions as F

    from marketlens.operators import marts
    from marketlens.plans import catalog
    from tests.support import scale_dir
    root = scale_dir("sf0.01")
    silver = catalog.silver(spark, root)
    loc = marts.gold_locations(silver, "2024-03-30")
    totals = {r["date"]: r["product_id"] for r in loc.where("location_display_name = '--'").collect()}
    detail = {r["date"]: r["n"] for r in loc.where("location_display_name != '--'")
              .groupBy("date").agg(F.sum("product_id").alias("n")).collect()}
    null_postal = {r["date"]: r["n"] for r in marts.in_window(silver, "2024-03-30")
                   .where(F.col("postal_code").isNull()).groupBy("date")
                   .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert totals and all(totals[d] == detail.get(d, 0) + null_postal.get(d, 0) for d in totals)
