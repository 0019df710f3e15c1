"""Stored listing versions, restated figures and field drift against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from marketlens import schemas
from marketlens.operators.field_drift import field_types
from marketlens.plans import catalog, versions
from tests.support import data_root, scale_dir
from tests.test_properties import brute_force_searches

DAYS = [dt.date(2024, 3, 1) + dt.timedelta(n) for n in range(8)]
BRONZE = "product_id string, date date, category_id long, user_id string, title string, price double"


def sightings(seed: int, day: dt.date) -> list[tuple]:
    """Made-up sightings of one day: few states, so that they return, with nulls and repeats."""
    rng = random.Random(f"{seed} {day}")
    return [(rng.choice(["a", "b", "c", "d", None]), day, rng.choice([1, None]), "u", rng.choice(["x", "X"]),
             rng.choice([5.0, 5.0, None])) for _ in range(rng.randrange(6))]


def runs(rows: list[tuple]) -> set[tuple]:
    states = defaultdict(list)
    for product, day, *state in rows:
        if product is not None:
            states[product, day].append(state)
    smallest = {key: tuple(min((v for v in column if v is not None), default=None) for column in zip(*found))
                for key, found in states.items()}
    out = set()
    for product in {p for p, _ in smallest}:
        days = sorted(day for p, day in smallest if p == product)
        found = [list(group) for _, group in groupby(days, lambda day: smallest[product, day])]
        for at, run in enumerate(found):
            end = found[at + 1][0] - dt.timedelta(1) if at + 1 < len(found) else None
            out.add((product, run[0], end, run[-1], *smallest[product, run[0]]))
    return out


def test_versions_follow_late_and_repeated_days(spark, workdir):
    path = f"{workdir}/versions"
    now = {}
    for seed, days in ((1, DAYS[4:6]), (1, DAYS[:2]), (2, DAYS[4:5]), (1, DAYS[6:] + DAYS[2:4]), (3, DAYS[1:7])):
        now |= {day: sightings(seed, day) for day in days}
        fresh = spark.createDataFrame([row for day in days for row in now[day]], BRONZE)
        versions.update_history(spark, path, fresh, days, buckets=3)
        got = [tuple(r) for r in versions.read_history(spark, path).drop("days").collect()]
        assert len(got) == len(set(got)) and set(got) == runs([row for rows in now.values() for row in rows])
    # All days run again without a sighting: nothing is left of them.
    versions.update_history(spark, path, spark.createDataFrame([], BRONZE), DAYS, buckets=3)
    assert versions.read_history(spark, path).count() == 0


def landed(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def known_results(root: str, on_time_only: bool) -> list[tuple]:
    """Every result as (date, parsed result), from all landings or from those of the same day."""
    def on_time(at: dt.datetime, day: dt.date) -> bool:
        return not on_time_only or at.replace(tzinfo=None) < dt.datetime.combine(day, dt.time()) + dt.timedelta(1)

    columns = schemas.columns(schemas.LISTING_PAGES)
    documents, _ = brute_force_searches([tuple(row[c] or "" if c == "body" else row[c] for c in columns)
                                         for row in landed(root, "listing_pages")
                                         if on_time(row["fetched_at"], row["date"])])
    out = [(key[0], one) for key, found in documents.items() for one in found]
    for row in landed(root, "listing_envelopes"):
        body = json.loads(row["body"])
        day = dt.date.fromisoformat(body["date"])
        out += [(day, one) for one in body["search_objects"] if on_time(row["landed_at"], day)]
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_restated_figures(spark, name):
    root = str(data_root() / name)
    want = {}
    for view, on_time_only in enumerate((True, False)):
        for day, one in known_results(root, on_time_only):
            price = one.get("content", one).get("price")
            figures = want.setdefault((day, one.get("category_id")), ([], []))
            figures[view].append(price if isinstance(price, (int, float)) else None)
    got = {(r.date, r.category_id): r for r in catalog.figure_restatements(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (first, final) in want.items():
        row = got[key]
        assert (row.first_sightings, row.final_sightings) == (len(first), len(final))
        for mean, prices in ((row.first_price_mean, first), (row.final_price_mean, final)):
            known = [p for p in prices if p is not None]
            assert mean == (pytest.approx(sum(known) / len(known)) if known else None)


def fields_by_recursion(value, path: str = "") -> set[tuple[str, str]]:
    names = {"dict": "object", "list": "array", "str": "string", "bool": "boolean", "NoneType": "null"}
    inner = ([(f"{path}.{k}".lstrip(".") if path else k, v) for k, v in value.items()] if isinstance(value, dict)
             else [(path + "[]", v) for v in value] if isinstance(value, list) else [])
    return {(p, names.get(type(v).__name__, "number")) for p, v in inner}.union(
        *(fields_by_recursion(v, p) for p, v in inner))


def test_field_drift(spark):
    root = scale_dir("sf0.001")
    results = known_results(root, False)
    totals = Counter(day for day, _ in results)
    counts = Counter((day, *field) for day, one in results for field in fields_by_recursion(one))
    seen = {}
    for day, *field in sorted(counts):
        seen.setdefault(tuple(field), day)
    first = min(totals)
    want = {(*key, n, totals[key[0]], None if key[0] == first else seen[key[1:]] == key[0])
            for key, n in counts.items()}
    assert {tuple(r) for r in catalog.result_field_drift(spark, root).collect()} == want


def test_field_types_of_nested_values():
    assert field_types('{"a": [{"b": null}, [1.5, true]], "A": {}}') == {
        ("a", "array"), ("a[]", "object"), ("a[].b", "null"), ("a[]", "array"), ("a[][]", "number"),
        ("a[][]", "boolean"), ("A", "object")}
