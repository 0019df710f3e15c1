"""A small hand-worked lake: one category tree and seven listing sightings over two days.

All values are made up for the tests. Expected results were worked out by hand
from the definitions of each layer.
"""

from __future__ import annotations

import datetime as dt
import json

from marketlens import schemas

TREE = {"date": "2024-08-01", "categories": [
    {"id": 100, "name": "Cars", "vertical_id": "cars", "subcategories": []},
    {"id": 200, "name": "Home", "vertical_id": "goods", "subcategories": [
        {"id": 210, "name": "Lamps", "parent_id": 200, "subcategories": []},
        {"id": 220, "name": "Furniture", "parent_id": 200, "subcategories": [
            {"id": 221, "name": "Seating", "parent_id": 220, "subcategories": [
                {"id": 222, "name": "Chairs", "parent_id": 221, "subcategories": [
                    {"id": 223, "name": "Folding", "parent_id": 222, "subcategories": []}]}]}]}]}]}

# (date, category, id, wrapped, title, price, creation_date, city, postal, text keys)
SIGHTINGS = [
    ("2024-08-01", 100, "a", True, "Hatchback", 9000, "2024-07-22T10:00:00+02:00", "Madrid", "28001",
     {"storytelling": "s"}),
    ("2024-08-01", 210, "b", False, "Lamp", 10, "2024-07-31T23:30:00-02:00", "Madrid", "28001",
     {"description": "d"}),
    ("2024-08-01", 210, "b", False, "Lamp", 10, "2024-07-31T23:30:00-02:00", "Madrid", "28001",
     {"description": "d"}),
    ("2024-08-01", 210, "c", False, 'Lámpara, 12"', 40, "2024-07-28T08:00:00Z", "Madrid", None,
     {"description": None, "storytelling": "s"}),
    ("2024-08-01", 223, "d", False, "Chair", 100, "2024-08-02T00:10:00+02:00", None, "08001", {}),
    ("2024-08-02", 100, "a", True, "Hatchback", 8500, "2024-07-22T10:00:00+02:00", "Madrid", "28001",
     {"description": "d", "storytelling": "s"}),
    ("2024-08-02", 210, "b", False, "Lamp sale", 8, "2024-07-31T23:30:00-02:00", "Madrid", "28001",
     {"description": "d"}),
]

RUN_DAY = "2024-08-02"


def result_element(row) -> dict:
    day, category, pid, wrapped, title, price, created, city, postal, texts = row
    body = {"creation_date": created, "price": price, "currency": "EUR", "title": title,
            **texts, "web_slug": f"s-{pid}",
            "location": {"country_code": "ES", "city": city, "postal_code": postal},
            "user": {"id": f"u-{pid}"}}
    if wrapped:
        return {"id": pid, "category_id": category, "type": "cars", "content": body}
    return {"id": pid, "category_id": category, **body}


def write_lake(spark, root: str, trees=(TREE,), sightings=SIGHTINGS, extra_objects=()) -> None:
    """Write the three landed tables of the example under ``root``."""
    landed = dt.datetime(2024, 8, 1, 5, 0)
    snaps = [(f"raw/categories/{t['date']}.json", landed, json.dumps(t)) for t in trees]
    snaps += list(extra_objects)
    spark.createDataFrame(snaps, schemas.CATEGORY_SNAPSHOTS).write.parquet(
        f"{root}/category_snapshots.parquet")
    docs: dict[tuple[str, int], list] = {}
    for row in sightings:
        docs.setdefault((row[0], row[1]), []).append(result_element(row))
    envelopes = [(f"raw/products_category/{d}/area-1/{c}.json", 1, landed,
                  json.dumps({"search_objects": items, "date": d}))
                 for (d, c), items in docs.items()]
    spark.createDataFrame(envelopes, schemas.LISTING_ENVELOPES).write.parquet(
        f"{root}/listing_envelopes.parquet")
    spark.createDataFrame([], schemas.LISTING_PAGES).write.parquet(f"{root}/listing_pages.parquet")
