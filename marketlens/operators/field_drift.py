"""Which fields search results carry, and of which type, day by day."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.listings import stamped_results

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean",
          type(None): "null"}


def field_types(text: str) -> set[tuple[str, str]]:
    """Path and type of every value inside a JSON object, at any depth.

    A path joins keys by '.', and has '[]' for each array entered: content.images[].small
    """
    found, waiting = set(), [("", json.loads(text))]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, child) for key, child in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", child) for child in value]
        else:
            continue
        found.update((where, _TYPES[type(child)]) for where, child in inner)
        waiting += inner
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Results per date, path and type of each batch; without path and type, all results of the date."""
    for batch in batches:
        counts = Counter()
        for date, text in zip(batch["date"], batch["text"]):
            counts[date, None, None] += 1
            counts.update((date, path, kind) for path, kind in (field_types(text) if text else ()))
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["date", "path", "type", "results"])


def result_field_drift(pages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per day, the fields found in search results: in how many of them, and whether the field is new.

    A field is new where its path and type never occurred together before; on the first day that can't
    be known. Results without a readable day are left out. Each batch of results is
    counted where it is read, so only counts are shuffled.
    """
    counts = (stamped_results(pages, envelopes).where("date is not null")
              .mapInPandas(_count_fields, "date date, path string, type string, results long")
              .groupBy("date", "path", "type").agg(F.sum("results").alias("results")))
    total = F.max(F.when(F.col("path").isNull(), F.col("results"))).over(Window.partitionBy("date"))
    # The row of all results has no path, so it reaches back to the first day.
    first_day = F.min("date").over(Window.partitionBy(F.lit(0)))
    first_seen = F.min("date").over(Window.partitionBy("path", "type"))
    return (counts.withColumn("total_results", total).withColumn("first_day", first_day)
            .withColumn("is_new", F.when(F.col("date") > F.col("first_day"), F.col("date") == first_seen))
            .where("path is not null").select("date", "path", "type", "results", "total_results", "is_new"))
