"""Very large prices and bodies, exact price labels, and parent names that make awkward columns."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from marketlens.functions.labels import price_label
from marketlens.operators import kpis
from marketlens.operators.ingest import assemble_search_documents, envelope_elements, failed_fetches
from marketlens.operators.listings import document_elements, normalize_listings, search_elements
from marketlens.operators.marts import exact_mean
from marketlens.operators.stats import value_summaries


def test_mean_counts_prices_beyond_the_decimal_range(spark):
    df = spark.createDataFrame([(1, 1e18), (1, 2.0), (1, None)], "g int, price double")
    assert df.agg(exact_mean(F.col("price"))).first()[0] == 5e17
    row = value_summaries(df, ["g"], ["price"]).first()
    assert (row.price_sum, row.price_n) == (1e18 + 2, 2)


def test_price_label_rounds_once(spark):
    df = spark.createDataFrame([(42.66500000000001,), (2.675,), (2.665,), (8750.0,), (1e21,), (None,)], "p double")
    labels = [r[0] for r in df.select(price_label(F.col("p"))).collect()]
    assert labels == ["42.67€", "2.68€", "2.66€", "8750.0€", "1000000000000000000000.0€", None]


def test_pivot_takes_any_parent_name(spark, workdir):
    names = ["Dr. Home", "dr. home", "date"]
    gold = spark.createDataFrame([("2024-03-01", n, 3 - i) for i, n in enumerate(names)],
                                 "date string, category_parent_display_name string, product_id long")
    pivot = kpis.parent_count_pivot(gold)
    assert pivot.columns == ["date", "Dr. Home", "dr. home (2)", "date (2)"]
    pivot.write.parquet(f"{workdir}/pivot")
    assert tuple(spark.read.parquet(f"{workdir}/pivot").first()) == ("2024-03-01", 3, 2, 1)


def test_location_kpis_sum_sightings_and_average_means(spark):
    locations = spark.createDataFrame(
        [("2024-03-01", "A (ES)", 2, 10.0), ("2024-03-01", "A (ES)", 5, 20.0), ("2024-03-01", "a (ES)", 1, None)],
        "date string, location_display_name string, product_id long, price_mean double")
    got = sorted(tuple(r) for r in kpis.location_daily_kpis(locations).collect())
    assert got == [("2024-03-01", "A (ES)", 7, 15.0), ("2024-03-01", "a (ES)", 1, None)]


def test_envelopes_beyond_the_variant_limit_keep_their_listings(spark):
    # Made-up listings: 1,400 descriptions of 100,000 characters are more than 128 MiB.
    listing = F.format_string('{"id": "%s", "content": {"price": 1.5, "description": "%s"}}',
                              F.col("id"), F.repeat(F.lit("x"), F.lit(100_000)))
    body = F.concat(F.lit('{"date": "2024-03-01", "search_objects": [null, '),
                    F.array_join(F.collect_list(listing), ","), F.lit("]}"))
    envelopes = spark.range(1400).agg(body.alias("body")).select(
        F.lit(1).alias("area_id"), F.lit("a/7.json").alias("object_key"), "body")
    rows = envelope_elements(envelopes).select(
        F.col("date").cast("string").alias("date"), "search_category_id",
        F.try_variant_get("element", "$.content.price", "double").alias("price"))
    got = {tuple(r) for r in rows.groupBy("date", "search_category_id", "price").count().collect()}
    assert got == {("2024-03-01", 7, 1.5, 1400), ("2024-03-01", 7, None, 1)}


def test_a_result_too_large_for_a_variant_keeps_its_fields(spark, monkeypatch):
    monkeypatch.setattr("marketlens.operators.ingest.LARGE_BYTES", 100_000)
    # A made-up listing, landed in an envelope and on a page.
    text = F.concat(F.lit('{"id": "big", "content": {"price": 2.5, "title": "t", "description": "'),
                    F.repeat(F.lit("x"), F.lit(140_000)), F.lit('", "user": {"id": "u"}}}'))
    one = spark.range(1).select(F.concat(F.lit('{"date": "2024-03-01", "search_objects": ['), text,
                                         F.lit(', {"id": "small"}]}')).alias("body"))
    envelopes = one.select(F.lit("a/7.json").alias("object_key"), F.lit(1).alias("area_id"), "body")
    pages = one.select(F.lit("2024-03-02").cast("date").alias("date"), F.lit(1).alias("area_id"),
                       F.lit(9).alias("category_id"), F.lit(0).alias("start"), F.lit(1).alias("page_id"),
                       F.lit("2024-03-02").cast("timestamp").alias("fetched_at"), F.lit(200).alias("status"), "body")
    columns = ["product_id", "price", "title", "user_id", F.length("description").alias("length")]
    want = {("big", 2.5, "t", "u", 140_000), ("small", None, None, None, None)}
    for elements in (search_elements(pages, envelopes.limit(0)), search_elements(pages.limit(0), envelopes),
                     document_elements(assemble_search_documents(pages))):
        assert {tuple(r) for r in normalize_listings(elements).select(*columns).collect()} == want
    assert failed_fetches(pages).count() == 0
    cut_short = pages.withColumn("body", F.expr("left(body, length(body) - 1)"))
    assert failed_fetches(cut_short).count() == 1


def test_medians_match_sorted_values(spark):
    rng = random.Random(4)
    groups = {"even": [float(rng.randrange(10**6)) for _ in range(3000)], "one": [7.0], "none": [None, None],
              "ties": [5.0] * 500 + [1e300, -1.0, None], "skewed": [2.0 ** rng.randrange(-50, 50) for _ in range(999)],
              None: [1.5, 2.5]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    got = {r.g: (r.v_rows, r.v_n, r.v_median) for r in value_summaries(df, ["g"], ["v"]).collect()}
    known = {g: [v for v in values if v is not None] for g, values in groups.items()}
    assert got == {g: (len(groups[g]), len(v), statistics.median(v) if v else None) for g, v in known.items()}
