"""Prices set against the market: a listing in its leaf category, a city for its mix of goods.

Leaf categories may hold any share of all listings. Their prices are counted by value first, and ranked
by ranges of values (``stats``), so no task sorts a whole category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.labels import city_label
from marketlens.operators.joins import bounded_broadcast, materialize
from marketlens.operators.stats import mean_of_means, medians, value_ranks


def listing_price_position(bronze: DataFrame) -> DataFrame:
    """How the price of each listing seen on the latest day compares with all others of its leaf.

    A listing's price is the lowest of the latest day on which it had one. Listings that never had a
    price count nowhere; those no longer on offer still count for the comparison. Rows without a
    product_id, category_id or date are left out.
    """
    rows = bronze.select("product_id", "category_id", "date", "price").dropna(
        subset=["product_id", "category_id", "date"])
    latest_price = F.min(F.when(F.col("price").isNotNull(), F.struct(-F.unix_date("date"), "price")))["price"]
    listings = materialize(rows.groupBy("product_id", "category_id").agg(
        F.max("date").alias("last_date"), latest_price.alias("price")))
    latest_day = listings.agg(F.max("last_date").alias("last_date"))
    priced = listings.where("price is not null")
    ranks = value_ranks(priced, ["category_id"], "price")
    return (priced.join(F.broadcast(latest_day), "last_date").join(ranks, ["category_id", "price"])
            .select("product_id", "category_id", "price", F.col("total").alias("leaf_listings"),
                    F.col("median").alias("leaf_median"), F.col("smaller").alias("cheaper_listings")))


def location_price_levels(bronze: DataFrame) -> DataFrame:
    """How dear each city is for the goods offered in it; 1 is the level of the whole market.

    Each price is divided by the median of its leaf category in all cities; a city's level is the
    geometric mean of these ratios. Rows without a category or a price above 0 are left out.
    """
    rows = bronze.where("category_id is not null and price > 0").select(
        city_label(F.col("city"), F.col("country_code")).alias("city_display_name"), "category_id", "price")
    usual = bounded_broadcast(materialize(medians(rows, ["category_id"], "price")))
    return (rows.join(usual, "category_id").groupBy("city_display_name")
            .agg(F.count("*").alias("sightings"),
                 F.exp(mean_of_means(F.ln(F.col("price") / F.col("median")))).alias("price_level")))
