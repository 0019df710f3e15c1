"""Dashboard KPIs over the gold tables.

Inputs are gold tables, which are already aggregated to one row per day and
label, so every KPI here works on data bounded by days x labels. Ordered
results (rankings, top-1) sort only such aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import publication_date
from marketlens.functions.labels import listing_url, price_label
from marketlens.operators.marts import exact_mean
from marketlens.operators.stats import mean_of_means, value_summaries

PARENT = "category_parent_display_name"
LEAF = "category_display_name"
PRODUCT = "product_display_name"
DEFAULT_PARENT = "Electronics"
DEFAULT_ITEM_BASE_URL = "https://market.example.test/item/"


# Category page ---------------------------------------------------------------

def latest_day_category_rows(gold: DataFrame) -> DataFrame:
    """Rows on the table's latest date (one date for the whole table, not per parent)."""
    latest = gold.agg(F.max("date").alias("date"))
    return gold.join(F.broadcast(latest), "date", "left_semi")


def category_rows(gold: DataFrame, parent: str = DEFAULT_PARENT, leaf: str | None = None) -> DataFrame:
    """Rows of one parent category, optionally of one leaf label; text compared exactly."""
    rows = gold.where(F.col(PARENT) == F.lit(parent))
    if leaf is not None:
        rows = rows.where(F.col(LEAF) == F.lit(leaf))
    return rows


def parent_daily_counts(gold: DataFrame) -> DataFrame:
    """Sightings per day and parent: the sum of its leaves' counts."""
    return gold.groupBy("date", PARENT).agg(F.sum("product_id").alias("product_count"))


def parents_by_volume(gold: DataFrame) -> DataFrame:
    """Parents ranked by total sightings, ties by name; the parent matrix's column order."""
    totals = gold.groupBy(PARENT).agg(F.sum("product_id").alias("product_count"))
    # One row per parent category: a global ordering over taxonomy-bounded rows.
    order = Window.orderBy(F.col("product_count").desc(), F.col(PARENT).asc())
    return totals.withColumn("rank", F.row_number().over(order))


def parent_count_pivot(gold: DataFrame) -> DataFrame:
    """Day x parent matrix of sighting counts, 0 where a parent has no rows.

    Columns after ``date`` are the parents by descending volume. The parent
    list is bounded by the taxonomy's roots, so it is fetched to order the pivot.
    A parent whose name an earlier column already has, whatever the case, gets a
    number behind it, since tables can't store both.
    """
    parents = [r[PARENT] for r in parents_by_volume(gold).orderBy("rank").select(PARENT).collect()]
    taken, counts = {"date"}, []
    for parent in parents:
        name, number = str(parent), 2
        while name.lower() in taken:
            name, number = f"{parent} ({number})", number + 1
        taken.add(name.lower())
        mine = F.when(F.col(PARENT).eqNullSafe(F.lit(parent)), F.col("product_id"))
        counts.append(F.coalesce(F.sum(mine), F.lit(0)).alias(name))
    return gold.groupBy("date").agg(*counts) if counts else gold.select("date").distinct()


def subcategories_per_parent(gold: DataFrame, distinct: bool = False) -> DataFrame:
    """Per parent: day x leaf rows (as the dashboard counts them), or distinct leaves."""
    count = F.count_distinct(LEAF) if distinct else F.count(LEAF)
    return gold.groupBy(PARENT).agg(count.alias("subcategory_count"))


def latest_parent_counts(gold: DataFrame) -> DataFrame:
    """Sightings per parent on the table's latest date."""
    return (latest_day_category_rows(gold).groupBy(PARENT)
            .agg(F.sum("product_id").alias("product_count")))


def top_parent_by_count(gold: DataFrame) -> DataFrame:
    """The parent with the most sightings on the latest day; ties go to the first name."""
    return latest_parent_counts(gold).orderBy(F.col("product_count").desc(), F.col(PARENT)).limit(1)


def parent_mean_price(gold: DataFrame) -> DataFrame:
    """Unweighted mean of the leaves' daily mean prices, per parent."""
    return gold.groupBy(PARENT).agg(mean_of_means(F.col("price_mean")).alias("price_mean"))


def top_parent_by_price(gold: DataFrame) -> DataFrame:
    """The parent with the highest mean of mean prices, with a display label in euros."""
    return (parent_mean_price(gold).where(F.col("price_mean").isNotNull())
            .orderBy(F.col("price_mean").desc(), F.col(PARENT)).limit(1)
            .select(PARENT, "price_mean", price_label(F.col("price_mean")).alias("price_label")))


def parent_mean_age(gold: DataFrame) -> DataFrame:
    """Unweighted mean of the leaves' daily mean ages, per parent."""
    return gold.groupBy(PARENT).agg(
        mean_of_means(F.col("days_since_creation")).alias("days_since_creation"))


def parents_by_age(gold: DataFrame) -> DataFrame:
    """Parents from the freshest listings to the oldest (nulls last, ties by name)."""
    order = Window.orderBy(F.col("days_since_creation").asc_nulls_last(), F.col(PARENT).asc())
    return parent_mean_age(gold).withColumn("rank", F.row_number().over(order))


def category_coverage(gold: DataFrame) -> DataFrame:
    """Distinct parents and distinct leaf labels of a gold category table."""
    return gold.agg(F.count_distinct(PARENT).alias("parent_count"),
                    F.count_distinct(LEAF).alias("leaf_count"))


def parent_facets(gold: DataFrame) -> DataFrame:
    """The distinct parent categories."""
    return gold.select(PARENT).distinct()


def leaf_facets(gold: DataFrame, parent: str = DEFAULT_PARENT) -> DataFrame:
    """The distinct leaf labels under ``parent``."""
    return category_rows(gold, parent).select(LEAF).distinct()


def category_drilldown(gold: DataFrame, parent: str = DEFAULT_PARENT, leaf: str | None = None,
                       weighted: bool = False) -> DataFrame:
    """Daily series of a parent (or one leaf): summed sightings and a mean price.

    The mean is unweighted over the leaves' mean prices, or weighted by each
    leaf's sighting count with ``weighted=True``.
    """
    rows = category_rows(gold, parent, leaf)
    if weighted:
        priced = F.col("price_mean").isNotNull()
        value = F.col("price_mean") * F.col("product_id")
        exact = value.try_cast("decimal(38,18)")
        total = (F.when(F.count(exact) == F.count(value), F.sum(exact).cast("double"))
                 .otherwise(F.sum(value)))
        price = total / F.sum(F.when(priced, F.col("product_id")))
    else:
        price = mean_of_means(F.col("price_mean"))
    return rows.groupBy("date").agg(F.sum("product_id").alias("product_count"),
                                    price.alias("price_mean"))


def location_daily_kpis(locations: DataFrame) -> DataFrame:
    """Per day and location label: sightings, and the plain mean of its rows' mean prices."""
    return locations.groupBy("date", "location_display_name").agg(
        F.sum("product_id").alias("product_count"), mean_of_means(F.col("price_mean")).alias("price_mean"))


# Product page ----------------------------------------------------------------

def product_rows(products: DataFrame, label: str) -> DataFrame:
    """Every row of one product label, compared exactly."""
    return products.where(F.col(PRODUCT) == F.lit(label))


def daily_product_kpis(products: DataFrame, age_stat: str = "median") -> DataFrame:
    """Per day: sightings, mean and median price, and the listing age statistic.

    The dashboard labels the age 'average published days' but shows a median;
    ``age_stat="mean"`` gives the true mean. All figures come from one pass.
    """
    if age_stat not in ("median", "mean"):
        raise ValueError(f"age_stat must be 'median' or 'mean', got {age_stat!r}")
    s = value_summaries(products, ["date"], ["price", "days_since_creation"])
    age = (F.col("days_since_creation_median") if age_stat == "median"
           else F.col("days_since_creation_sum").cast("double") / F.col("days_since_creation_n"))
    return s.select("date",
                    F.col("price_rows").alias("product_count"),
                    (F.col("price_sum").cast("double") / F.col("price_n")).alias("price_mean"),
                    F.col("price_median").alias("price_median"),
                    age.alias("avg_published_days"))


def approx_daily_product_kpis(products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily KPIs with bounded-memory approximate medians (rank error about 1/accuracy)."""
    return products.groupBy("date").agg(
        F.count(F.lit(1)).alias("product_count"),
        exact_mean(F.col("price")).alias("price_mean"),
        F.percentile_approx("price", 0.5, accuracy).cast("double").alias("price_median"),
        F.percentile_approx("days_since_creation", 0.5, accuracy).cast("double")
        .alias("avg_published_days"))


def product_coverage(products: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct product labels and distinct days; the label count may be a sketch estimate."""
    labels = F.approx_count_distinct(PRODUCT, rsd) if approximate else F.count_distinct(PRODUCT)
    return products.agg(labels.alias("product_count"),
                        F.count_distinct("date").alias("day_count"))


def product_price_history(products: DataFrame) -> DataFrame:
    """Mean price per product label and day (repeats count)."""
    return products.groupBy(PRODUCT, "date").agg(exact_mean(F.col("price")).alias("price"))


def product_first_seen(products: DataFrame, base_url: str = DEFAULT_ITEM_BASE_URL) -> DataFrame:
    """Each product's first row (earliest date, then smallest slug, then smallest age)."""
    first = F.min(F.struct(
        F.col("date"), F.col("web_slug").isNull().alias("_slug_null"), F.col("web_slug"),
        F.col("days_since_creation").isNull().alias("_age_null"), F.col("days_since_creation")))
    return (products.groupBy(PRODUCT).agg(first.alias("f"))
            .select(PRODUCT,
                    F.col("f.date").alias("first_date"),
                    F.col("f.web_slug").alias("web_slug"),
                    publication_date(F.col("f.date"), F.col("f.days_since_creation"))
                    .alias("publication_date"),
                    listing_url(base_url, F.col("f.web_slug")).alias("listing_url")))


def product_facets(products: DataFrame) -> DataFrame:
    """The distinct product labels."""
    return products.select(PRODUCT).distinct()
