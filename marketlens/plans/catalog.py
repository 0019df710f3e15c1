"""Named queries: each takes a session and the folder holding the landed tables.

The folder holds ``category_snapshots``, ``listing_envelopes`` and
``listing_pages`` as Parquet. Every query builds one lazy plan from those raw
tables, so its work grows with them; nothing is read into the driver except
the bounded parent list that orders the pivot's columns. Queries that need a gold
table twice store it once in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import enrich, field_drift, history, ingest, kpis, listings, marts, price_levels, taxonomy
from marketlens.operators.joins import materialize
from marketlens.sources.landed import read_landed

DEFAULT_RUN_DAY = "2024-03-30"
DEFAULT_HISTORY = ("2024-03-15", "2024-04-14")


# Building blocks -------------------------------------------------------------

def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The landed category-tree objects."""
    return read_landed(spark, root, "category_snapshots")


def pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed search-result pages."""
    return read_landed(spark, root, "listing_pages")


def envelopes(spark: SparkSession, root: str) -> DataFrame:
    """The landed pre-assembled search documents."""
    return read_landed(spark, root, "listing_envelopes")


def dimension(spark: SparkSession, root: str) -> DataFrame:
    """The category dimension: every distinct leaf version in any snapshot."""
    return taxonomy.bronze_categories(snapshots(spark, root))


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze listing sightings from envelopes and good page searches."""
    return listings.bronze_products(pages(spark, root), envelopes(spark, root))


def silver(spark: SparkSession, root: str, latest_version: bool = False) -> DataFrame:
    """Silver sightings, matched to every version of their leaf (or the newest only)."""
    snaps = snapshots(spark, root)
    dim = (taxonomy.current_category_versions(snaps) if latest_version
           else taxonomy.bronze_categories(snaps))
    return enrich.silver_products(bronze(spark, root), dim)


def gold(spark: SparkSession, root: str, day: str = DEFAULT_RUN_DAY) -> DataFrame:
    """Gold category measures for the run day's 30-day window."""
    return marts.gold_categories(silver(spark, root), day)


def products(spark: SparkSession, root: str, day: str = DEFAULT_RUN_DAY) -> DataFrame:
    """Gold product rows for the run day's 30-day window."""
    return marts.gold_products(silver(spark, root), day)


# Raw layer -------------------------------------------------------------------

def raw_categories(spark: SparkSession, root: str) -> DataFrame:
    """One dated category snapshot per day (latest-landed .json object of the day)."""
    return ingest.raw_categories(snapshots(spark, root))


def raw_listings(spark: SparkSession, root: str) -> DataFrame:
    """One search document per day, area and leaf, from landed pages."""
    return ingest.raw_listings(pages(spark, root))


def failed_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    """Searches lost to a bad used landing, with their bad offsets."""
    return ingest.failed_fetches(pages(spark, root))


def search_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Each search's planned pages against those that landed."""
    return ingest.search_completeness(read_landed(spark, root, "page_requests"), pages(spark, root))


# Categories ------------------------------------------------------------------

def bronze_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category dimension with hierarchy depth and level columns."""
    return dimension(spark, root)


def current_category_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each leaf category."""
    return taxonomy.current_category_versions(snapshots(spark, root))


def category_tree_changes(spark: SparkSession, root: str) -> DataFrame:
    """Leaves with more than one version, with their names and hierarchies."""
    return taxonomy.category_tree_changes(dimension(spark, root))


def plan_page_requests(spark: SparkSession, root: str, max_products: int = 10000) -> DataFrame:
    """Page requests for every leaf version and result offset, with URLs."""
    return taxonomy.plan_page_requests(dimension(spark, root), max_products=max_products)


def export_category_records(spark: SparkSession, root: str) -> DataFrame:
    """The category dimension as JSON records, nulls written out."""
    return taxonomy.export_category_records(dimension(spark, root))


# Listings --------------------------------------------------------------------

def bronze_products(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per listing sighting."""
    return bronze(spark, root)


def listing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every missing required key or unreadable creation date, per sighting."""
    return listings.listing_quarantine(pages(spark, root), envelopes(spark, root))


def listing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, same-day repeats and missing-field counts."""
    return listings.listing_quality_report(bronze(spark, root))


def listing_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """When each listing was on offer, and how its price changed."""
    return history.listing_lifecycle(bronze(spark, root))


def category_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Listings on offer, new and gone per day and parent category."""
    return history.category_turnover(bronze(spark, root), current_category_versions(spark, root))


def reposted_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings that a seller seems to have taken down and posted again."""
    return history.reposted_listings(bronze(spark, root))


def category_time_online(spark: SparkSession, root: str) -> DataFrame:
    """Median number of days that listings stay online, per parent category."""
    return history.category_time_online(bronze(spark, root), current_category_versions(spark, root))


def listing_price_position(spark: SparkSession, root: str) -> DataFrame:
    """The price of each listing now on offer against all others of its leaf category."""
    return price_levels.listing_price_position(bronze(spark, root))


def location_price_levels(spark: SparkSession, root: str) -> DataFrame:
    """How dear each city is for the same mix of goods."""
    return price_levels.location_price_levels(bronze(spark, root))


def figure_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each day's figures as known that evening, and as known now."""
    return listings.figure_restatements(pages(spark, root), envelopes(spark, root))


def result_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """The fields of search results per day, and which of them are new."""
    return field_drift.result_field_drift(pages(spark, root), envelopes(spark, root))


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Sightings with leaf name, hierarchy and age, once per leaf version."""
    return silver(spark, root)


def silver_products_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Sightings enriched with the newest leaf version only."""
    return silver(spark, root, latest_version=True)


def unmatched_category_listings(spark: SparkSession, root: str) -> DataFrame:
    """Daily sightings whose leaf id matches no known category."""
    return enrich.unmatched_category_listings(bronze(spark, root), dimension(spark, root))


# Gold ------------------------------------------------------------------------

def gold_categories(spark: SparkSession, root: str, day: str = DEFAULT_RUN_DAY) -> DataFrame:
    """Daily price, supply and age measures per leaf category label."""
    return gold(spark, root, day)


def gold_categories_with_totals(spark: SparkSession, root: str, day: str = DEFAULT_RUN_DAY) -> DataFrame:
    """Gold category measures plus an all-listings '--' row per day."""
    return marts.gold_categories(silver(spark, root), day, include_totals=True)


def gold_locations(spark: SparkSession, root: str, day: str = DEFAULT_RUN_DAY) -> DataFrame:
    """Daily measures per city and postal code, plus a '--' total per day."""
    return marts.gold_locations(silver(spark, root), day)


def location_daily_kpis(spark: SparkSession, root: str, day: str = DEFAULT_RUN_DAY) -> DataFrame:
    """Sightings and mean price per day and location, the daily total included."""
    return kpis.location_daily_kpis(gold_locations(spark, root, day))


def daily_market_totals(spark: SparkSession, root: str, day: str = DEFAULT_RUN_DAY) -> DataFrame:
    """All-market daily measures over the window."""
    return marts.daily_market_totals(silver(spark, root), day)


def gold_products(spark: SparkSession, root: str, day: str = DEFAULT_RUN_DAY) -> DataFrame:
    """One labelled product row per silver sighting in the window."""
    return products(spark, root, day)


def gold_history_range(spark: SparkSession, root: str, first_run_day: str = DEFAULT_HISTORY[0],
                       last_run_day: str = DEFAULT_HISTORY[1]) -> DataFrame:
    """The gold category table of every run day in a range, tagged by run day."""
    return marts.gold_history_range(silver(spark, root), first_run_day, last_run_day)


# Category KPIs ---------------------------------------------------------------

def latest_day_category_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gold category rows on the table's latest date."""
    return kpis.latest_day_category_rows(materialize(gold(spark, root)))


def category_rows(spark: SparkSession, root: str, parent: str = kpis.DEFAULT_PARENT,
                  leaf: str | None = None) -> DataFrame:
    """Gold category rows of one parent, optionally of one leaf label."""
    return kpis.category_rows(gold(spark, root), parent, leaf)


def parent_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily sightings per parent category."""
    return kpis.parent_daily_counts(gold(spark, root))


def parent_count_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Day x parent matrix of sightings, parents by descending volume."""
    return kpis.parent_count_pivot(materialize(gold(spark, root)))


def parents_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """Parents ranked by total sightings over the window."""
    return kpis.parents_by_volume(gold(spark, root))


def subcategories_per_parent(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-leaf rows per parent (the dashboard's subcategory figure)."""
    return kpis.subcategories_per_parent(gold(spark, root))


def subcategories_per_parent_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct leaf labels per parent."""
    return kpis.subcategories_per_parent(gold(spark, root), distinct=True)


def latest_parent_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per parent on the latest day."""
    return kpis.latest_parent_counts(materialize(gold(spark, root)))


def top_parent_by_count(spark: SparkSession, root: str) -> DataFrame:
    """The parent with the most sightings on the latest day."""
    return kpis.top_parent_by_count(materialize(gold(spark, root)))


def parent_mean_price(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of the leaves' daily mean prices, per parent."""
    return kpis.parent_mean_price(gold(spark, root))


def top_parent_by_price(spark: SparkSession, root: str) -> DataFrame:
    """The parent with the highest mean of mean prices, with a euro label."""
    return kpis.top_parent_by_price(gold(spark, root))


def parent_mean_age(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of the leaves' daily mean ages, per parent."""
    return kpis.parent_mean_age(gold(spark, root))


def parents_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Parents from the freshest listings to the oldest."""
    return kpis.parents_by_age(gold(spark, root))


def category_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct parents and leaf labels in gold."""
    return kpis.category_coverage(gold(spark, root))


def parent_facets(spark: SparkSession, root: str) -> DataFrame:
    """The distinct parent categories."""
    return kpis.parent_facets(gold(spark, root))


def leaf_facets(spark: SparkSession, root: str, parent: str = kpis.DEFAULT_PARENT) -> DataFrame:
    """The distinct leaf labels under one parent."""
    return kpis.leaf_facets(gold(spark, root), parent)


def category_drilldown(spark: SparkSession, root: str, parent: str = kpis.DEFAULT_PARENT) -> DataFrame:
    """Daily sightings and unweighted mean price of one parent."""
    return kpis.category_drilldown(gold(spark, root), parent)


def category_drilldown_weighted(spark: SparkSession, root: str,
                                parent: str = kpis.DEFAULT_PARENT) -> DataFrame:
    """Daily sightings and sighting-weighted mean price of one parent."""
    return kpis.category_drilldown(gold(spark, root), parent, weighted=True)


def leaf_drilldown(spark: SparkSession, root: str, parent: str = kpis.DEFAULT_PARENT,
                   leaf: str | None = None) -> DataFrame:
    """Daily series of one leaf label; without ``leaf``, the parent's busiest label is used."""
    g = gold(spark, root)
    if leaf is None:
        g = materialize(kpis.category_rows(g, parent))
        leaf = busiest_leaf(g, parent)
    return kpis.category_drilldown(g, parent, leaf)


def busiest_leaf(g: DataFrame, parent: str) -> str | None:
    """The leaf label with the most sightings under ``parent`` (ties by label)."""
    top = (kpis.category_rows(g, parent).groupBy(kpis.LEAF)
           .agg(F.sum("product_id").alias("n"))
           .orderBy(F.col("n").desc(), F.col(kpis.LEAF)).limit(1).collect())
    return top[0][kpis.LEAF] if top else None


# Product KPIs ----------------------------------------------------------------

def product_rows(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    """Rows of one product label; without ``label``, the most-sighted label is used."""
    p = products(spark, root)
    if label is None:
        p = materialize(p)
        label = busiest_product(p)
    return kpis.product_rows(p, label)


def busiest_product(p: DataFrame) -> str | None:
    """The most-sighted product label (ties by label)."""
    top = (p.groupBy(kpis.PRODUCT).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(kpis.PRODUCT)).limit(1).collect())
    return top[0][kpis.PRODUCT] if top else None


def daily_product_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily sightings, mean and median price, and median listing age."""
    return kpis.daily_product_kpis(products(spark, root))


def daily_product_kpis_mean_age(spark: SparkSession, root: str) -> DataFrame:
    """Daily product KPIs with the listing age as a true mean."""
    return kpis.daily_product_kpis(products(spark, root), age_stat="mean")


def approx_daily_product_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily product KPIs with approximate medians."""
    return kpis.approx_daily_product_kpis(products(spark, root))


def product_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct product labels and days."""
    return kpis.product_coverage(products(spark, root))


def approx_product_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct product labels, exact days."""
    return kpis.product_coverage(products(spark, root), approximate=True)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean price of each product label."""
    return kpis.product_price_history(products(spark, root))


def product_first_seen(spark: SparkSession, root: str,
                       base_url: str = kpis.DEFAULT_ITEM_BASE_URL) -> DataFrame:
    """Each product's first sighting: slug, link and publication date."""
    return kpis.product_first_seen(products(spark, root), base_url)


def product_facets(spark: SparkSession, root: str) -> DataFrame:
    """The distinct product labels."""
    return kpis.product_facets(products(spark, root))
