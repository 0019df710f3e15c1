"""DuckDB reference SQL for the named queries, an independent statement of what each returns.

Each constant is the final SELECT of one query over the common table
expressions in ``sql/listing_layers.sql`` (landed tables -> silver -> gold),
for the default parameters: run day 2024-03-30, a 30-day window, parent
'Electronics'. The tests run them in DuckDB over the same landed tables,
registered as views under their own names, and compare with the Spark result.
Queries whose output is JSON text, a dynamic set of columns or an estimate
have no entry here; their tests compare parsed values or bounds instead.
"""

from __future__ import annotations

from pathlib import Path

LAYERS_FILE = Path(__file__).with_name("sql") / "listing_layers.sql"

FAILED_FETCH_REPORT = """
SELECT date, area_id, category_id, count(*) FILTER (WHERE NOT good) AS failed_pages,
       CAST(min(start) FILTER (WHERE NOT good) AS INTEGER) AS first_failed_start,
       CAST(arg_min(status, start) FILTER (WHERE NOT good) AS INTEGER) AS last_status
FROM page_verdicts GROUP BY date, area_id, category_id
HAVING count(*) FILTER (WHERE NOT good) > 0
"""

SEARCH_COMPLETENESS_REPORT = """
SELECT date, area_id, category_id, count(*) FILTER (WHERE planned) AS planned_pages,
       count(*) FILTER (WHERE planned AND good) AS good_pages,
       count(*) FILTER (WHERE planned AND NOT good) AS failed_pages,
       count(*) FILTER (WHERE planned AND good IS NULL) AS missing_pages,
       count(*) FILTER (WHERE planned IS NULL) AS unplanned_pages,
       CASE WHEN count(planned) = 0 THEN 'unplanned' WHEN count(good) = 0 THEN 'never landed'
            WHEN bool_and(good) FILTER (WHERE planned) AND count(*) FILTER (WHERE planned AND good IS NULL) = 0
            THEN 'complete' ELSE 'incomplete' END AS state
FROM (SELECT DISTINCT date, area_id, category_id, start, true AS planned FROM page_requests)
     FULL JOIN page_verdicts USING (date, area_id, category_id, start)
GROUP BY date, area_id, category_id
"""

LISTING_LIFECYCLE = """
SELECT product_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days_seen,
       arg_min(price, date) AS first_price, arg_max(price, date) AS last_price,
       count(*) FILTER (WHERE price < before) AS price_cuts, count(*) FILTER (WHERE price > before) AS price_rises
FROM (SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM (SELECT product_id, date, min(price) AS price FROM bronze_products
            WHERE product_id IS NOT NULL GROUP BY ALL))
GROUP BY product_id
"""

CATEGORY_TURNOVER = """
, seen AS (
  SELECT DISTINCT date, product_id,
         coalesce(split_part(category_hierarchy, ' > ', 1), '<NA>') AS category_parent_display_name
  FROM bronze_products LEFT JOIN current_category_versions USING (category_id) WHERE product_id IS NOT NULL)
SELECT date, category_parent_display_name, count(*) AS active_listings,
       CASE WHEN date > (SELECT min(date) FROM seen) THEN count(*) FILTER (WHERE date = first) END AS new_listings,
       CASE WHEN date < (SELECT max(date) FROM seen) THEN count(*) FILTER (WHERE date = last) END AS gone_listings
FROM (SELECT *, min(date) OVER w AS first, max(date) OVER w AS last FROM seen
      WINDOW w AS (PARTITION BY category_parent_display_name, product_id))
GROUP BY date, category_parent_display_name
"""

REPOSTED_LISTINGS = """
, offers AS (
  SELECT product_id, user_id, title, min(min(date)) OVER w AS first, max(max(date)) OVER w AS last
  FROM bronze_products WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND title IS NOT NULL
  GROUP BY product_id, user_id, title WINDOW w AS (PARTITION BY product_id))
SELECT p.product_id, arg_min(q.product_id, (-datediff('day', DATE '2000-01-01', q.last), q.product_id))
         AS previous_product_id,
       any_value(p.first) AS first_date, max(q.last) AS previous_last_date,
       min(datediff('day', q.last, p.first)) AS gap_days, count(DISTINCT q.product_id) AS earlier_postings
FROM offers p JOIN offers q ON p.user_id = q.user_id AND p.title = q.title AND q.last < p.first
GROUP BY p.product_id
"""

BRONZE_CATEGORIES = "SELECT * FROM bronze_categories"

CURRENT_CATEGORY_VERSIONS = "SELECT * FROM current_category_versions"

CATEGORY_TREE_CHANGES = """
SELECT category_id, count(*) AS version_count,
       list_sort(list_distinct(list(category_name))) AS names,
       list_sort(list_distinct(list(category_hierarchy))) AS hierarchies
FROM bronze_categories GROUP BY category_id HAVING count(*) >= 2
"""

PLAN_PAGE_REQUESTS = """
SELECT category_id, category_path_root, category_search_path, CAST(s.start AS INTEGER) AS start,
       'https://search.example.test/' || category_path_root || '/search?' || category_search_path
         || '&start=' || CAST(s.start AS VARCHAR) AS url
FROM (SELECT DISTINCT category_id, category_path_root, category_search_path FROM bronze_categories),
     range(0, 10000, 40) AS s(start)
"""

BRONZE_PRODUCTS = "SELECT * FROM bronze_products"

LISTING_QUARANTINE = """
SELECT date, area_id, search_category_id AS category_id, element->>'$.id' AS product_id, reason
FROM (
  SELECT *, unnest(list_filter([
      CASE WHEN NOT json_exists(b, '$.creation_date') THEN 'missing:creation_date' END,
      CASE WHEN NOT json_exists(b, '$.price') THEN 'missing:price' END,
      CASE WHEN NOT json_exists(b, '$.currency') THEN 'missing:currency' END,
      CASE WHEN NOT json_exists(b, '$.title') THEN 'missing:title' END,
      CASE WHEN NOT json_exists(b, '$.web_slug') THEN 'missing:web_slug' END,
      CASE WHEN NOT json_exists(b, '$.location') THEN 'missing:location' END,
      CASE WHEN NOT json_exists(b, '$.user.id') THEN 'missing:user.id' END,
      CASE WHEN json_exists(b, '$.location') AND NOT json_exists(b, '$.location.country_code')
           THEN 'missing:location.country_code' END,
      CASE WHEN json_exists(b, '$.location') AND NOT json_exists(b, '$.location.city')
           THEN 'missing:location.city' END,
      CASE WHEN json_exists(b, '$.location') AND NOT json_exists(b, '$.location.postal_code')
           THEN 'missing:location.postal_code' END,
      CASE WHEN json_exists(b, '$.creation_date') AND (
             NOT coalesce(regexp_full_match(split_part(b->>'$.creation_date', 'T', 1),
                                            '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
             OR try_strptime(split_part(b->>'$.creation_date', 'T', 1), '%Y-%m-%d') IS NULL)
           THEN 'bad_date:creation_date' END], lambda r: r IS NOT NULL)) AS reason
  FROM listing_bodies)
"""

SILVER_PRODUCTS = "SELECT * FROM silver_products"

SILVER_PRODUCTS_LATEST_VERSION = "SELECT * FROM silver_latest"

UNMATCHED_CATEGORY_LISTINGS = """
SELECT date, category_id, count(*) AS sightings, count(DISTINCT product_id) AS listings
FROM bronze_products
WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM bronze_categories
                                                WHERE category_id IS NOT NULL)
GROUP BY date, category_id
"""

LISTING_QUALITY_REPORT = """
SELECT date, count(*) AS sightings, count(DISTINCT product_id) AS listings,
       count(*) - count(DISTINCT product_id) AS same_day_repeats,
       count(*) FILTER (WHERE city IS NULL) AS null_city,
       count(*) FILTER (WHERE postal_code IS NULL) AS null_postal_code,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE created_day IS NULL) AS bad_created_at
FROM bronze_ages GROUP BY date
"""

GOLD_CATEGORIES = "SELECT * FROM gold_categories"

_DAILY_TOTALS = """
SELECT date, CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DOUBLE) / count(price) AS price_mean,
       max(price) AS price_max, min(price) AS price_min, count(*) AS product_id,
       avg(days_since_creation) AS days_since_creation
FROM gold_window GROUP BY date
"""

GOLD_CATEGORIES_WITH_TOTALS = f"""
SELECT * FROM gold_categories
UNION ALL
SELECT date, '--', price_mean, price_max, price_min, product_id, days_since_creation, '--'
FROM ({_DAILY_TOTALS})
"""

DAILY_MARKET_TOTALS = _DAILY_TOTALS

GOLD_LOCATIONS = f"""
SELECT date, city_display_name, postal_code, location_display_name,
       CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DOUBLE) / count(price) AS price_mean,
       max(price) AS price_max, min(price) AS price_min, count(*) AS product_id,
       avg(days_since_creation) AS days_since_creation
FROM (SELECT *, coalesce(city, '<NA>') || ', ' || coalesce(country_code, '<NA>') AS city_display_name,
             coalesce(city, '<NA>') || ', ' || coalesce(country_code, '<NA>') || ' ('
               || postal_code || ')' AS location_display_name
      FROM gold_window WHERE postal_code IS NOT NULL)
GROUP BY date, city_display_name, postal_code, location_display_name
UNION ALL
SELECT date, '--', '--', '--', price_mean, price_max, price_min, product_id, days_since_creation
FROM ({_DAILY_TOTALS})
"""

GOLD_PRODUCTS = "SELECT * FROM gold_products"

GOLD_HISTORY_RANGE = """
SELECT CAST(r.run_day AS DATE) AS run_day, g.*
FROM range(DATE '2024-03-15', DATE '2024-04-15', INTERVAL 1 DAY) AS r(run_day),
     (SELECT date, category_display_name,
             CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DOUBLE) / count(price) AS price_mean,
             max(price) AS price_max, min(price) AS price_min, count(*) AS product_id,
             avg(days_since_creation) AS days_since_creation,
             coalesce(split_part(category_hierarchy, ' > ', 1), '<NA>') AS category_parent_display_name
      FROM (SELECT *, coalesce(category_name, '<NA>') || ' (' || coalesce(category_hierarchy, '<NA>')
                        || ' - ' || coalesce(CAST(category_id AS VARCHAR), '<NA>') || ')'
                        AS category_display_name
            FROM silver_products)
      GROUP BY date, category_display_name, category_parent_display_name) AS g
WHERE g.date BETWEEN CAST(r.run_day - INTERVAL 29 DAY AS DATE) AND CAST(r.run_day AS DATE)
"""

LATEST_DAY_CATEGORY_ROWS = """
SELECT * FROM gold_categories WHERE date = (SELECT max(date) FROM gold_categories)
"""

CATEGORY_ROWS = "SELECT * FROM gold_categories WHERE category_parent_display_name = 'Electronics'"

PARENT_DAILY_COUNTS = """
SELECT date, category_parent_display_name, sum(product_id) AS product_count
FROM gold_categories GROUP BY ALL
"""

PARENTS_BY_VOLUME = """
SELECT category_parent_display_name, sum(product_id) AS product_count,
       CAST(row_number() OVER (ORDER BY sum(product_id) DESC, category_parent_display_name) AS INTEGER)
         AS rank
FROM gold_categories GROUP BY category_parent_display_name
"""

SUBCATEGORIES_PER_PARENT = """
SELECT category_parent_display_name, count(*) AS subcategory_count FROM gold_categories GROUP BY ALL
"""

SUBCATEGORIES_PER_PARENT_DISTINCT = """
SELECT category_parent_display_name, count(DISTINCT category_display_name) AS subcategory_count
FROM gold_categories GROUP BY ALL
"""

LATEST_PARENT_COUNTS = f"""
SELECT category_parent_display_name, sum(product_id) AS product_count
FROM ({LATEST_DAY_CATEGORY_ROWS}) GROUP BY ALL
"""

TOP_PARENT_BY_COUNT = f"""
SELECT * FROM ({LATEST_PARENT_COUNTS})
ORDER BY product_count DESC, category_parent_display_name LIMIT 1
"""

# Doubles go to decimals through their shortest text, as Spark's cast does.
_MEAN_OF_MEANS = "CAST(sum(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / count({c})"

PARENT_MEAN_PRICE = f"""
SELECT category_parent_display_name, {_MEAN_OF_MEANS.format(c='price_mean')} AS price_mean
FROM gold_categories GROUP BY ALL
"""

TOP_PARENT_BY_PRICE = f"""
SELECT category_parent_display_name, price_mean,
       regexp_replace(regexp_replace(
         CAST(CAST(round_even(CAST(CAST(price_mean AS VARCHAR) AS DECIMAL(38, 10)), 2)
                   AS DECIMAL(38, 2)) AS VARCHAR), '0+$', ''), '\\.$', '.0') || '€' AS price_label
FROM ({PARENT_MEAN_PRICE}) WHERE price_mean IS NOT NULL
ORDER BY price_mean DESC, category_parent_display_name LIMIT 1
"""

PARENT_MEAN_AGE = f"""
SELECT category_parent_display_name,
       {_MEAN_OF_MEANS.format(c='days_since_creation')} AS days_since_creation
FROM gold_categories GROUP BY ALL
"""

PARENTS_BY_AGE = f"""
SELECT *, CAST(row_number() OVER (ORDER BY days_since_creation ASC NULLS LAST,
                                  category_parent_display_name) AS INTEGER) AS rank
FROM ({PARENT_MEAN_AGE})
"""

CATEGORY_COVERAGE = """
SELECT count(DISTINCT category_parent_display_name) AS parent_count,
       count(DISTINCT category_display_name) AS leaf_count
FROM gold_categories
"""

PARENT_FACETS = "SELECT DISTINCT category_parent_display_name FROM gold_categories"

LEAF_FACETS = """
SELECT DISTINCT category_display_name FROM gold_categories
WHERE category_parent_display_name = 'Electronics'
"""

CATEGORY_DRILLDOWN = f"""
SELECT date, sum(product_id) AS product_count, {_MEAN_OF_MEANS.format(c='price_mean')} AS price_mean
FROM ({CATEGORY_ROWS}) GROUP BY date
"""

CATEGORY_DRILLDOWN_WEIGHTED = f"""
SELECT date, sum(product_id) AS product_count,
       CAST(sum(TRY_CAST(CAST(price_mean * product_id AS VARCHAR) AS DECIMAL(38, 18)))
              FILTER (WHERE price_mean IS NOT NULL) AS DOUBLE)
         / sum(product_id) FILTER (WHERE price_mean IS NOT NULL) AS price_mean
FROM ({CATEGORY_ROWS}) GROUP BY date
"""

_BUSIEST_LEAF = f"""
SELECT category_display_name FROM ({CATEGORY_ROWS}) GROUP BY ALL
ORDER BY sum(product_id) DESC, category_display_name LIMIT 1
"""

LEAF_DRILLDOWN = f"""
SELECT date, sum(product_id) AS product_count, {_MEAN_OF_MEANS.format(c='price_mean')} AS price_mean
FROM ({CATEGORY_ROWS}) WHERE category_display_name = ({_BUSIEST_LEAF}) GROUP BY date
"""

PRODUCT_ROWS = """
SELECT * FROM gold_products
WHERE product_display_name = (SELECT product_display_name FROM gold_products GROUP BY ALL
                              ORDER BY count(*) DESC, product_display_name LIMIT 1)
"""


def _median(c: str) -> str:
    """Median of non-null values: the mean of the two middle ones of the sorted list."""
    return (f"(CAST(list_sort(list({c}) FILTER (WHERE {c} IS NOT NULL))"
            f"[(count({c}) + 1) // 2] AS DOUBLE) + "
            f"CAST(list_sort(list({c}) FILTER (WHERE {c} IS NOT NULL))"
            f"[count({c}) // 2 + 1] AS DOUBLE)) / 2")


_PRODUCT_BASE = ("date, count(*) AS product_count, "
                 "CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DOUBLE) / count(price) AS price_mean, "
                 f"{_median('price')} AS price_median")

DAILY_PRODUCT_KPIS = f"""
SELECT {_PRODUCT_BASE}, {_median('days_since_creation')} AS avg_published_days
FROM gold_products GROUP BY date
"""

DAILY_PRODUCT_KPIS_MEAN_AGE = f"""
SELECT {_PRODUCT_BASE}, avg(days_since_creation) AS avg_published_days
FROM gold_products GROUP BY date
"""

CATEGORY_TIME_ONLINE = """
, stays AS (
  SELECT product_id, max(date) AS last_date, min(greatest(date - created_day, 0)) AS lowest,
         max(greatest(date - created_day, 0)) AS highest
  FROM bronze_ages WHERE product_id IS NOT NULL GROUP BY product_id),
placed AS (
  SELECT s.*, last_date <= (SELECT max(last_date) FROM stays) - 3 AS gone,
         coalesce(split_part(category_hierarchy, ' > ', 1), '<NA>') AS parent
  FROM stays s
  JOIN (SELECT product_id, date AS last_date, min(category_id) AS category_id FROM bronze_products GROUP BY ALL)
       USING (product_id, last_date)
  LEFT JOIN current_category_versions USING (category_id)
  WHERE lowest IS NOT NULL),
steps AS (
  SELECT a.parent, a.age, 1 - count(*) FILTER (WHERE gone AND highest = age) / count(*) AS stay_on
  FROM (SELECT DISTINCT parent, highest AS age FROM placed) a
  JOIN placed p ON p.parent = a.parent AND lowest <= age AND highest >= age GROUP BY ALL),
survival AS (
  SELECT a.parent, a.age, product(b.stay_on) AS surviving
  FROM steps a JOIN steps b ON a.parent = b.parent AND b.age <= a.age GROUP BY ALL)
SELECT parent AS category_parent_display_name, count(*) AS listings, count(*) FILTER (WHERE gone) AS gone_listings,
       (SELECT min(age) FROM survival s WHERE s.parent = p.parent AND surviving <= 0.5 + 1e-9) AS median_days_online
FROM placed p GROUP BY parent
"""

LISTING_HISTORY = """
, states AS (
  SELECT product_id, date, min(category_id) AS category_id, min(user_id) AS user_id, min(title) AS title,
         min(price) AS price
  FROM bronze_products WHERE product_id IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT *, ROW(category_id, user_id, title, price) IS DISTINCT FROM
            lag(ROW(category_id, user_id, title, price)) OVER (PARTITION BY product_id ORDER BY date) AS changed
  FROM states),
runs AS (
  SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY product_id ORDER BY date) AS run FROM changes)
SELECT product_id, min(date) AS valid_from,
       CAST(lead(min(date)) OVER (PARTITION BY product_id ORDER BY run) - 1 AS DATE) AS valid_to,
       max(date) AS last_seen, category_id, user_id, title, price
FROM runs GROUP BY product_id, run, category_id, user_id, title, price
"""

LISTING_PRICE_POSITION = """
, listings AS (
  SELECT product_id, category_id, max(date) AS last_date, arg_max(price, date) AS price
  FROM (SELECT product_id, category_id, date, min(price) AS price FROM bronze_products
        WHERE product_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL)
  GROUP BY ALL)
SELECT product_id, category_id, price, leaf_listings, leaf_median, cheaper_listings
FROM (SELECT *, count(*) OVER leaf AS leaf_listings, median(price) OVER leaf AS leaf_median,
             rank() OVER (PARTITION BY category_id ORDER BY price) - 1 AS cheaper_listings
      FROM listings WHERE price IS NOT NULL WINDOW leaf AS (PARTITION BY category_id))
WHERE last_date = (SELECT max(last_date) FROM listings)
"""

LOCATION_PRICE_LEVELS = """
SELECT coalesce(city, '<NA>') || ', ' || coalesce(country_code, '<NA>') AS city_display_name,
       count(*) AS sightings, exp(avg(ln(price / usual))) AS price_level
FROM (SELECT *, median(price) OVER (PARTITION BY category_id) AS usual
      FROM bronze_products WHERE category_id IS NOT NULL AND price > 0)
GROUP BY ALL
"""

PRODUCT_COVERAGE = """
SELECT count(DISTINCT product_display_name) AS product_count, count(DISTINCT date) AS day_count
FROM gold_products
"""

PRODUCT_PRICE_HISTORY = """
SELECT product_display_name, date,
       CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DOUBLE) / count(price) AS price
FROM gold_products GROUP BY ALL
"""

PRODUCT_FIRST_SEEN = """
SELECT product_display_name, date AS first_date, web_slug,
       strftime(date - CAST(days_since_creation AS INTEGER), '%Y-%m-%d') AS publication_date,
       'https://market.example.test/item/' || web_slug AS listing_url
FROM gold_products
QUALIFY row_number() OVER (PARTITION BY product_display_name
                           ORDER BY date, web_slug NULLS LAST, days_since_creation NULLS LAST) = 1
"""

PRODUCT_FACETS = "SELECT DISTINCT product_display_name FROM gold_products"

DAILY_REFRESH = "SELECT * FROM silver_products WHERE date = DATE '2024-03-30'"

BACKFILL_DAYS = """
SELECT * FROM silver_products
WHERE date IN (DATE '2024-03-10', DATE '2024-03-14', DATE '2024-03-15', DATE '2024-03-20')
"""

QUERIES = {
    "failed_fetch_report": FAILED_FETCH_REPORT,
    "bronze_categories": BRONZE_CATEGORIES,
    "current_category_versions": CURRENT_CATEGORY_VERSIONS,
    "category_tree_changes": CATEGORY_TREE_CHANGES,
    "plan_page_requests": PLAN_PAGE_REQUESTS,
    "bronze_products": BRONZE_PRODUCTS,
    "listing_quarantine": LISTING_QUARANTINE,
    "silver_products": SILVER_PRODUCTS,
    "silver_products_latest_version": SILVER_PRODUCTS_LATEST_VERSION,
    "unmatched_category_listings": UNMATCHED_CATEGORY_LISTINGS,
    "listing_quality_report": LISTING_QUALITY_REPORT,
    "gold_categories": GOLD_CATEGORIES,
    "gold_categories_with_totals": GOLD_CATEGORIES_WITH_TOTALS,
    "gold_locations": GOLD_LOCATIONS,
    "daily_market_totals": DAILY_MARKET_TOTALS,
    "gold_products": GOLD_PRODUCTS,
    "gold_history_range": GOLD_HISTORY_RANGE,
    "latest_day_category_rows": LATEST_DAY_CATEGORY_ROWS,
    "category_rows": CATEGORY_ROWS,
    "parent_daily_counts": PARENT_DAILY_COUNTS,
    "parents_by_volume": PARENTS_BY_VOLUME,
    "subcategories_per_parent": SUBCATEGORIES_PER_PARENT,
    "subcategories_per_parent_distinct": SUBCATEGORIES_PER_PARENT_DISTINCT,
    "latest_parent_counts": LATEST_PARENT_COUNTS,
    "top_parent_by_count": TOP_PARENT_BY_COUNT,
    "parent_mean_price": PARENT_MEAN_PRICE,
    "top_parent_by_price": TOP_PARENT_BY_PRICE,
    "parent_mean_age": PARENT_MEAN_AGE,
    "parents_by_age": PARENTS_BY_AGE,
    "category_coverage": CATEGORY_COVERAGE,
    "parent_facets": PARENT_FACETS,
    "leaf_facets": LEAF_FACETS,
    "category_drilldown": CATEGORY_DRILLDOWN,
    "category_drilldown_weighted": CATEGORY_DRILLDOWN_WEIGHTED,
    "leaf_drilldown": LEAF_DRILLDOWN,
    "product_rows": PRODUCT_ROWS,
    "daily_product_kpis": DAILY_PRODUCT_KPIS,
    "daily_product_kpis_mean_age": DAILY_PRODUCT_KPIS_MEAN_AGE,
    "product_coverage": PRODUCT_COVERAGE,
    "product_price_history": PRODUCT_PRICE_HISTORY,
    "product_first_seen": PRODUCT_FIRST_SEEN,
    "product_facets": PRODUCT_FACETS,
    "search_completeness_report": SEARCH_COMPLETENESS_REPORT,
    "listing_lifecycle": LISTING_LIFECYCLE,
    "category_turnover": CATEGORY_TURNOVER,
    "reposted_listings": REPOSTED_LISTINGS,
    "category_time_online": CATEGORY_TIME_ONLINE,
    "listing_history": LISTING_HISTORY,
    "listing_price_position": LISTING_PRICE_POSITION,
    "location_price_levels": LOCATION_PRICE_LEVELS,
    "incremental_refresh": SILVER_PRODUCTS,
    "incremental_gold_refresh": GOLD_CATEGORIES,
}


def with_layers(final_select: str) -> str:
    """A complete DuckDB statement: the layer CTEs followed by one final SELECT."""
    return f"WITH RECURSIVE {LAYERS_FILE.read_text()}\n{final_select}"


def reference_sql() -> dict[str, str]:
    return {name: with_layers(sql) for name, sql in QUERIES.items()}
