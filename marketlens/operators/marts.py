"""Gold marts: daily price, supply and age measures over a trailing window.

All measures of a table come from one aggregation (partial aggregation on
the map side, one exchange on the grouping keys). Totals are extra grouping
sets of the same aggregation rather than separate passes joined back.

Price means are computed from an exact decimal sum, so a rerun on a
differently partitioned input yields the same double, bit for bit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.labels import (TOTAL_LABEL, category_label, city_label, location_label,
                                         product_label, root_category)

DEFAULT_WINDOW_DAYS = 30


def as_date(day: str | dt.date) -> dt.date:
    """A date from ISO text or a date."""
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def window_bounds(day: str | dt.date, days: int = DEFAULT_WINDOW_DAYS) -> tuple[dt.date, dt.date]:
    """The inclusive window [day - days + 1, day]."""
    if days < 1:
        raise ValueError(f"the window must hold at least one day, got {days}")
    end = as_date(day)
    return end - dt.timedelta(days=days - 1), end


def in_window(df: DataFrame, day: str | dt.date, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Rows whose date lies in the trailing window; a plain range filter that prunes partitions."""
    first, last = window_bounds(day, days)
    return df.where(F.col("date").between(F.lit(first), F.lit(last)))


def exact_mean(c: Column) -> Column:
    """Mean of non-null values from an exact decimal sum (null when there are none).

    Where a value is too large for the decimal, the plain mean of the doubles stands in.
    """
    exact = c.try_cast("decimal(24,6)")
    return F.when(F.count(exact) == F.count(c), F.sum(exact).cast("double") / F.count(c)).otherwise(F.avg(c))


def measures() -> list[Column]:
    """The five gold measures; ``product_id`` is a count of sightings, as in the dashboard."""
    return [exact_mean(F.col("price")).alias("price_mean"),
            F.max("price").alias("price_max"),
            F.min("price").alias("price_min"),
            F.count(F.lit(1)).alias("product_id"),
            F.avg("days_since_creation").alias("days_since_creation")]


MEASURE_COLUMNS = ["price_mean", "price_max", "price_min", "product_id", "days_since_creation"]


def gold_categories(silver: DataFrame, day: str | dt.date, days: int = DEFAULT_WINDOW_DAYS,
                    include_totals: bool = False) -> DataFrame:
    """Measures per day and category label; with ``include_totals`` one '--' row per day."""
    rows = in_window(silver, day, days).select(
        "date",
        category_label(F.col("category_name"), F.col("category_hierarchy"), F.col("category_id"))
        .alias("category_display_name"),
        root_category(F.col("category_hierarchy")).alias("category_parent_display_name"),
        "price", "days_since_creation")
    keys = ["date", "category_display_name", "category_parent_display_name"]
    if not include_totals:
        agg = rows.groupBy(*keys).agg(*measures())
    else:
        agg = (rows.groupingSets([keys, ["date"]], *keys)
               .agg(*measures(), F.grouping_id().alias("_g"))
               .select("date",
                       *[F.when(F.col("_g") == 0, F.col(k)).otherwise(F.lit(TOTAL_LABEL)).alias(k)
                         for k in keys[1:]],
                       *MEASURE_COLUMNS))
    return agg.select("date", "category_display_name", *MEASURE_COLUMNS,
                      "category_parent_display_name")


def gold_locations(silver: DataFrame, day: str | dt.date, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Measures per day, city and postal code, plus a '--' total per day.

    A null postal code forms no detail row but still counts in the day's total.
    """
    rows = in_window(silver, day, days).select(
        "date",
        city_label(F.col("city"), F.col("country_code")).alias("city_display_name"),
        "postal_code",
        location_label(F.col("city"), F.col("country_code"), F.col("postal_code"))
        .alias("location_display_name"),
        "price", "days_since_creation")
    keys = ["date", "city_display_name", "postal_code", "location_display_name"]
    agg = (rows.groupingSets([keys, ["date"]], *keys)
           .agg(*measures(), F.grouping_id().alias("_g"))
           .where((F.col("_g") != 0) | F.col("postal_code").isNotNull()))
    return agg.select("date",
                      *[F.when(F.col("_g") == 0, F.col(k)).otherwise(F.lit(TOTAL_LABEL)).alias(k)
                        for k in keys[1:]],
                      *MEASURE_COLUMNS)


def daily_market_totals(silver: DataFrame, day: str | dt.date,
                        days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """All-market measures per day of the window."""
    return in_window(silver, day, days).groupBy("date").agg(*measures())


def gold_products(silver: DataFrame, day: str | dt.date, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """One labelled row per silver sighting in the window."""
    return in_window(silver, day, days).select(
        "date",
        product_label(F.col("title"), F.col("product_id")).alias("product_display_name"),
        "web_slug", "price", "days_since_creation")


def gold_history_range(silver: DataFrame, first_run_day: str | dt.date, last_run_day: str | dt.date,
                       days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """The gold category table of every run day R in the range, tagged run_day = R.

    A date's measures do not depend on the run day, so each (date, label) is
    aggregated once and then repeated for the run days whose window holds it.
    """
    first, last = as_date(first_run_day), as_date(last_run_day)
    if last < first:
        raise ValueError(f"empty run-day range {first}..{last}")
    per_date = gold_categories(silver, last, (last - first).days + days)
    run_days = F.sequence(F.greatest(F.col("date"), F.lit(first)),
                          F.least(F.date_add(F.col("date"), days - 1), F.lit(last)))
    return per_date.select(F.explode(run_days).alias("run_day"), *per_date.columns)
