"""Display labels used as grouping keys by the gold tables and the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text printed for a missing label part, and the label of an all-rows total.
NA = "<NA>"
TOTAL_LABEL = "--"
HIERARCHY_SEPARATOR = " > "


def _part(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NA))


def category_label(name: Column, hierarchy: Column, category_id: Column) -> Column:
    """'{name} ({hierarchy} - {id})', each missing part printed as <NA>."""
    return F.concat(_part(name), F.lit(" ("), _part(hierarchy), F.lit(" - "),
                    _part(category_id), F.lit(")"))


def root_category(hierarchy: Column) -> Column:
    """The first segment of a hierarchy path (the dashboard's 'parent'), <NA> when unknown."""
    return F.coalesce(F.substring_index(hierarchy, HIERARCHY_SEPARATOR, 1), F.lit(NA))


def location_label(city: Column, country: Column, postal: Column) -> Column:
    """'{city}, {country_code} ({postal_code})'."""
    return F.concat(_part(city), F.lit(", "), _part(country), F.lit(" ("), _part(postal),
                    F.lit(")"))


def city_label(city: Column, country: Column) -> Column:
    """'{city}, {country_code}'."""
    return F.concat(_part(city), F.lit(", "), _part(country))


def product_label(title: Column, product_id: Column) -> Column:
    """'{title} ({product_id})': a retitled listing gets a second label."""
    return F.concat(_part(title), F.lit(" ("), _part(product_id), F.lit(")"))


def listing_url(base: str, web_slug: Column) -> Column:
    """A listing's page: the item base URL followed by its slug."""
    return F.concat(F.lit(base), web_slug)


def price_label(price: Column) -> Column:
    """Price rounded half-to-even to two places in shortest form plus the euro sign.

    The rounding works on the shortest decimal text of the double (2.675 gives
    2.68), and the text keeps at least one digit after the point (8750.0€).
    """
    text = F.format_string("%s", price)
    # Doubles from 1e20 on have no digits after the point.
    cents = F.coalesce(F.bround(text.try_cast("decimal(38,18)"), 2).cast("decimal(38,2)"),
                       text.try_cast("decimal(38,2)")).cast("string")
    # 8750.00 -> 8750.0, 2.60 -> 2.6, 42.67 -> 42.67: trailing zeros go, one digit stays.
    text = F.regexp_replace(F.regexp_replace(cents, "0+$", ""), r"\.$", ".0")
    return F.when(price.isNull(), F.lit(None).cast("string")).otherwise(F.concat(text, F.lit("€")))
