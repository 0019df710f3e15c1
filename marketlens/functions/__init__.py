"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from marketlens.functions.dates import calendar_date_prefix, listing_age_days, publication_date
from marketlens.functions.labels import (NA, TOTAL_LABEL, category_label, city_label,
                                         listing_url, location_label, price_label, product_label,
                                         root_category)
from marketlens.functions.taxonomy import (hierarchy_depth, hierarchy_level, hierarchy_path,
                                           search_path)

__all__ = [
    "NA", "TOTAL_LABEL", "calendar_date_prefix", "category_label", "city_label",
    "hierarchy_depth", "hierarchy_level", "hierarchy_path", "listing_age_days", "listing_url",
    "location_label", "price_label", "product_label", "publication_date", "root_category",
    "search_path",
]
