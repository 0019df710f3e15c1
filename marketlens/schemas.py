"""Declared schemas of every raw, bronze, silver and gold table (never inferred)."""

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw landed objects
CATEGORY_SNAPSHOTS = _schema(("object_key", StringType()), ("landed_at", TimestampType()),
                             ("body", StringType()))
LISTING_ENVELOPES = _schema(("object_key", StringType()), ("area_id", LongType()),
                            ("landed_at", TimestampType()), ("body", StringType()))
LISTING_PAGES = _schema(("page_id", LongType()), ("area_id", LongType()), ("date", DateType()),
                        ("category_id", LongType()), ("start", IntegerType()),
                        ("fetched_at", TimestampType()), ("status", IntegerType()),
                        ("body", StringType()))
PAGE_REQUESTS = _schema(("request_id", LongType()), ("area_id", LongType()), ("date", DateType()),
                        ("category_id", LongType()), ("start", IntegerType()),
                        ("planned_at", TimestampType()))
# Envelopes in a landed store, partitioned by the body's listing day
LANDED_ENVELOPES_BY_DAY = StructType(LISTING_ENVELOPES.fields + [StructField("date", DateType(), True)])

# Stored raw documents
RAW_CATEGORIES = _schema(("date", DateType()), ("categories", ArrayType(StringType())))
RAW_LISTINGS = _schema(("date", DateType()), ("area_id", LongType()), ("category_id", LongType()),
                       ("search_objects", ArrayType(StringType())))

# Category tree document as read for flattening: children stay JSON text,
# because a struct type cannot describe a tree of unknown depth.
CATEGORY_DOCUMENT = _schema(("categories", ArrayType(StringType())), ("date", StringType()))
CATEGORY_NODE = _schema(("id", LongType()), ("name", StringType()), ("parent_id", LongType()),
                        ("vertical_id", StringType()),
                        ("subcategories", ArrayType(StringType())))

LEVELS = 5
CATEGORY_KEY_COLUMNS = ["category_name", "category_id", "category_path_root",
                        "category_search_path", "parent_id", "category_hierarchy"]
BRONZE_CATEGORIES = _schema(
    ("category_name", StringType()), ("category_id", LongType()),
    ("category_path_root", StringType()), ("category_search_path", StringType()),
    ("parent_id", LongType()), ("category_hierarchy", StringType()),
    ("hierarchy_len", LongType()),
    *[(f"category_hierarchy_{i}", StringType()) for i in range(LEVELS)])

BRONZE_PRODUCTS = _schema(
    ("date", DateType()), ("product_id", StringType()), ("category_id", LongType()),
    ("user_id", StringType()), ("created_at", StringType()), ("price", DoubleType()),
    ("currency", StringType()), ("title", StringType()), ("description", StringType()),
    ("web_slug", StringType()), ("country_code", StringType()), ("city", StringType()),
    ("postal_code", StringType()))

LISTING_QUARANTINE = _schema(
    ("date", DateType()), ("area_id", LongType()), ("category_id", LongType()),
    ("product_id", StringType()), ("reason", StringType()))

SILVER_PRODUCTS = _schema(
    ("product_id", StringType()), ("user_id", StringType()), ("category_id", LongType()),
    ("created_at", StringType()), ("title", StringType()), ("web_slug", StringType()),
    ("category_name", StringType()), ("category_hierarchy", StringType()),
    ("price", DoubleType()), ("currency", StringType()), ("country_code", StringType()),
    ("city", StringType()), ("postal_code", StringType()), ("date", DateType()),
    ("days_since_creation", LongType()))

LISTING_VERSIONS = _schema(
    ("product_id", StringType()), ("valid_from", DateType()), ("valid_to", DateType()), ("last_seen", DateType()),
    ("category_id", LongType()), ("user_id", StringType()), ("title", StringType()), ("price", DoubleType()),
    ("days", ArrayType(DateType())))

MEASURES = _schema(("price_mean", DoubleType()), ("price_max", DoubleType()),
                   ("price_min", DoubleType()), ("product_id", LongType()),
                   ("days_since_creation", DoubleType()))

GOLD_CATEGORIES = _schema(
    ("date", DateType()), ("category_display_name", StringType()),
    *[(f.name, f.dataType) for f in MEASURES.fields],
    ("category_parent_display_name", StringType()))

GOLD_LOCATIONS = _schema(
    ("date", DateType()), ("city_display_name", StringType()), ("postal_code", StringType()),
    ("location_display_name", StringType()), *[(f.name, f.dataType) for f in MEASURES.fields])

GOLD_PRODUCTS = _schema(
    ("date", DateType()), ("product_display_name", StringType()), ("web_slug", StringType()),
    ("price", DoubleType()), ("days_since_creation", LongType()))


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
