"""Category tree: flattening snapshots into leaf categories and their versions.

A snapshot document holds a list of root nodes, each with ``subcategories`` of
any depth. The tree is walked with a recursive CTE over the node JSON, so no
fixed nested schema can silently cut off deep levels. Identical root documents
seen on many days are collapsed first, so the recursion grows with the number
of distinct root versions, not with the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.dates import iso_day
from marketlens.functions.taxonomy import hierarchy_depth, hierarchy_level, search_path

# Path root of every nested leaf; a childless root uses its own vertical_id.
NESTED_PATH_ROOT = "general"

_NODE_DDL = "struct<id: bigint, name: string, parent_id: bigint, vertical_id: string, subcategories: array<string>>"

_WALK_SQL = f"""
WITH RECURSIVE nodes (root_id, depth, id, name, parent_id, vertical_id, children, path, doc_date) AS (
  SELECT r.id, 0, r.id, r.name, r.parent_id, r.vertical_id, coalesce(r.subcategories, array()),
         r.name, doc_date
  FROM (SELECT from_json(root_text, '{_NODE_DDL}') AS r, doc_date FROM {{roots}})
  UNION ALL
  SELECT root_id, depth + 1, c.id, c.name, c.parent_id, c.vertical_id,
         coalesce(c.subcategories, array()),
         CASE WHEN path IS NULL OR path = '' THEN c.name ELSE concat(path, ' > ', c.name) END,
         doc_date
  FROM (SELECT root_id, depth, path, doc_date, from_json(child, '{_NODE_DDL}') AS c
        FROM nodes LATERAL VIEW explode(children) t AS child)
)
SELECT root_id, depth, id, name, parent_id, vertical_id, path, doc_date
FROM nodes
WHERE size(children) = 0
"""


def json_objects(snapshots: DataFrame) -> DataFrame:
    """Keep only stored objects whose key ends with '.json'; notes and manifests are ignored."""
    return snapshots.where(F.col("object_key").endswith(".json"))


def snapshot_roots(snapshots: DataFrame) -> DataFrame:
    """Distinct root node texts over all .json snapshots, with the latest document date of each."""
    doc = F.from_json("body", schemas.CATEGORY_DOCUMENT)
    return (json_objects(snapshots)
            .select(doc.alias("doc"))
            .select(F.explode("doc.categories").alias("root_text"),
                    iso_day(F.col("doc.date")).alias("doc_date"))
            .groupBy("root_text")
            .agg(F.max("doc_date").alias("doc_date")))


def flatten_leaves(snapshots: DataFrame) -> DataFrame:
    """One row per leaf occurrence in every distinct root version, with its document date.

    A root with no children is its own leaf (path root = vertical_id, search by
    its id, no parent). Any node below a root whose ``subcategories`` is empty
    is a leaf with path root 'general', a search path through the root id, and
    the ``parent_id`` written on it. Inner nodes give nothing.
    """
    spark = snapshots.sparkSession
    # The tree has no depth limit; lift the recursive CTE's default caps.
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    walked = spark.sql(_WALK_SQL, roots=snapshot_roots(snapshots))
    childless_root = F.col("depth") == 0
    return walked.select(
        F.col("name").alias("category_name"),
        F.col("id").alias("category_id"),
        F.when(childless_root, F.col("vertical_id")).otherwise(F.lit(NESTED_PATH_ROOT))
         .alias("category_path_root"),
        search_path(F.col("root_id"), F.col("id"), childless_root).alias("category_search_path"),
        F.when(childless_root, F.lit(None).cast("long")).otherwise(F.col("parent_id"))
         .alias("parent_id"),
        F.col("path").alias("category_hierarchy"),
        F.col("doc_date"))


def with_hierarchy_levels(leaves: DataFrame) -> DataFrame:
    """Add hierarchy_len and the five level columns, in the dimension's column order."""
    path = F.col("category_hierarchy")
    return leaves.select(
        *schemas.CATEGORY_KEY_COLUMNS,
        hierarchy_depth(path).alias("hierarchy_len"),
        *[hierarchy_level(path, i).alias(f"category_hierarchy_{i}") for i in range(schemas.LEVELS)])


def bronze_categories(snapshots: DataFrame) -> DataFrame:
    """The category dimension: every distinct leaf version seen in any snapshot."""
    versions = flatten_leaves(snapshots).select(*schemas.CATEGORY_KEY_COLUMNS).distinct()
    return with_hierarchy_levels(versions)


def current_category_versions(snapshots: DataFrame) -> DataFrame:
    """One row per category id: its version in the latest-dated document holding it as a leaf."""
    leaves = flatten_leaves(snapshots)
    last_seen = leaves.groupBy(*schemas.CATEGORY_KEY_COLUMNS).agg(F.max("doc_date").alias("seen"))
    newest = (last_seen.groupBy("category_id")
              .agg(F.max(F.struct("seen", *[c for c in schemas.CATEGORY_KEY_COLUMNS
                                            if c != "category_id"])).alias("v"))
              .select("category_id", "v.*"))
    return with_hierarchy_levels(newest)


def category_tree_changes(categories: DataFrame) -> DataFrame:
    """Leaves with two or more versions, with their sorted distinct names and hierarchies."""
    return (categories.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("version_count"),
                 F.sort_array(F.collect_set("category_name")).alias("names"),
                 F.sort_array(F.collect_set("category_hierarchy")).alias("hierarchies"))
            .where(F.col("version_count") >= 2))


def export_category_records(categories: DataFrame) -> DataFrame:
    """The dimension as one JSON object per row, null values written out."""
    return categories.select(
        F.to_json(F.struct(*[F.col(c) for c in schemas.columns(schemas.BRONZE_CATEGORIES)]),
                  {"ignoreNullFields": "false"}).alias("record"))


def plan_page_requests(categories: DataFrame, max_products: int = 10000, page_size: int = 40,
                       url_template: str = "https://search.example.test/{root}/search?{search}&start={start}",
                       ) -> DataFrame:
    """One request per leaf version and result offset 0, page_size, ... below max_products.

    Every offset is planned; nothing stops early. ``max_products`` below 1 is an error.
    """
    if max_products < 1:
        raise ValueError(f"max_products must be at least 1, got {max_products}")
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, got {page_size}")
    url = F.lit(url_template)
    url = F.replace(url, F.lit("{root}"), F.col("category_path_root"))
    url = F.replace(url, F.lit("{search}"), F.col("category_search_path"))
    url = F.replace(url, F.lit("{start}"), F.col("start").cast("string"))
    return (categories.select("category_id", "category_path_root", "category_search_path").distinct()
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(max_products - 1), F.lit(page_size)))
                    .alias("start"))
            .select("category_id", "category_path_root", "category_search_path", "start",
                    url.alias("url")))
