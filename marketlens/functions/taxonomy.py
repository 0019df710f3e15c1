"""Expressions over category hierarchy paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.labels import HIERARCHY_SEPARATOR

MISSING_LEVEL = "--"


def hierarchy_path(prefix: Column, name: Column) -> Column:
    """Ancestor names joined by ' > ', with no separator after an empty prefix."""
    return F.when(prefix.isNull() | (prefix == ""), name).otherwise(
        F.concat(prefix, F.lit(HIERARCHY_SEPARATOR), name))


def _segments(path: Column) -> Column:
    # ' > ' contains no regex metacharacters, so split() splits on the literal text.
    return F.split(path, HIERARCHY_SEPARATOR, -1)


def hierarchy_depth(path: Column) -> Column:
    """Number of ' > ' separators plus one; a name containing ' > ' adds a level."""
    return F.size(_segments(path)).cast("long")


def hierarchy_level(path: Column, level: int) -> Column:
    """The level-th path segment (from 0), '--' when the path is shorter."""
    return F.coalesce(F.get(_segments(path), F.lit(level)), F.lit(MISSING_LEVEL))


def search_path(root_id: Column, leaf_id: Column, childless_root: Column) -> Column:
    """Search query of a leaf: the root id plus the leaf id, or the root id alone."""
    return F.when(childless_root, F.concat(F.lit("category_ids="), root_id.cast("string"))).otherwise(
        F.concat(F.lit("category_ids="), root_id.cast("string"), F.lit("&object_type_ids="),
                 leaf_id.cast("string")))
