"""Raw layer: dated category snapshots and search documents assembled from landed pages.

A search is one (date, area_id, category_id). Its results land as pages of 40
at offsets 0, 40, 80, ...; a page may land several times (retries, copies,
late deliveries). For each offset only the latest landing counts. A search
whose used landings are all good becomes one document; otherwise it is set
aside and reported by ``failed_fetches``.

Scale: page bodies cross the network once, by search key. The pick per offset,
the verdict per search and document assembly all work on that partitioning and
on one sort. A search is bounded by its offsets (250 at the default request
plan), so no group grows with the data, even for a hot leaf.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.dates import iso_day
from marketlens.operators.rows import settled
from marketlens.operators.taxonomy import json_objects

SEARCH_KEY = ["date", "area_id", "category_id"]
# Bodies and results above this size are read as text, since a variant may not hold them.
LARGE_BYTES = 64 << 20
ANY_LENGTH = {"maxStringLen": str((1 << 31) - 1)}
_DAY_IN_KEY = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def raw_categories(snapshots: DataFrame) -> DataFrame:
    """One dated snapshot per day: the latest-landed .json object whose key names that day.

    Ties on landing time go to the greatest key. ``categories`` holds each root
    node's JSON text in document order.
    """
    key_name = F.element_at(F.split("object_key", "/"), -1)
    day = iso_day(F.regexp_extract(key_name, _DAY_IN_KEY, 1))
    doc = F.from_json("body", schemas.CATEGORY_DOCUMENT)
    return (json_objects(snapshots)
            .select(day.alias("date"), "landed_at", "object_key", "body")
            .where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.max_by("body", F.struct("landed_at", "object_key")).alias("body"))
            .select("date", doc.getField("categories").alias("categories")))


def _is_large(text: Column) -> Column:
    return F.octet_length(text) > LARGE_BYTES


def _variant(text: Column) -> Column:
    """JSON text as a variant; null if it is no JSON, or too large."""
    return F.try_parse_json(F.when(~_is_large(text), text))


def result(text: Column) -> Column:
    """A result's JSON text as a struct (element variant, text string).

    A variant holds up to 128 MiB. For a large result ``text`` keeps the whole, and ``element`` is
    the same without its very long texts, so that it still tells which keys there are.
    """
    long_text = f'[^"\\\\]{{{LARGE_BYTES >> 10},}}+'
    cut = F.regexp_replace(F.when(_is_large(text), text), long_text, "")
    return F.struct(F.coalesce(_variant(text), F.try_parse_json(cut)).alias("element"),
                    F.when(_is_large(text), text).alias("text"))


def search_body(body: Column, parsed: Column) -> Column:
    """A search's body as a struct (day, results), ``parsed`` being its variant.

    ``day`` is the date written in it; ``results`` is null unless it is a JSON object with a
    search_objects array. A large body is read by these two fields only.
    """
    large = F.from_json(F.when(_is_large(body), body),
                        "date string, search_objects array<string>, _corrupt_record string", ANY_LENGTH)
    whole = F.when(large["_corrupt_record"].isNull(), large["search_objects"])
    results = F.transform(F.try_variant_get(parsed, "$.search_objects", "array<variant>"),
                          lambda e: F.struct(e.alias("element"), F.lit(None).cast("string").alias("text")))
    # A null among the results of a large body comes as a null text.
    texts = F.transform(whole, lambda text: result(F.coalesce(text, F.lit("null"))))
    return F.struct(iso_day(F.coalesce(F.try_variant_get(parsed, "$.date", "string"), large["date"])).alias("day"),
                    F.coalesce(results, texts).alias("results"))


def envelope_day(body: Column) -> Column:
    """The listing day of an envelope: the 'date' written in its body."""
    return search_body(body, _variant(body))["day"]


def envelopes_without(envelopes: DataFrame, unwanted: Callable[[Column], Column], suspect: Column) -> DataFrame:
    """Envelopes without the results whose JSON text is ``unwanted``; a body that has none stays unchanged.

    Only ``suspect`` bodies are parsed. Each step is computed once per body.
    """
    body = F.when(suspect, F.col("body"))
    read = settled(envelopes.withColumn("read", search_body(body, _variant(body))))
    texts = settled(read.withColumn("texts", F.transform("read.results", result_json)))
    kept = settled(texts.withColumn("kept", F.filter("texts", lambda text: ~unwanted(text))))
    rest = F.concat(F.lit('{"search_objects":['), F.array_join("kept", ","), F.lit("]"),
                    F.coalesce(F.concat(F.lit(',"date":"'), F.col("read.day").cast("string"), F.lit('"')), F.lit("")),
                    F.lit("}"))
    return (kept.withColumn("body", F.when(F.size("kept") < F.size("texts"), rest).otherwise(F.col("body")))
            .select(*envelopes.columns))


def _page_results() -> Column:
    """The results of a good landing (status 200, a JSON object with a search_objects array), else null."""
    return F.when(F.col("status") == 200, search_body(F.col("body"), _variant(F.col("body")))["results"])


def used_landings(pages: DataFrame) -> DataFrame:
    """The landing used for each offset of each search, parsed, with the search's verdict.

    Columns: the search key, start, status, ``objects`` (an array of ``result`` structs, null for a bad
    landing), ``good`` and ``search_ok`` (every used landing of the search is good).
    """
    latest = Window.partitionBy(*SEARCH_KEY, "start").orderBy(
        F.col("fetched_at").desc(), F.col("page_id").desc())
    per_search = Window.partitionBy(*SEARCH_KEY)
    return (pages.select(*SEARCH_KEY, "start", "fetched_at", "page_id", "status", "body")
            .repartition(*SEARCH_KEY)
            .withColumn("place", F.row_number().over(latest)).where("place = 1")
            .select(*SEARCH_KEY, "start", "status", _page_results().alias("objects"))
            .withColumn("good", F.col("objects").isNotNull())
            .withColumn("search_ok", F.min(F.col("good").cast("int")).over(per_search) == 1))


def result_json(one: Column) -> Column:
    """The JSON text of a result."""
    return F.coalesce(one["text"], F.to_json(one["element"]))


def stamp_category(objects: Column, category_id: Column) -> Column:
    """Each result's JSON text with its top-level category_id set to the searched leaf; other keys stay as landed."""
    def stamp(one: Column) -> Column:
        fields = F.try_variant_get(one["element"], "$", "map<string,variant>")
        others = F.map_filter(fields, lambda k, v: k != F.lit("category_id"))
        # Of a repeated key the last value counts.
        appended = F.concat(F.regexp_replace(one["text"], r"\}\s*$", ""), F.lit(',"category_id":'),
                            category_id.cast("string"), F.lit("}"))
        return F.coalesce(appended, F.to_json(F.map_concat(
            others, F.create_map(F.lit("category_id"), category_id.cast("variant")))))
    return F.transform(objects, stamp)


def assemble_search_documents(pages: DataFrame) -> DataFrame:
    """One document per good search: results of its pages in offset order, leaf stamped.

    Empty pages add nothing, so a search may yield an empty array.
    """
    used = used_landings(pages).where("search_ok")
    return (used
            .groupBy(*SEARCH_KEY)
            .agg(F.array_sort(F.collect_list(F.struct(
                "start", stamp_category(F.col("objects"), F.col("category_id")).alias("objs"))))
                 .alias("pages"))
            .select(*SEARCH_KEY,
                    F.flatten(F.transform("pages", lambda p: p.getField("objs")))
                    .alias("search_objects")))


def _judged_landings(pages: DataFrame) -> DataFrame:
    """Each landing's keys, status and verdict; the body is judged where it is read and goes no further."""
    return pages.select(*SEARCH_KEY, "start", "fetched_at", "page_id", "status",
                        _page_results().isNull().alias("bad"))


def _latest_landing() -> Column:
    return F.max_by(F.struct("status", "bad"), F.struct("fetched_at", "page_id"))


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Searches lost to a bad used landing, with the number of bad offsets and the first one."""
    used = (_judged_landings(pages).groupBy(*SEARCH_KEY, "start").agg(_latest_landing().alias("used"))
            .select(*SEARCH_KEY, "start", "used.*"))
    bad = F.col("bad")
    first_bad = F.min(F.when(bad, F.struct("start", "status")))
    return (used.groupBy(*SEARCH_KEY)
            .agg(F.count_if(bad).alias("failed_pages"), first_bad.alias("first"))
            .where(F.col("failed_pages") > 0)
            .select(*SEARCH_KEY, "failed_pages",
                    F.col("first.start").alias("first_failed_start"),
                    F.col("first.status").alias("last_status")))


def search_completeness(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Per search, how many planned pages landed well, failed or never landed, and how many came unplanned.

    Plan and landings are stacked and grouped by offset, so neither side needs the other for a
    join, and a search found on one side only keeps its row. Offsets planned or landed several times count once; of an
    offset's landings the latest decides.
    """
    landed = _judged_landings(pages).withColumn("planned", F.lit(False))
    both = landed.unionByName(requests.select(*SEARCH_KEY, "start", F.lit(True).alias("planned")),
                              allowMissingColumns=True)
    offsets = (both.groupBy(*SEARCH_KEY, "start")
               .agg(F.bool_or("planned").alias("planned"), F.bool_or(~F.col("planned")).alias("landed"),
                    _latest_landing()["bad"].alias("bad")))
    planned, landed, bad = F.col("planned"), F.col("landed"), F.col("bad")
    state = (F.when(F.col("planned_pages") == 0, "unplanned")
             .when(~F.col("any_landed"), "never landed")
             .when(F.col("good_pages") == F.col("planned_pages"), "complete").otherwise("incomplete"))
    return (offsets.groupBy(*SEARCH_KEY)
            .agg(F.count_if(planned).alias("planned_pages"), F.count_if(planned & landed & ~bad).alias("good_pages"),
                 F.count_if(planned & landed & bad).alias("failed_pages"),
                 F.count_if(planned & ~landed).alias("missing_pages"),
                 F.count_if(~planned).alias("unplanned_pages"), F.bool_or(landed).alias("any_landed"))
            .withColumn("state", state).drop("any_landed"))


def spread_objects(objects: DataFrame) -> DataFrame:
    """Round-robin landed objects over the cluster when the scan is coarser than its parallelism.

    Raw JSON bodies are costly to parse relative to their size, and a file
    written as one large row group is read by a single task. Scans that
    already have enough splits (any large table) are left as they are.
    """
    try:
        target = objects.sparkSession.sparkContext.defaultParallelism
        splits = objects.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access plan the scan as it is
        return objects
    return objects.repartition(target) if splits < target else objects


def envelope_leaf() -> Column:
    """The searched leaf of an envelope: its key's file name."""
    leaf = F.regexp_extract(F.element_at(F.split("object_key", "/"), -1), r"^(-?[0-9]+)\.json$", 1)
    return F.nullif(leaf, F.lit("")).cast("long")


def _read_envelopes(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelopes as (area_id, object_key, category_id, day, objects, then ``keep``), each body parsed once."""
    parsed = spread_objects(envelopes).select(
        "area_id", "object_key", "body", *keep, _variant(F.col("body")).alias("v"))
    return (parsed.select("area_id", "object_key", *keep, search_body(F.col("body"), F.col("v")).alias("read"))
            .select("area_id", "object_key", envelope_leaf().alias("category_id"),
                    "read.day", F.col("read.results").alias("objects"), *keep))


def envelope_documents(envelopes: DataFrame) -> DataFrame:
    """Pre-assembled search documents as (date, area_id, category_id, object_key, objects).

    The date is the body's 'date'; the searched leaf is the key's file name.
    """
    return _read_envelopes(envelopes).select(
        F.col("day").alias("date"), "area_id", "category_id", "object_key", "objects")


def envelope_elements(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Result elements of envelopes as (date, area_id, search_category_id, element, text, then ``keep``).

    The document date travels inside the generated rows, so a filter on it is applied after
    the parse instead of being pushed below it (which would parse every body again for each
    predicate).
    """
    items = F.transform("objects", lambda one: F.struct(F.col("day").alias("date"), one["element"].alias("element"),
                                                        one["text"].alias("text")))
    return (_read_envelopes(envelopes, keep)
            .select("area_id", F.col("category_id").alias("search_category_id"), *keep, F.inline_outer(items))
            .where(F.col("element").isNotNull())
            .select("date", "area_id", "search_category_id", "element", "text", *keep))


def raw_listings(pages: DataFrame) -> DataFrame:
    """Search documents assembled from landed pages, with search_objects as JSON text."""
    return assemble_search_documents(pages)
