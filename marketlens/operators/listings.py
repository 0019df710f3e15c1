"""Bronze listings: one typed row per listing sighting, from wrapped or flat results.

A result element carries ``id`` (and in envelopes ``category_id``) at its top
level. Its body B is the ``content`` value when that key is present, else the
element itself. Key presence, never value, decides: a null under ``content``
does not fall back to the top level, and a present ``"description": null``
does not fall back to ``storytelling``. Elements are parsed once into
variants; every field is a typed ``try_variant_get`` on that value.

Bronze rows are a projection of exploded documents. The only shuffles are
the one exchange of pages by search key in ``ingest.used_landings`` and, for a
coarse envelope scan, a round-robin spread before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import calendar_date_prefix
from marketlens.operators.ingest import (ANY_LENGTH, SEARCH_KEY, envelope_elements, result, result_json,
                                         stamp_category, used_landings)
from marketlens.operators.marts import exact_mean
from marketlens.operators.rows import settled

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _present(v: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even if its value is JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _number(v: Column, path: str) -> Column:
    """The value as a double when it is a JSON number; text, booleans and objects give null."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    is_number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, path, "double"))


def _envelope_results(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return envelope_elements(envelopes, keep).withColumn(
        "category_id", F.try_variant_get("element", "$.category_id", "bigint"))


def _page_results(pages: DataFrame) -> DataFrame:
    return (used_landings(pages).where("search_ok")
            .select(*SEARCH_KEY, F.inline("objects"))
            .select("date", "area_id", F.col("category_id").alias("search_category_id"),
                    "element", "text", "category_id"))


def search_elements(pages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Every result element of every search document, as (date, area_id, search_category_id,
    category_id, element, text), the last two as ``ingest.result`` gives them.

    Envelopes are taken as landed; page results come from good searches only,
    and their category_id is the searched leaf.
    """
    return _envelope_results(envelopes).unionByName(_page_results(pages))


def stamped_results(pages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Every result that ``search_elements`` gives, as (date, text): its whole JSON text, leaf stamped."""
    from_pages = used_landings(pages).where("search_ok").select(
        "date", F.explode(stamp_category(F.col("objects"), F.col("category_id"))).alias("text"))
    return envelope_elements(envelopes).select(
        "date", result_json(F.struct("element", "text")).alias("text")).unionByName(from_pages)


def document_elements(documents: DataFrame) -> DataFrame:
    """Elements of stored search documents (search_objects as JSON text), leaf already stamped."""
    return (documents
            .select("date", "area_id", F.col("category_id").alias("search_category_id"),
                    F.explode("search_objects").alias("text"))
            .select("date", "area_id", "search_category_id", result(F.col("text")).alias("result"))
            .select("date", "area_id", "search_category_id", "result.*")
            .withColumn("category_id", F.try_variant_get("element", "$.category_id", "bigint")))


def listing_body(element: Column) -> Column:
    """The listing body: ``content`` when that key exists, else the element itself."""
    return F.when(_present(element, "$.content"),
                  F.try_variant_get(element, "$.content", "variant")).otherwise(element)


# Texts of a result that is too large for a variant.
_LISTING_TEXTS = ("user struct<id string>, creation_date string, currency string, title string, description string, "
                  "storytelling string, web_slug string, "
                  "location struct<country_code string, city string, postal_code string>")


def normalize_listings(elements: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bronze rows from result elements (columns of ``schemas.BRONZE_PRODUCTS``, then ``keep``).

    A missing key gives null. With ``strict`` the job fails instead on the first
    element that ``quarantine_reasons`` would report.
    """
    large = F.from_json("text", f"id string, content struct<{_LISTING_TEXTS}>, {_LISTING_TEXTS}", ANY_LENGTH)
    with_body = elements.select("date", "category_id", "element", "text", *keep, large.alias("large"),
                                listing_body(F.col("element")).alias("b"))
    b = F.col("b")
    wrapped = _present(F.col("element"), "$.content")

    def text(path: str) -> Column:
        whole = F.when(wrapped, F.col(f"large.content.{path}")).otherwise(F.col(f"large.{path}"))
        return F.when(F.col("text").isNull(), _text(b, f"$.{path}")).otherwise(whole)

    product_id = F.when(F.col("text").isNull(), _text(F.col("element"), "$.id")).otherwise(F.col("large.id"))
    if strict:
        reasons = _problems(b)
        failure = F.raise_error(F.concat(F.lit("invalid listing "), F.coalesce(product_id, F.lit("?")),
                                         F.lit(": "), F.array_join(reasons, ", ")))
        product_id = F.coalesce(F.when(F.size(reasons) > 0, failure).cast("string"), product_id)
    description = F.when(_present(b, "$.description"), text("description")).otherwise(text("storytelling"))
    return with_body.select(
        "date",
        product_id.alias("product_id"),
        "category_id",
        text("user.id").alias("user_id"),
        text("creation_date").alias("created_at"),
        _number(b, "$.price").alias("price"),
        text("currency").alias("currency"),
        text("title").alias("title"),
        description.alias("description"),
        text("web_slug").alias("web_slug"),
        text("location.country_code").alias("country_code"),
        text("location.city").alias("city"),
        text("location.postal_code").alias("postal_code"),
        *keep)


def bronze_products(pages: DataFrame, envelopes: DataFrame, strict: bool = False) -> DataFrame:
    """Bronze listing sightings from every landed search document; repeats stay."""
    return normalize_listings(search_elements(pages, envelopes), strict=strict)


_REQUIRED_PATHS = ["creation_date", "price", "currency", "title", "web_slug", "location", "user.id"]
_LOCATION_PATHS = ["location.country_code", "location.city", "location.postal_code"]


def _problems(b: Column) -> Column:
    """The validation problems of one listing body, as an array of reason texts."""
    checks = [F.when(~_present(b, f"$.{p}"), F.lit(f"missing:{p}")) for p in _REQUIRED_PATHS]
    has_location = _present(b, "$.location")
    checks += [F.when(has_location & ~_present(b, f"$.{p}"), F.lit(f"missing:{p}"))
               for p in _LOCATION_PATHS]
    created = _text(b, "$.creation_date")
    checks.append(F.when(_present(b, "$.creation_date") & calendar_date_prefix(created).isNull(),
                         F.lit("bad_date:creation_date")))
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def quarantine_reasons(elements: DataFrame) -> DataFrame:
    """One row per element occurrence and problem: a missing required path or an unreadable date.

    A path is missing when its key is absent (a present null is not missing).
    The creation date is bad when present but the text before its first 'T'
    is not a valid yyyy-mm-dd date; a number is bad.
    """
    # Every check reads the body, which is found once per element.
    bodies = settled(elements.select("date", "area_id", F.col("search_category_id").alias("category_id"),
                                     _text(F.col("element"), "$.id").alias("product_id"),
                                     listing_body(F.col("element")).alias("b")))
    checked = settled(bodies.select("date", "area_id", "category_id", "product_id",
                                    _problems(F.col("b")).alias("reasons")))
    return checked.select("date", "area_id", "category_id", "product_id", F.explode("reasons").alias("reason"))


def listing_quarantine(pages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Validation problems of every landed listing sighting."""
    return quarantine_reasons(search_elements(pages, envelopes))


def listing_quality_report(bronze: DataFrame) -> DataFrame:
    """Daily data-quality counts over bronze sightings."""
    bad_created = calendar_date_prefix(F.col("created_at")).isNull()
    return (bronze.groupBy("date")
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.count_distinct("product_id").alias("listings"),
                 F.count_if(F.col("city").isNull()).alias("null_city"),
                 F.count_if(F.col("postal_code").isNull()).alias("null_postal_code"),
                 F.count_if(F.col("price").isNull()).alias("null_price"),
                 F.count_if(bad_created).alias("bad_created_at"))
            .select("date", "sightings", "listings",
                    (F.col("sightings") - F.col("listings")).alias("same_day_repeats"),
                    "null_city", "null_postal_code", "null_price", "bad_created_at"))


def landed_that_day(landed_at: Column) -> Column:
    """Whether something landed before the day after its ``date`` began, in UTC."""
    return F.unix_micros(landed_at) < (F.unix_date("date").cast("long") + 1) * 86_400_000_000


def figure_restatements(pages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Sightings and mean price per day and leaf, as known at the end of that day and as known now.

    A page that landed later is unknown at first, and may have replaced a good or a bad landing; so
    searches are judged once for each view. Envelopes stand alone and are read once. Results
    without a readable day are left out.
    """
    on_time = pages.where(landed_that_day(F.col("fetched_at")))
    views = [normalize_listings(_page_results(landed)).select(
        "date", "category_id", "price", F.lit(first).alias("first"), F.lit(not first).alias("final"))
        for landed, first in ((on_time, True), (pages, False))]
    alone = normalize_listings(_envelope_results(envelopes, ("landed_at",)), keep=("landed_at",)).select(
        "date", "category_id", "price", landed_that_day(F.col("landed_at")).alias("first"), F.lit(True).alias("final"))
    rows = alone.unionByName(views[0]).unionByName(views[1]).where("date is not null")
    return rows.groupBy("date", "category_id").agg(
        F.count_if("first").alias("first_sightings"), F.count_if("final").alias("final_sightings"),
        exact_mean(F.when(F.col("first"), F.col("price"))).alias("first_price_mean"),
        exact_mean(F.when(F.col("final"), F.col("price"))).alias("final_price_mean"))
