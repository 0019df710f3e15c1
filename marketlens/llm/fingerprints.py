"""SimHash fingerprints of documents and search within a Hamming radius.

A document's terms are its five-word windows, weighted by how often they occur. Every bit of
a term's 128-bit hash votes for or against that bit of the fingerprint. Four bits share each
long counter, so the votes are 32 sums, taken in one generated loop over the terms; before a
counter can overflow, a long text's next part starts new ones.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shards import ordered_shards, with_shard

TERM_WORDS = 5
BITS = 128
MAX_VOTES = 65_535
WORD_GAP = r"[\x20\x09-\x0D]+"


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, high, low): one fingerprint of two longs per key from the column ``text``.

    Equal texts have equal fingerprints. A text with fewer than five words is one term; one
    without words, or a null one, has no votes and a fingerprint of zeros. When the rows are
    already spread by one of the keys, nothing is shuffled.
    """
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), WORD_GAP, -1), "")
    places = F.when(F.size("words") > 0, F.sequence(
        F.lit(0), F.greatest(F.size("words") - TERM_WORDS, F.lit(0))))
    hashes = F.transform(places, lambda at: F.xxhash64(
        *[F.get("words", at + i) for i in range(TERM_WORDS)]))
    # explode_outer, because for explode Spark adds a filter that would split texts again.
    terms = (texts.select(*keys, words.alias("words")).select(*keys, hashes.alias("hashes"))
             .select(*keys, F.posexplode_outer("hashes").alias("at", "h1")))
    hashed = terms.select(*keys, F.floor(F.col("at") / MAX_VOTES).alias("part"), "h1",
                          F.when(F.col("h1").isNotNull(), F.xxhash64("h1", F.lit(1))).alias("h2"))
    names = [f"{h}_{bit}" for h in ("h1", "h2") for bit in range(16)]
    lanes, pairs = F.lit(0x0001000100010001), F.lit(0x0000FFFF0000FFFF)
    parts = hashed.groupBy(*keys, "part").agg(F.count("h1").alias("terms"), *[
        F.sum(F.shiftright(name[:2], int(name[3:])).bitwiseAND(lanes)).alias(name) for name in names])
    counted = parts.groupBy(*keys).agg(
        F.sum("terms").alias("terms"),
        *[F.sum(F.col(name).bitwiseAND(pairs)).alias(f"{name}_0") for name in names],
        *[F.sum(F.shiftright(name, 16).bitwiseAND(pairs)).alias(f"{name}_16") for name in names])

    def half(name: str) -> Column:
        bits = []
        for bit in range(64):
            pair = F.col(f"{name}_{bit % 16}_{bit % 32 // 16 * 16}")
            votes = F.shiftrightunsigned(pair, 32) if bit >= 32 else pair.bitwiseAND(F.lit(0xFFFFFFFF))
            value = 1 << bit if bit < 63 else -(1 << 63)
            bits.append(F.when(2 * votes > F.col("terms"), F.lit(value).cast("long"))
                        .otherwise(F.lit(0).cast("long")))
        return reduce(Column.bitwiseOR, bits)

    # Texts without terms count no votes; their sums are null.
    return counted.select(*keys, F.coalesce(half("h1"), F.lit(0)).cast("long").alias("high"),
                          F.coalesce(half("h2"), F.lit(0)).cast("long").alias("low"))


def distance(high_a, low_a, high_b, low_b) -> Column:
    """Number of differing bits of two fingerprints."""
    return (F.bit_count(F.col(high_a).bitwiseXOR(F.col(high_b)))
            + F.bit_count(F.col(low_a).bitwiseXOR(F.col(low_b))))


def as_text(high: str, low: str) -> Column:
    """The fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in (high, low)]))


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = 3,
                  blocks: int = 6) -> DataFrame:
    """(query_id, doc_id, distance) for all stored fingerprints within ``radius`` of a query.

    Both tables have doc_id, high and low. The bits are cut into ``blocks``; fingerprints
    within the radius agree on at least ``blocks - radius`` of them. There is one table per
    choice of that many blocks, keyed by those bits, so no match is missed, and only rows
    with equal keys meet. A document doesn't match itself.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be less than the number of blocks")
    bounds = [BITS * i // blocks for i in range(blocks + 1)]

    def masks(choice: tuple[int, ...]) -> tuple[int, int]:
        mask = sum(((1 << (bounds[b + 1] - bounds[b])) - 1) << bounds[b] for b in choice)
        signed = [(part + (1 << 63)) % (1 << 64) - (1 << 63) for part in (mask >> 64, mask % (1 << 64))]
        return signed[0], signed[1]

    tables = F.array(*[F.struct(F.lit(i).alias("table"),
                                F.col("high").bitwiseAND(F.lit(m[0])).alias("key1"),
                                F.col("low").bitwiseAND(F.lit(m[1])).alias("key2"))
                       for i, m in enumerate(map(masks, combinations(range(blocks), blocks - radius)))])
    left = queries.select(F.col("doc_id").alias("query_id"), F.col("high").alias("high_q"),
                          F.col("low").alias("low_q"), F.inline(tables))
    right = stored.select("doc_id", "high", "low", F.inline(tables))
    return (left.join(right, ["table", "key1", "key2"])
            .where("query_id <> doc_id")
            .select("query_id", "doc_id", distance("high_q", "low_q", "high", "low").alias("distance"))
            .where(F.col("distance") <= radius).distinct())


def with_next(documents: DataFrame, shards: int) -> DataFrame:
    """(shard, doc_id, text, next_id, next_text): each document with the one after it by doc_id.

    The last is followed by the first; a single document follows itself. Documents are cut
    into shards in doc_id order, and the first of each is also sent to the shard before it,
    so every shard finds its successors by itself and texts are shuffled once.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    firsts = ordered_shards(documents, "doc_id", shards)
    heads = documents.sparkSession.createDataFrame(
        [(first, (i - 1) % len(firsts)) for i, first in enumerate(firsts)], "doc_id long, before int")
    placed = with_shard(documents, "doc_id", firsts).join(F.broadcast(heads), "doc_id", "left")
    copies = F.array(F.struct(F.col("shard").alias("shard"), F.lit(0).alias("copy")),
                     F.struct(F.col("before").alias("shard"), F.lit(1).alias("copy")))
    rows = placed.select("doc_id", "text", F.inline(F.filter(copies, lambda c: c["shard"].isNotNull())))
    order = Window.partitionBy("shard").orderBy("copy", "doc_id")
    return (rows.select("shard", "doc_id", "text", "copy", F.lead("doc_id").over(order).alias("next_id"),
                        F.lead("text").over(order).alias("next_text"))
            .where("copy = 0").drop("copy"))


def fingerprint_report(documents: DataFrame, shards: int | None = None) -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one.

    The edited text keeps a document's first half and takes the rest from the start of the
    next document. Per document: code points, digest of the edited text, both fingerprints,
    and the share of equal bits with the edited text and with the next document.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    texts = (with_next(documents, shards or 4 * parts)
             .select("shard", "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"),
                     "text", edited.alias("edited")))
    variants = texts.select("shard", "doc_id", "next_id", "n_chars", F.inline(F.array(
        F.struct(F.lit(0).alias("variant"), F.lit("").alias("digest"), F.col("text").alias("text")),
        F.struct(F.lit(1).alias("variant"), F.sha2(F.col("edited").cast("binary"), 256).alias("digest"),
                 F.col("edited").alias("text")))))
    keys = ["shard", "doc_id", "next_id", "n_chars", "variant", "digest"]
    found = fingerprints(variants, keys)

    def pick(name: str, variant: int) -> Column:
        return F.max(F.when(F.col("variant") == variant, F.col(name)))

    def likeness(other: str) -> Column:
        return 1 - distance("high", "low", f"{other}_high", f"{other}_low") / BITS

    both = found.groupBy("shard", "doc_id", "next_id", "n_chars").agg(
        pick("digest", 1).alias("edited_sha256"), pick("high", 0).alias("high"),
        pick("low", 0).alias("low"), pick("high", 1).alias("edited_high"),
        pick("low", 1).alias("edited_low")).drop("shard")
    following = found.where("variant = 0").select(
        F.col("doc_id").alias("next_id"), F.col("high").alias("next_high"), F.col("low").alias("next_low"))
    return both.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text("high", "low").alias("fingerprint"),
        as_text("edited_high", "edited_low").alias("edited_fingerprint"),
        likeness("edited").alias("near_edited"), likeness("next").alias("near_next"))
