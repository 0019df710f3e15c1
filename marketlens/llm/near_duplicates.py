"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles. One hash per shingle fills
``BINS`` bins with their minimum (one permutation); an empty bin borrows from a filled one
picked by a hash of the bin and the attempt (optimal densification), the same for every
document. Four bins make a band, and documents that agree on a band share a bucket.

Pairs stay few on every input:

* Documents with equal sets form one class at once; only its smallest document goes on.
* Each bucket starts as a star: members are compared with one pivot. The pivot is the member
  that meets the most documents over all its buckets, so for a group of edited copies it is
  the text they all derive from.
* Buckets whose members still lie in several components get another star, around the best-met
  member outside the first pivot's component, until a round of stars adds no link.
* A star can miss a link between two members that both differ from the pivot. So at last the
  members of buckets that still hold several components meet once more, by their rarest shingles:
  of two sets with so much in common, the first few in order of rarity share one. Texts made from one
  template don't meet there, since what they share is frequent.

Every candidate is confirmed on the full sets. With 32 bands of 4, two sets with a
similarity of 0.85 miss every bucket with a probability below 1e-10, and two with 0.8 below 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.words import distinct_sorted, in_slices, mix, shingle_hashes, word_hashes
from marketlens.operators.joins import bounded_broadcast, materialize, materialize_compact

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 85
BINS = 128
ROWS_PER_BAND = 4
# Shingles are counted in this many cells, for an order of rarity that every task can hold.
FREQUENCY_CELLS = 1 << 18
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after the other, and each set's size."""
    return distinct_sorted(*shingle_hashes(*word_hashes(texts, lower=True), SHINGLE_WORDS))


def densify(minima: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row that has a filled one."""
    out = minima.copy()
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        donors = (mix(bins.astype(np.uint64), seed=attempt) % np.uint64(BINS)).astype(np.int64)
        found = filled[rows, donors]
        out[rows[found], bins[found]] = minima[rows[found], donors[found]]
        rows, bins = rows[~found], bins[~found]
    return out


def signatures(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of bins per set, from sorted set hashes laid one after the other."""
    owner = np.repeat(np.arange(len(counts)), counts)
    cell = owner * BINS + (values >> _BIN_SHIFT).astype(np.int64)
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]
    minima = np.zeros(len(counts) * BINS, np.uint64)
    filled = np.zeros(len(counts) * BINS, bool)
    minima[cell[first]], filled[cell[first]] = values[first], True
    return densify(minima.reshape(-1, BINS), filled.reshape(-1, BINS))


def band_hashes(bins: np.ndarray) -> np.ndarray:
    """One row of band hashes per row of bins."""
    bands = bins.reshape(len(bins), -1, ROWS_PER_BAND)
    out = np.zeros(bands.shape[:2], np.uint64)
    for row in range(ROWS_PER_BAND):
        out = mix(out ^ bands[:, :, row], seed=row)
    return mix(out + np.arange(out.shape[1], dtype=np.uint64))


def _sums(values: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    totals = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values, seed), out=totals[1:])
    ends = np.cumsum(counts)
    return (totals[ends] - totals[ends - counts]).view(np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, 1):
        values, counts = shingle_sets(batch.column(1))
        bins = signatures(values, counts)
        bands = band_hashes(bins)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * bands.shape[1]),
                                         pa.array(bands.view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts.astype(np.int64)), pa.array(_sums(values, counts, 1)),
             pa.array(_sums(values, counts, 2)), lists],
            names=["doc_id", "n_shingles", "key1", "key2", "bands"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, 1):
        values, counts = shingle_sets(batch.column(1))
        offsets = np.concatenate([[0], np.cumsum(counts)]) * 8
        sets = pa.Array.from_buffers(
            pa.large_binary(), len(counts),
            [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values)])
        yield pa.RecordBatch.from_arrays([batch.column(0), sets.cast(pa.binary())],
                                         names=["doc_id", "shingles"])


def _linked_batches(batches: Iterator[pa.RecordBatch],
                    min_similarity_pct: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, 2):
        keep = []
        for left, right in zip(batch.column(2), batch.column(3)):
            x = np.frombuffer(left.as_buffer(), np.uint64)
            y = np.frombuffer(right.as_buffer(), np.uint64)
            at = np.searchsorted(y, x)
            at[at == len(y)] = 0
            common = int(np.count_nonzero(y[at] == x))
            keep.append(100 * common >= min_similarity_pct * (len(x) + len(y) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _confirm(documents: DataFrame, pairs: DataFrame, min_similarity_pct: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = materialize_compact(pairs)
    ids = pairs.select(F.col("a").alias("doc_id")).distinct().union(pairs.select("b").distinct()).distinct()
    wanted = documents.join(bounded_broadcast(ids), "doc_id", "left_semi")
    sets = materialize(wanted.mapInArrow(_set_batches, "doc_id long, shingles binary"))
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b")
    linked = partial(_linked_batches, min_similarity_pct=min_similarity_pct)
    return materialize_compact(both.mapInArrow(linked, "a long, b long"))


def _pivot() -> Column:
    """The member that meets the most documents; ties go to the smallest doc_id."""
    return F.max(F.struct("met", (-F.col("doc_id")).alias("order"), "doc_id", "size", "component"))


def _star_pairs(members: DataFrame, min_similarity_pct: int,
                centers: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b) of each bucket's pivot with the members outside its component.

    The pivot is taken from ``centers``, by default all members. Pairs whose set sizes alone
    rule out a link are left out.
    """
    pivots = (centers or members).groupBy("band").agg(_pivot().alias("pivot"))
    return (members.join(pivots, "band")
            .where(F.col("component") != F.col("pivot.component"))
            .where(100 * F.least("size", "pivot.size")
                   >= min_similarity_pct * F.greatest("size", "pivot.size"))
            .select(F.least("doc_id", "pivot.doc_id").alias("a"),
                    F.greatest("doc_id", "pivot.doc_id").alias("b")).distinct())


def _frequency_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall into each cell, one row per filled cell."""
    totals = np.zeros(FREQUENCY_CELLS, np.int64)
    for batch in in_slices(batches, 1):
        totals += np.bincount(_cells(shingle_sets(batch.column(1))[0]), minlength=FREQUENCY_CELLS)
    filled = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], names=["cell", "n"])


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(FREQUENCY_CELLS)).astype(np.int64)


def _rare_batches(batches: Iterator[pa.RecordBatch], frequency: np.ndarray,
                  min_similarity_pct: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each text, with the greatest size of a linked text that is no longer.

    A linked text has so many of this text's shingles that the first that they share has few
    rarer ones before it; the later its place, the shorter the linked text must be.
    """
    for batch in in_slices(batches, 1):
        values, counts = shingle_sets(batch.column(1))
        owner = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((values, frequency[_cells(values)], owner))
        size = counts[owner]
        common = size - np.arange(len(values)) + np.repeat(np.cumsum(counts) - counts, counts)
        partner = np.minimum((100 + min_similarity_pct) * common // min_similarity_pct - size, size)
        kept = 100 * partner >= min_similarity_pct * size
        owner = pa.array(owner[kept])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(owner), batch.column(2).take(owner), pa.array(size[kept]),
             pa.array(values[order][kept].view(np.int64)), pa.array(common[kept]), pa.array(partner[kept])],
            names=["doc_id", "component", "size", "shingle", "common", "partner"])


def _rare_pairs(documents: DataFrame, members: DataFrame, min_similarity_pct: int) -> DataFrame:
    """Pairs (a, b) of members whose buckets hold several components, that share a rare shingle."""
    split = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band"))
    apart = materialize_compact(members.join(split, "band", "left_semi").select("doc_id", "component").distinct())
    texts = documents.join(bounded_broadcast(apart), "doc_id").select("doc_id", "text", "component")
    frequency = np.zeros(FREQUENCY_CELLS, np.int64)
    for cell, n in (texts.mapInArrow(_frequency_batches, "cell long, n long")
                    .groupBy("cell").agg(F.sum("n")).toLocalIterator()):
        frequency[cell] = n
    rare = materialize_compact(texts.mapInArrow(
        partial(_rare_batches, frequency=frequency, min_similarity_pct=min_similarity_pct),
        "doc_id long, component long, size long, shingle long, common long, partner long"))
    # Texts meet only where their sizes allow a link, so a frequent shingle brings few together.
    longer = rare.withColumn("class", F.explode(F.sequence(
        _size_class(F.ceil(min_similarity_pct * F.col("size") / 100)), _size_class(F.col("partner")))))
    # With another text of its size, a set must share a shingle among these.
    shorter = (rare.where(f"{100 + min_similarity_pct} * common >= {2 * min_similarity_pct} * size")
               .withColumn("class", _size_class(F.col("size"))))
    return shorter.alias("a").join(longer.alias("b"), F.expr(f"""
        a.shingle = b.shingle and a.class = b.class and a.component <> b.component
        and a.size <= b.partner and (a.size < b.size or a.doc_id < b.doc_id)
        and {100 + min_similarity_pct} * a.common >= {min_similarity_pct} * (a.size + b.size)
        and 100 * a.size >= {min_similarity_pct} * b.size""")).select(
            F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct()


def _size_class(size: Column) -> Column:
    """Sizes in steps of two percent."""
    return F.floor(50 * F.log(size)).cast("int")


def near_duplicates(documents: DataFrame, min_similarity_pct: int = MIN_SIMILARITY_PCT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document.

    ``component_id`` is the smallest doc_id reachable over links of ``min_similarity_pct``
    or more (the bands are made for 80 and up);
    ``kept`` marks that document. Texts are compared by words with A-Z lower-cased. A
    document with fewer than five words has its whole word sequence as one shingle; one
    without words or text has none, links with nothing and is kept. Every input row gives one
    row: rows that repeat a doc_id count as the same document, and a row without a doc_id
    takes the component of the documents with its shingles, if any. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(documents.mapInArrow(
        _sketch_batches,
        "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"))
    same_set = ["n_shingles", "key1", "key2"]
    classes = (sketches.where("n_shingles > 0").groupBy(*same_set)
               .agg(F.min("doc_id").alias("class_id")))
    members = (sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", F.col("n_shingles").alias("size"), F.explode("bands").alias("band")))
    crowded = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize_compact(members.join(crowded, "band"))
    met = shared.groupBy("doc_id").agg(F.sum("n").alias("met"))
    shared = materialize_compact(shared.drop("n").join(met, "doc_id"))

    links = _confirm(documents, _star_pairs(shared.withColumn("component", F.col("doc_id")),
                                         min_similarity_pct), min_similarity_pct)
    found = connected_components(links)
    tried = links.limit(0)
    while True:
        labelled = materialize_compact(
            shared.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
        centers = labelled.groupBy("band").agg(_pivot()["component"].alias("center"))
        outside = labelled.join(centers, "band").where("component <> center")
        pairs = materialize_compact(_star_pairs(labelled, min_similarity_pct, outside)
                                    .join(tried, ["a", "b"], "left_anti"))
        more = _confirm(documents, pairs, min_similarity_pct)
        if more.isEmpty():
            break
        links, tried = links.union(more), tried.union(pairs)
        found = connected_components(links)
    pairs = _rare_pairs(documents, labelled, min_similarity_pct).join(tried, ["a", "b"], "left_anti")
    more = _confirm(documents, pairs, min_similarity_pct)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    named = (classes.join(found, classes["class_id"] == found["node"], "left")
             .select(*same_set, F.coalesce("component", "class_id").alias("component")))
    return (sketches.join(named, same_set, "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
