"""Remove passages that repeat earlier text, found by recompression.

Recompression shortens a text in rounds: equal neighbours (runs) and neighbours that a hash puts
into a left and a right class (pairs) become one symbol. A symbol's name is the hash of its words,
so all tasks name alike without a dictionary, and equal passages get equal symbols inside; only
symbols near their ends depend on what stands around them.

For each border between symbols the words that decided that it still stands are known. Each
window of words picks a border of the last round whose deciding words lie within it (of an
earlier round if there is none), by the least hash, so equal windows pick alike. Neighbouring windows with the same pick form a segment, keyed by the hash of
the deciding words. Then

1. segments whose key occurs once in the whole corpus hold no repeats and go no further;
2. of segments with equal words, all but the earliest are repeats as a whole;
3. the others are compared window by window.

Steps 1 and 2 take one exchange of about one row for six words. Repeats within a batch are
settled before it, and hot keys are spread over salts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.salting import join_counted
from marketlens.llm.tables import stored
from marketlens.llm.words import in_slices, mix, word_hashes

WINDOW_WORDS = 20
# After three rounds the deciding words are 6 to 12 of 20: few texts share them by chance, and
# nearly every window holds some.
ROUNDS = 3
_BASE = 0x9FB21C651E98DF25
_START_BITS = 32
# More segments of one batch with the same key than this are spread over salts.
CROWD = 64
SALTS = 256


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class SpanHasher:
    """Hashes of word spans in constant time each, from running sums."""

    def __init__(self, words: np.ndarray, seed: int):
        size = 1 << int(len(words)).bit_length()
        self._inverses = _powers(pow(_BASE, -1, 1 << 64), size)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words, seed) * _powers(_BASE, size)[:len(words)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def segments(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(first window, last window, start and end of the deciding words) of each segment.

    ``words`` holds the word hashes of all texts, one after the other, ``counts`` their numbers.
    """
    ends = np.cumsum(counts)
    whole = np.maximum(counts - width + 1, 0)
    windows = np.repeat(ends - counts - np.cumsum(whole) + whole, whole) + np.arange(whole.sum())
    name = SpanHasher(words, seed=1)
    # A window without a decided border (one word over and over) is decided by all its words.
    low, high, open_ = windows.copy(), windows + width, np.arange(len(windows))
    for starts, stops in reversed(_decided_spans(name, ends, width)):
        at = windows[open_]
        first = np.searchsorted(starts, at)
        fitting = np.searchsorted(stops, at + width, side="right") - first
        pick = _least(name(starts, stops), first, fitting)
        found = fitting > 0
        low[open_[found]], high[open_[found]] = starts[pick[found]], stops[pick[found]]
        open_ = open_[~found]
    return _runs(windows, low, high, ends)


def _decided_spans(name: SpanHasher, ends: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per round, the spans of words that decide that a border still stands; both ends ascend."""
    border = np.arange(ends[-1] + 1 if len(ends) else 1)
    at_edge = np.zeros(len(border), bool)
    at_edge[0] = at_edge[ends] = True
    left, right, decided = border, border, np.ones(len(border), bool)
    spans = []
    for level in range(ROUNDS):
        names = name(border[:-1], border[1:])
        side = mix(names, seed=level) >> np.uint64(63) == 0
        merged = (names[:-1] == names[1:]) | (side[:-1] & ~side[1:])
        stays = np.ones(len(border), bool)
        stays[1:-1] = ~merged | at_edge[1:-1]
        # A border's fate hangs on the symbols beside it, and so on the words that decided theirs.
        inner = decided[:-2] & decided[1:-1] & decided[2:] & ~at_edge[1:-1]
        decided = np.concatenate([[False], inner, [False]])[:len(border)][stays]
        left = np.concatenate([left[:1], left[:-1]])[stays]
        right = np.concatenate([right[1:], right[-1:]])[stays]
        border, at_edge = border[stays], at_edge[stays]
        fits = decided & (right - left <= width)
        spans.append((left[fits], right[fits]))
    return spans


def _least(ranks: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The position of the smallest of ``count`` ranks from ``first`` on, for each pair of these."""
    pick = first.copy()
    for step in range(1, int(count.max(initial=0))):
        more = np.flatnonzero(count > step)
        better = more[ranks[first[more] + step] < ranks[pick[more]]]
        pick[better] = first[better] + step
    return pick


def _runs(windows: np.ndarray, low: np.ndarray, high: np.ndarray,
          ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring windows of one text with the same deciding words, as one row each."""
    if not len(windows):
        return windows, windows, low, high
    opens = np.ones(len(windows), bool)
    opens[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1]) | (windows[1:] != windows[:-1] + 1)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(windows)) - 1
    return windows[first], windows[last], low[first], high[first]


def _segment_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """One row per segment; ``salt`` is null where a batch has the same segment earlier.

    Segments with the same key meet under salt 0. Where a batch has many of them, all but two get
    another salt: the two tell that the key is shared.
    """
    for batch in in_slices(batches, 2):
        words, counts = word_hashes(batch.column(2))
        first, last, low, high = segments(words, counts, width)
        ends = np.cumsum(counts)
        text = np.searchsorted(ends, first, side="right")
        ids, tags = (batch.column(i).to_numpy()[text] for i in (0, 1))
        anchor = SpanHasher(words, seed=2)(low, high).view(np.int64)
        segment = SpanHasher(words, seed=3)(first, last + width).view(np.int64)
        place = tags + first - (ends - counts)[text]
        order = np.lexsort((place, ids, segment, anchor))
        # Equal documents count as one.
        same = (np.diff(place[order]) == 0) & (np.diff(ids[order]) == 0)
        order = np.delete(order, np.flatnonzero(same) + 1)
        anchor, segment, ids, place = anchor[order], segment[order], ids[order], place[order]
        new_key, new = np.ones((2, len(order)), bool)
        new_key[1:] = anchor[1:] != anchor[:-1]
        new[1:] = new_key[1:] | (segment[1:] != segment[:-1])
        # Numbers of the segments with the same key, from 0.
        key, met = np.cumsum(new_key) - 1, np.cumsum(new)
        nth = met - met[new_key][key]
        many = np.bincount(key, weights=new)[key] > CROWD
        salt = np.where(many & (nth > 1), 1 + (segment & (SALTS - 1)), 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(segment), pa.array(ids), pa.array(place),
             pa.array((last - first + 1)[order].astype(np.int32)), pa.array(salt.astype(np.int32), mask=~new)],
            names=["anchor", "segment", "doc_id", "place", "windows", "salt"])


def _window_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """One row per window of the segments listed beside each text."""
    for batch in in_slices(batches, 2):
        words, counts = word_hashes(batch.column(2))
        lists = batch.column(3)
        parts = lists.flatten()
        text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        anchors, places, sizes = (parts.field(i).to_numpy() for i in range(3))
        each = np.repeat(np.arange(len(parts)), sizes)
        offset = np.arange(len(each)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = places[each] + offset
        start = (place & ((1 << _START_BITS) - 1)) + (np.cumsum(counts) - counts)[text[each]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors[each]), pa.array(SpanHasher(words, seed=3)(start, start + width).view(np.int64)),
             pa.array(batch.column(0).to_numpy()[text[each]]), pa.array(place)],
            names=["anchor", "segment", "doc_id", "place"])


def _kept_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words in its spans (start, number of words)."""
    for batch in in_slices(batches, 1):
        totals, removed, kept = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            drop = np.zeros(len(words) + 1, np.int64)
            parts = spans.values
            if parts is not None and len(parts):
                starts = parts.field(0).to_numpy()
                np.add.at(drop, starts, 1)
                np.add.at(drop, starts + parts.field(1).to_numpy(), -1)
            stays = np.cumsum(drop[:-1]) == 0
            totals.append(len(words))
            removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays)]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each document without passages that stand earlier.

    A word goes when some ``width`` consecutive words around it, exactly alike, also start
    earlier: in a document with a smaller doc_id, or further up in the same one. ``text`` joins the words that stay by one space. A null or empty text has no
    words. Every row gives one row. Rows without a doc_id come before all others; rows that
    share a doc_id are told apart, and ordered, by a hash of their texts, and equal rows count
    as one document. Other columns are ignored.
    """
    tag = F.shiftleft(F.xxhash64("text").bitwiseAND(F.lit((1 << 31) - 1)), _START_BITS)
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                             tag.alias("tag"), "text")
    places = texts.mapInArrow(
        partial(_segment_batches, width=width),
        "anchor long, segment long, doc_id long, place long, windows int, salt int")
    # A segment that its own batch has earlier is settled and meets no others.
    keys = ["anchor", "salt", "apart"]
    places = places.withColumn("apart", F.when(F.col("salt").isNull(), F.col("place"))).repartition(*keys)
    alike = Window.partitionBy(*keys, "segment").orderBy("doc_id", "place")
    found = (places.withColumn("repeats", F.col("salt").isNull() | (F.rank().over(alike) > 1))
             .withColumn("contents", F.count_if(~F.col("repeats")).over(Window.partitionBy(*keys)))
             .where("repeats or contents > 1 or salt > 0"))
    found = stored(found.select("anchor", "doc_id", "place", "windows", "repeats"), "repeats")
    whole = found.where("repeats").select("doc_id", "place", "windows")

    in_text = [F.col("doc_id"), _tag().alias("tag")]
    listed = (found.where("not repeats").groupBy(*in_text)
              .agg(F.collect_set(F.struct("anchor", "place", "windows")).alias("parts")))
    windows = stored(texts.dropDuplicates(["doc_id", "tag"]).join(listed, ["doc_id", "tag"])
                     .select("doc_id", "tag", "text", "parts")
                     .mapInArrow(partial(_window_batches, width=width),
                                 "anchor long, segment long, doc_id long, place long"), "repeats")
    earliest = stored(windows.groupBy("anchor", "segment").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1"), "repeats")
    single = (join_counted(windows, earliest, ["anchor", "segment"], "place")
              .where(F.struct("doc_id", "place") > F.col("first"))
              .select("doc_id", "place", F.lit(1).alias("windows")))

    start = F.col("place").bitwiseAND(F.lit((1 << _START_BITS) - 1))
    spans = whole.union(single).groupBy(*in_text).agg(
        F.collect_set(F.struct(start.alias("start"), (F.col("windows") + width - 1).alias("words")))
        .alias("spans"))
    kept = (texts.join(spans, ["doc_id", "tag"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_kept_batches, "doc_id long, n_words long, n_removed long, text string"))
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def _tag() -> Column:
    return F.shiftleft(F.shiftright("place", _START_BITS), _START_BITS)
