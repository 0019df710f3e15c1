"""Word and shingle hashes of whole Arrow batches, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, unless the caller says otherwise. All functions work on the batch's byte buffer at once, so no Python code
runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 1 << 20
# Odd weights by a word's place in its shingle.
_PLACE = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(64)], dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_MULTIPLIER, _BLOCK_BYTES)
_INVERSES = _powers(pow(_MULTIPLIER, -1, 1 << 64), _BLOCK_BYTES)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit finalizer, so that equal outputs mean equal inputs."""
    v = values + np.uint64((seed * _MULTIPLIER + 0x632BE59BD9B4E019) % (1 << 64))
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def in_slices(batches: Iterator[pa.RecordBatch], column: int,
              max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that work arrays stay small.

    A slice holds up to ``max_bytes`` of the string or binary ``column``, or one longer value.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
        start, before = 0, 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start, before = stop, int(ends[stop - 1])


def _byte_table(lower: bool) -> np.ndarray:
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[65:91] += 32
    return table


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 table: np.ndarray) -> np.ndarray:
    """Polynomial hashes modulo 2**64 of byte spans that lie in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = int(np.searchsorted(ends, first + _BLOCK_BYTES, side="right"))
        if stop <= at:  # one span longer than a block: fold it block by block
            value = np.uint64(0)
            for left in range(int(first), int(ends[at]), _BLOCK_BYTES):
                part = table[data[left:min(left + _BLOCK_BYTES, int(ends[at]))]]
                value = mix(value + (part * _POWERS[:len(part)]).sum(dtype=np.uint64)[None])[0]
            out[at] = value
            at += 1
            continue
        block = table[data[first:ends[stop - 1]]]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(block * _POWERS[:len(block)], out=sums[1:])
        s, e = starts[at:stop] - first, ends[at:stop] - first
        out[at:stop] = (sums[e] - sums[s]) * _INVERSES[s]
        at = stop
    return mix(out)


def _not_blank(data: np.ndarray) -> np.ndarray:
    return (data != 32) & ((data < 9) | (data > 13))


def word_hashes(texts: pa.Array, lower: bool = False,
                in_word: Callable[[np.ndarray], np.ndarray] = _not_blank) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, number of words of each text). A null text has none.

    A word is a run of bytes for which ``in_word`` is true, by default all but white space.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    if texts.buffers()[2] is None:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    bounds = offsets - offsets[0]
    filled = in_word(data)
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = filled[edges]
    stops = filled.copy()
    stops[:-1] &= ~filled[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    stops[last] = filled[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    counts = np.diff(np.searchsorted(starts, bounds))
    return _span_hashes(data, starts, ends, _byte_table(lower)), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray,
                   width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every ``width``-word window in order, number of windows of each text).

    A text with fewer words, but at least one, has its whole word sequence as its only window.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.cumsum(sizes) - sizes
    first = np.repeat(starts - offsets, sizes) + np.arange(int(sizes.sum()))
    owner_end = np.repeat(ends, sizes)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.zeros(len(first), np.uint64)
    for place in range(width):
        inside = first + place < owner_end
        out += np.where(inside, padded[first + place] * _PLACE[place], np.uint64(place))
    return mix(out, seed=width), sizes


def distinct_sorted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted, repeats removed, and the number left per text."""
    values = values.copy()
    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        values[start:end].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[(ends - counts)[counts > 0]] = True
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept_before[ends] - kept_before[ends - counts]
