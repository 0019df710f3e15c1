"""Mix targets, piece ids and fingerprint bits against plain Python and the libraries behind them.

The texts are made up for the tests.
"""

from __future__ import annotations

import os
import re
import struct

import pytest
import sentencepiece
import xxhash
from marketlens.llm.source_mix import source_targets


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share all words by the weights 5, 2, 1 in turn; what exceeds three times a source goes round again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    out, left = {}, float(sum(sizes.values()))
    while weights:
        level = left / sum(weights.values())
        full = [name for name in weights if level * weights[name] > 3 * sizes[name]]
        for name in full or list(weights):
            out[name] = 3.0 * sizes[name] if full else level * weights[name]
            del weights[name]
        left = sum(sizes.values()) - sum(out.values())
    return out


@pytest.mark.parametrize("sizes", [
    {"b": 100, "a": 900, "é": 400, None: 50, "Z": 10}, {"a": 10, "b": 10}, {"x": 1, "y": 1, "z": 1000, None: 3},
    {None: 7}, {"a": 0, "b": 5}])
def test_sources_get_their_weighted_share(spark, sizes):
    # Each source's words come in two documents.
    table = spark.createDataFrame([(s, part) for s, n in sizes.items() for part in (n // 2, n - n // 2)],
                                  "source string, size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(targets(sizes))


def _hash(values: list[bytes]) -> int:
    seed = 42
    for value in values:
        seed = xxhash.xxh64(value, seed=seed).intdigest()
    return seed
