"""Group spelling variants of words that differ by one letter, with bit-sliced position indexes.

Two words that differ by one inserted, deleted or replaced letter agree on their first or on
their last half. So words meet in blocks that share such a half, and a block's words are indexed
by bits: for each position and letter, one bit per word tells whether the word has that letter
there. Reading a query word letter by letter, a few word-parallel operations keep the set of
indexed words that agree so far, and the sets that agree but for one letter replaced, one more or
one less, the last two by looking one position further on or back.

Indexed words lie in order of their counts, so the first bit of a result is the most frequent near
word. A task gives one row per query word, never pairs. Large blocks are cut into a grid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import bounded_broadcast, materialize

MIN_LETTERS = 7
MIN_COUNT = 2
# A word is a variant of a near one that is at least this many times as frequent.
FORM_RATIO = 10
# About one letter is taken out of every so many runs.
DELETION_EVERY = 31
TILE_WORDS = 2048
_LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def misspelt_words(documents: DataFrame) -> DataFrame:
    """(word, n): lower-cased runs of letters, some with one letter left out, and their counts.

    Which letter of which run is left out follows from a checksum of the doc_id and the run.
    Words with fewer than ``MIN_LETTERS`` letters or ``MIN_COUNT`` occurrences are left out.
    """
    runs = F.regexp_extract_all(F.col("text"), F.lit(f"([{_LETTERS}]{{{MIN_LETTERS},}})"), F.lit(1))
    run = F.translate("run", _UPPER, _LOWER)
    mark = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    cut = (F.col("mark") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), cut), F.substring("run", cut + 2, F.length("run")))
    return (documents.select("doc_id", F.explode(runs).alias("run"))
            .select("doc_id", run.alias("run")).select("run", mark.alias("mark"))
            .select(F.when(F.col("mark") % DELETION_EVERY == 0, shorter).otherwise(F.col("run")).alias("word"))
            .where(F.length("word") >= MIN_LETTERS)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))


class PositionIndex:
    """For each position and letter, the words that have it there, one bit per word."""

    def __init__(self, words: np.ndarray):
        self.lengths = np.char.str_len(words)
        self._letters = _letters(words)
        self.full = _bits(np.ones((1, len(words)), bool))[0]

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """One row of bits for each of ``letters``: the words with that letter at ``position``."""
        if not 0 <= position < self._letters.shape[1]:
            return np.zeros((len(letters), len(self.full)), np.uint64)
        known, row = np.unique(letters, return_inverse=True)
        return _bits(self._letters[:, position] == known[:, None])[row]

    def near(self, words: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        """Bits of the indexed words one letter off each of ``words``, which are equally long.

        Two results: near words with the same first ``half`` letters, and the others.
        """
        letters = _letters(words)
        length = letters.shape[1]
        same = np.repeat(self.full[None], len(words), axis=0)
        replaced, longer, shorter = (np.zeros_like(same) for _ in range(3))
        start = same
        for i in range(length):
            here, after, before = (self.having(i + shift, letters[:, i]) for shift in (0, 1, -1))
            replaced = (replaced & here) | (same & ~here)
            longer = (longer | same) & after
            shorter = (shorter & before) | same
            same = same & here
            if i == half - 1:
                start = same
        found = np.zeros_like(same)
        for bits, size in ((replaced, length), (longer | same, length + 1), (shorter, length - 1)):
            found |= bits & _bits((self.lengths == size)[None])
        return found & start, found & ~start


def _letters(words: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(words).view(np.uint8).reshape(len(words), -1)


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _first_bit(rows: np.ndarray) -> np.ndarray:
    """The place of the first bit of each row, which must have one."""
    at = (rows != 0).argmax(axis=1)
    value = rows[np.arange(len(rows)), at]
    return at * 64 + np.bitwise_count((value & (~value + np.uint64(1))) - np.uint64(1))


def _near_words(block: pa.Table) -> pa.Table:
    """Number of near words and the most frequent one, for each asking word of a block."""
    size, tail = block["size"][0].as_py(), block["tail"][0].as_py()
    texts = block["word"].cast(pa.string()).to_pylist()
    words = np.array([text.encode("latin-1") for text in texts])
    counts = block["n"].to_numpy()
    asks, indexed = (np.flatnonzero(block[role].to_numpy()) for role in ("asks", "indexed"))
    indexed = indexed[np.lexsort((words[indexed], -counts[indexed]))]
    out = []
    for at in range(0, len(indexed), TILE_WORDS):
        tile = indexed[at:at + TILE_WORDS]
        index = PositionIndex(words[tile])
        for length in (size, size + 1):
            asking = asks[np.char.str_len(words[asks]) == length]
            for first in range(0, len(asking), TILE_WORDS):
                some = asking[first:first + TILE_WORDS]
                near = index.near(words[some].astype(f"S{length}"), size // 2)[tail]
                # Two words of size + 1 letters meet in the blocks of their own size.
                if length > size:
                    near = near & _bits((index.lengths == size)[None])
                hit = near.any(axis=1)
                best = tile[_first_bit(near[hit])]
                out += zip(some[hit].tolist(), np.bitwise_count(near[hit]).sum(axis=1).tolist(), best.tolist())
    return pa.table({"word": pa.array([texts[i] for i, _, _ in out], pa.string()),
                     "n_near": pa.array([n for _, n, _ in out], pa.int64()),
                     "near": pa.array([texts[b] for _, _, b in out], pa.string()),
                     "near_n": pa.array([int(counts[b]) for _, _, b in out], pa.int64())})


def _blocks(words: DataFrame) -> DataFrame:
    """Each word with the blocks where it meets all words that can be near it.

    ``size`` is the length of the shorter word of a pair; ``tail`` tells blocks that share the
    last half from those that share the first. Small blocks go together in groups of about
    ``TILE_WORDS``; a block with more words is cut into a grid of its parts.
    """
    length = F.length("word")
    half = F.floor(F.col("size") / 2).cast("int")
    piece = F.when(F.col("tail") == 0, F.substring("word", F.lit(1), half)).otherwise(
        F.substring("word", length - half + 1, half))
    met = (words.withColumn("size", F.explode(F.array(length - 1, length)))
           .withColumn("tail", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("piece", piece))
    block = ["size", "tail", "piece"]
    sizes = materialize(met.groupBy(*block).agg(F.count("*").alias("members")).where("members > 1"))
    groups = (sizes.groupBy("size", "tail").agg(F.ceil(F.sum("members") / TILE_WORDS).alias("groups")))
    parts = F.ceil(F.col("members") / TILE_WORDS).cast("int")
    plan = (sizes.join(F.broadcast(groups), ["size", "tail"])
            .withColumn("parts", parts)
            .withColumn("bin", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("piece"), "groups").cast("string"))
                        .otherwise(F.concat(F.lit("="), "piece")))
            .select(*block, "parts", "bin"))
    part = F.pmod(F.xxhash64("word"), "parts").cast("int")
    # The word asks in its own row of the grid and is indexed in its own column.
    cells = F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.array(
        F.struct(F.col("part").alias("row"), other.alias("column"), F.lit(True).alias("asks"),
                 (F.col("part") == other).alias("indexed")),
        F.struct(other.alias("row"), F.col("part").alias("column"), F.lit(False).alias("asks"),
                 F.lit(True).alias("indexed")))))
    return (met.join(bounded_broadcast(plan), block).withColumn("part", part)
            .select("word", "n", "size", "tail", "bin", F.explode(cells).alias("cell"))
            .select("word", "n", "size", "tail", "bin", "cell.*")
            .where("asks or row <> column"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) by following forms; each step doubles how far a word has come.

    A form is ten times as frequent as its word, so chains are short.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        roots = step.select("word", "root")


def spelling_groups(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of a table (word, n).

    Words hold letters up to U+00FF, each word stands once. Two words are near if they differ by
    exactly one inserted, deleted or replaced letter. ``form`` is the near word with the
    largest count (ties: the first in code-point order) if it is at least ``FORM_RATIO`` times as
    frequent as the word, else null; ``root`` is where following forms ends. An empty table gives none.
    """
    words = materialize(words.select("word", "n"))
    found = (_blocks(words).groupBy("size", "tail", "bin", "row", "column")
             .applyInArrow(_near_words, "word string, n_near long, near string, near_n long"))
    order = F.struct((-F.col("near_n")).alias("order"), "near")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(order).alias("best"))
    best_n = -F.col("best.order")
    is_form = best_n >= FORM_RATIO * F.col("n")
    named = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, best_n).alias("form_n")))
    roots = _roots(named.where("form is not null"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
