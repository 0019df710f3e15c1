"""Line-first quality rules for documents.

Each line is judged on its own: marks instead of punctuation, navigation separators, and
boilerplate phrases make a line fail. Failing lines are removed; a document that loses too
much of its text with them is rejected, as is one with too few or too repetitive words.

Everything is one pass of column expressions over each row; nothing is shuffled. Repeated
three-word windows are found by sorting a document's window hashes, packed with their
positions into one array of longs, and then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import settled

WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PCT = 50
# A document is rejected when less than this share of its characters survives.
MIN_KEPT_PCT = 60
# Marks or separators per word from which a line is no prose.
MAX_MARKS_PER_WORD = 0.3

# Phrases that mark a line as page furniture or licence text, not content.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under the", "terms of use",
    "terms of service", "privacy policy", "cookie policy", "cookie settings", "accept cookies",
    "accept all cookies", "enable javascript", "sign up for our newsletter", "subscribe to our",
    "click here to",
)
# A line fails with up to this many words per phrase in it; in longer text a phrase is a mention.
MAX_WORDS_PER_PHRASE = 25
# Signs that stand between the items of a menu or a path, with a space on each side.
SEPARATORS = "|>»·•/"


def _line_passes(line: Column) -> Column:
    # Spaces stand for words here: a line has about one more word than spaces.
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    allowed = MAX_MARKS_PER_WORD * (1 + spaces)
    passes = ((F.regexp_count(line, F.lit(f"[{SYMBOLS}]|!!")) <= allowed)
              & (F.regexp_count(line, F.lit(f" [{SEPARATORS}] ")) <= allowed))
    lowered = F.lower(line)
    clean = F.lit(True)
    for phrase in BOILERPLATE:
        clean &= ~F.contains(lowered, F.lit(phrase))
    phrases = F.regexp_count(lowered, F.lit("|".join(BOILERPLATE)))
    return passes & (clean | (1 + spaces > MAX_WORDS_PER_PHRASE * phrases))


def _judged(documents: DataFrame) -> DataFrame:
    """The input row as ``row``, its measures, verdicts and the text that is left of it."""
    split = documents.select(
        F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")).select(
        "row", "text",
        F.array_remove(F.split("text", WORD_GAP, -1), "").alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)).alias("lines"))
    # A window's hash sits above the bits that hold its position.
    counted = split.select(
        "*", F.size("words").alias("size"),
        F.expr("length(bin(size(words)))").alias("bits"),
        F.filter("lines", _line_passes).alias("good_lines")).select(
        "*", F.expr("""sort_array(transform(slice(words, 1, greatest(size - 2, 0)), (w, i) ->
            shiftleft(xxhash64(w, words[i + 1], words[i + 2]), bits) | i))""").alias("windows"),
        F.expr("shiftleft(1L, bits) - 1").alias("mask"))
    same = """(shiftright({a}, bits) = shiftright({b}, bits)
        and words[int({a} & mask)] = words[int({b} & mask)]
        and words[int({a} & mask) + 1] = words[int({b} & mask) + 1]
        and words[int({a} & mask) + 2] = words[int({b} & mask) + 2])"""
    repeated = counted.select("*", F.expr(f"""transform(filter(windows, (x, i) ->
        (i > 0 and {same.format(a='x', b='windows[i - 1]')})
        or (i + 1 < size(windows) and {same.format(a='x', b='windows[i + 1]')})),
        x -> x & mask)""").alias("starts"))
    measured = repeated.select(
        "row", "lines", "good_lines",
        F.col("size").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""size(array_distinct(concat(starts, transform(starts, x -> x + 1),
            transform(starts, x -> x + 2))))""").cast("long").alias("n_repeat_words"))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words")))
    kept_chars = F.length(F.array_join("good_lines", ""))
    return settled(measured.select(
        "*", base_failed.alias("base_failed"),
        (~base_failed & (100 * kept_chars >= MIN_KEPT_PCT * F.length(F.array_join("lines", ""))))
        .alias("kept")))


def judge_documents(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    A null text counts as empty. n_words, word_chars: words and the code points in them;
    n_symbols: characters of ``SYMBOLS``; n_dup_lines: lines with a word that equal an
    earlier line; n_repeat_words: words inside three-word windows found twice or more.
    base_failed: fewer than 50 words, or more than half of them repeated. kept: not failed,
    and at least 60% of the text is in lines that pass the line rules.
    """
    return _judged(documents).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept")


def clean_documents(documents: DataFrame) -> DataFrame:
    """The kept documents with their failing lines removed; all columns stay.

    Where there is an ``n_chars`` column, it follows the new text.
    """
    kept = _judged(documents).where("kept")
    text = F.array_join("good_lines", "\n")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*[(changed[c] if c in changed else F.col("row")[c]).alias(c)
                         for c in documents.columns])
