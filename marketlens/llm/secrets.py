"""Secrets in documents: known credential shapes, and strings that look random.

Known shapes are found by pattern. Beyond them, every long token with a digit is put to a
battery of tests against the alphabet of its inferred encoding:

* chi-squared distance of its characters from a uniform spread,
* number of runs above and below the middle of the alphabet,
* correlation between neighbouring characters.

A random string passes all three. How surprising its evenness would be for ordinary text of
the same length gives a p-value; a step-up rule over all tokens of the document, weighted by
length, bounds the share of false finds.

Spark has no function for match positions. They follow from the lengths of the matches and
of the text between them, which ``split`` returns for the same pattern.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import settled

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}"
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED_CHARS = 6
# Largest distance, in standard deviations, at which a token still counts as random.
MAX_DEVIATION = 3.3
FALSE_FIND_SHARE = 0.05
MASK = "[secret]"
# Texts are masked from blocks of this many code points, as a cut from a whole text reads it from its start.
BLOCK_CHARS = 4096

# Encodings from narrow to wide: name, pattern, alphabet in value order, and by how much the
# characters of ordinary text are less even than random ones (their chi-squared per character).
ENCODINGS = (
    ("decimal", "^[0-9]+$", "0123456789", None),
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.8),
    ("base32", "^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.1),
    ("base36", "^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz", 1.4),
    ("base64", "^.*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.2),
)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element, all up to it combined; ``combine`` must be associative.

    Each step combines spans twice as long as the one before, so n elements take n log n time.
    A fold would copy its list at every element.
    """
    def double(totals: Column, width: Column) -> Column:
        wider = F.transform(totals, lambda total, i: F.when(
            i >= width, combine(F.get(totals, i - width), total)).otherwise(total))
        return F.when(width < F.size(totals), wider).otherwise(totals)

    return F.aggregate(F.array(*[F.lit(1 << step) for step in range(31)]), values, double)


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Every match as struct(start, rank, kind, end, value), positions in code points."""
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")

    def place(step: Column, end: Column) -> Column:
        return F.struct((end - F.length(step["value"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                        F.lit(kind).alias("kind"), end.alias("end"), step["value"].alias("value"))

    def placed(steps: Column) -> Column:
        lengths = F.transform(steps, lambda s: F.length(s["gap"]) + F.coalesce(F.length(s["value"]), F.lit(0)))
        return F.zip_with(steps, _running(lengths, lambda before, own: before + own), place)

    # The text after the last match is a gap without a value.
    found = F.filter(_bind(steps, placed), lambda match: match["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _normal_cdf(z: Column) -> Column:
    """Logistic form of the normal distribution function, within 0.0002."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _by_encoding(value: Column, pick) -> Column:
    out = None
    for encoding in ENCODINGS:
        test = value.rlike(encoding[1])
        out = F.when(test, pick(encoding)) if out is None else out.when(test, pick(encoding))
    return out


def _with_codes(token: Column) -> Column:
    """The token's characters as values of its encoding's alphabet."""
    plain = F.translate(F.rtrim(token["value"], F.lit("=")), "-_", "+/")
    alphabet = _by_encoding(token["value"], lambda e: F.lit(e[2]))
    folded = F.when(F.length(alphabet) == 16, F.lower(plain)).when(
        F.length(alphabet) == 36, F.lower(plain)).otherwise(plain)
    return F.struct(
        token["start"].alias("start"), token["end"].alias("end"), folded.alias("text"),
        F.length(alphabet).cast("double").alias("k"), F.length(folded).cast("double").alias("n"),
        _by_encoding(token["value"], lambda e: F.lit(e[3]).cast("double")).alias("excess"),
        F.transform(F.filter(F.split(folded, ""), lambda c: c != ""),
                    lambda c: F.call_function("instr", alphabet, c) - 1).alias("codes"))


def _with_tests(token: Column) -> Column:
    """Standard scores of the three tests, and the p-value of the evenness for plain text."""
    n, k, codes, text = token["n"], token["k"], token["codes"], token["text"]
    squares = F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0),
        lambda total, c: total + F.when(c == "", 0.0).otherwise(
            F.pow(F.length(text) - F.length(F.call_function("replace", text, c)), F.lit(2.0))))
    chi = squares * k / n - n
    spread = 2 / (9 * (k - 1))
    uniform = (F.pow(F.greatest(chi, F.lit(0.0)) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
    pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("x"),
                         F.slice(codes, 2, F.size(codes) - 1).alias("y"))
    half, middle = k / 2, (k - 1) / 2
    turns = F.size(F.filter(pairs, lambda p: (p["x"] < half) != (p["y"] < half)))
    runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    products = F.aggregate(pairs, F.lit(0.0),
                           lambda total, p: total + (p["x"] - middle) * (p["y"] - middle))
    serial = products / ((k * k - 1) / 12) / F.sqrt(n - 1)
    expected = (k - 1) + n * token["excess"]
    surprise = _normal_cdf((chi - expected) / F.sqrt(2 * (k - 1) + 4 * n * token["excess"]))
    even = F.greatest(uniform, F.abs(runs), F.abs(serial)) <= MAX_DEVIATION
    # Long tokens can show more, so they get more of the allowed share of false finds.
    return F.struct((surprise * 32 / n).alias("p"), even.alias("even"),
                    token["start"].alias("start"), token["end"].alias("end"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """The input row as ``row``, with ``spans``: array of (start, rank, kind, end).

    Spans are in code points, end exclusive, ordered by start and then by kind as listed in
    ``KINDS``. A null or empty text has none. Spans of different kinds may overlap.
    """
    text = F.col("text")
    found = documents.select(
        F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")).select(
        "row", "text",
        F.filter(_matches(text, ASSIGN, "assign"),
                 lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 1)) >= MIN_ASSIGNED_CHARS)
        .alias("assign"),
        _matches(text, ACCESS, "access").alias("access"), _matches(text, HEX, "hex").alias("hex"),
        _matches(text, RANDOM, "random").alias("tokens"))
    coded = found.select("*", F.transform("tokens", _with_codes).alias("coded"))
    tested = coded.select("*", F.array_sort(F.transform(
        F.filter("coded", lambda t: t["excess"].isNotNull()), _with_tests)).alias("tests"))
    # Step-up rule: the largest i with p(i) <= share * i / number of tests sets the limit.
    limit = F.array_max(F.transform("tests", lambda t, i: F.when(
        t["p"] <= FALSE_FIND_SHARE * (i + 1) / F.size("tests"), t["p"])))
    random = F.transform(
        _bind(limit, lambda limit: F.filter("tests", lambda t: t["even"] & (t["p"] <= limit))),
        lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("rank"),
                           F.lit("random").alias("kind"), t["end"].alias("end")))
    known = F.transform(F.concat("assign", "access", "hex"), lambda m: F.struct(
        m["start"].alias("start"), m["rank"].alias("rank"), m["kind"].alias("kind"),
        m["end"].alias("end")))
    return settled(tested.select("row", "text", F.array_sort(F.concat(known, random)).alias("spans")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: matches of each known shape, a digest of them, and all spans as text."""
    known = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return find_secrets(documents).select(
        F.col("row.doc_id").alias("doc_id"), *counts[:3],
        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), counts[3])


def redact_secrets(documents: DataFrame) -> DataFrame:
    """All documents and columns, with every span in ``text`` replaced by ``MASK``.

    Where there is an ``n_chars`` column, it follows the new text. A null text stays null.
    """
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), F.lit(0))

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first, last = (F.floor(at / BLOCK_CHARS).cast("int") for at in (start, end))
        near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(near, start - first * BLOCK_CHARS + 1, end - start)

    def masked(bound: Column) -> Column:
        # Each span with the free text before it; one that starts inside an earlier span adds neither.
        pieces = F.transform("spans", lambda span, i: _bind(
            F.when(i > 0, F.get(bound["ends"], i - 1)).otherwise(0),
            lambda before: F.when(span["start"] >= before, F.concat(
                cut(bound["blocks"], before, span["start"]), F.lit(MASK))).otherwise("")))
        rest = cut(bound["blocks"], F.element_at(bound["ends"], -1), F.length("text"))
        return F.concat(F.array_join(pieces, ""), rest)

    ends = _running(F.transform("spans", lambda span: span["end"]), F.greatest)
    new = F.when(F.size("spans") > 0, _bind(F.struct(blocks.alias("blocks"), ends.alias("ends")), masked)
                 ).otherwise(F.col("row.text"))
    changed = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    return find_secrets(documents).select("row", new.alias("new")).select(
        *[(changed[c] if c in changed else F.col("row")[c]).alias(c) for c in documents.columns])
