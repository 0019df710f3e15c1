"""Repeat removal, spelling groups and ranked search against brute force.

The texts are made up for the tests.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.repeats import remove_repeats, segments
from marketlens.llm.search import rank_documents, sharing_plan
from marketlens.llm.spelling import misspelt_words, spelling_groups
from marketlens.llm.words import word_hashes

SCHEMA = "doc_id long, text string, n long, place string, segment string, word string, score string"
LOWER = {c: c + 32 for c in range(65, 91)}


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = np.random.default_rng(seed)
    syllables = ["ba", "ré", "mi", "To", "lun", "sa", "vek", "or", "pi"]
    picks = rng.integers(0, vocabulary, words)
    return " ".join("".join(syllables[int(d)] for d in np.base_repr(n + 700, 9)) for n in picks)


def table(spark, texts: list[str | None], ids: list[int | None] | None = None):
    ids = ids or [3 * i for i in range(len(texts))]
    return spark.createDataFrame([(i, t, 1, "a", "b", "c", None) for i, t in zip(ids, texts)], SCHEMA)


def odd_texts() -> list[str | None]:
    passage = prose(1, 60)
    base = prose(2, 300)
    edited = base.split()
    edited[100] = "changed"
    return [base, base, " ".join(edited), f"{prose(3, 40)} {passage}\n{prose(4, 30)}", None, "", " \t\n",
            f"{passage} {prose(5, 10)}\t{passage}", "again " * 90, "again " * 25, "one two " * 50,
            " ".join(passage.split()[:20]), " ".join(passage.split()[:19]), prose(6, 20_000, 10_000),
            passage.upper(), "a" * 50_000 + " " + "a" * 49_999, "ähnlich 日本語 x1 " + prose(7, 25)]


def without_repeats(rows: list[tuple[int, str | None]], width: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("width", [20, 6])
def test_repeated_passages_go(spark, width):
    texts = odd_texts()
    got = {r[0]: tuple(r[1:]) for r in remove_repeats(table(spark, texts), width).collect()}
    assert got == without_repeats([(3 * i, t) for i, t in enumerate(texts)], width)


def test_documents_without_or_with_repeated_ids_keep_their_first_copy(spark):
    text, other = prose(8, 50), prose(9, 50)
    rows = remove_repeats(table(spark, [text, text, other, text, text, other], [5, None, 7, 5, 6, 7])).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in rows) == [
        (-1, 0), (5, 50), (5, 50), (6, 50), (7, 0), (7, 0)]
    assert remove_repeats(table(spark, [])).count() == 0


def test_equal_windows_are_decided_by_equal_words():
    passage = prose(10, 200)
    texts = pa.array([passage, prose(11, 77) + " " + passage + " " + prose(12, 5)])
    words, counts = word_hashes(texts)
    decided = {}
    for first, last, low, high in zip(*segments(words, counts, 20)):
        decided.update({int(w): (int(low - w), int(high - w)) for w in range(first, last + 1)})
    shift = counts[0] + 77
    assert all(decided[w] == decided[w + shift] for w in range(181))


def spelling_by_pairs(counts: dict[str, int]) -> dict[str, tuple]:
    holes = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            holes[word[:i] + "*" + word[i + 1:]].add(word)
            if word[:i] + word[i + 1:] in counts:
                holes[word, i] = {word, word[:i] + word[i + 1:]}
    near = defaultdict(set)
    for group in holes.values():
        for word in group:
            near[word] |= group - {word}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, n, len(near[word]), counts.get(forms[word]))
    return out


def test_spelling_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("marketlens.llm.spelling.TILE_WORDS", 64)
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abé"), rng.integers(7, 10))) for _ in range(600)}
    words |= {"same" + "".join(rng.choice(list("abcd"), 4)) for _ in range(200)}
    words |= {"x" * 400, "x" * 399, "x" * 200 + "y" + "x" * 199, "lonesome"}
    counts = {w: int(10 ** rng.uniform(0.4, 4)) for w in sorted(words)}
    got = spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == spelling_by_pairs(counts)
    assert spelling_groups(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_lose_letters_by_checksum(spark):
    texts = odd_texts() + [prose(s, 2000, 50) for s in range(20, 30)]
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            mark = zlib.crc32(f"{3 * i}:{run}".encode())
            cut = mark % len(run) if mark % 31 == 0 else len(run)
            counts[run[:cut] + run[cut + 1:]] += 1
    got = {r.word: r.n for r in misspelt_words(table(spark, texts)).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def ranking(documents: list[tuple], items: list[tuple]) -> set[tuple]:
    def terms(text):
        return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    times = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n_documents, n_terms = sum(bool(c) for _, c in times), sum(c.total() for _, c in times)
    held = Counter(t for _, c in times for t in c)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, counts in times:
            damping = 25 + 75 * counts.total() * n_documents // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * damping)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)}
    return out


@pytest.mark.parametrize("block", [512, 3])
def test_ranked_search_matches_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr("marketlens.llm.search.BLOCK_QUERIES", block)
    monkeypatch.setattr("marketlens.llm.search.BATCH_DOCUMENTS", 7)
    texts = odd_texts() + [prose(s, 30) for s in range(40, 80)] + [prose(40, 30)] * 15
    items = [(s, prose(s, 12)) for s in range(40, 48)]
    items += [(90, None), (91, ""), (92, "again again x1"), (93, "nowhere"), (94, prose(40, 12)), (None, prose(2, 9))]
    queries = spark.createDataFrame([(*i, "clash") for i in [*items, items[0]]], "item_id long, text string, terms string")
    got = [tuple(r) for r in rank_documents(table(spark, texts), queries).collect()]
    want = ranking([(3 * i, t) for i, t in enumerate(texts)], items)
    assert len(got) == len(want) and set(got) == want


def test_search_of_empty_tables(spark):
    queries = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert rank_documents(table(spark, []), queries).count() == 0
    assert rank_documents(table(spark, [None, ""]), queries).count() == 0
    assert rank_documents(table(spark, ["some words"]), queries.limit(0)).count() == 0
    unnamed = rank_documents(table(spark, ["some words", "some words", "more"], [None, 4, 5]), queries)
    assert [r.doc_id for r in unnamed.collect()] == [4]


def test_shared_terms_are_summed_once():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 1 << 60, 12).astype(np.uint64)
    queries = [np.concatenate([common, common[:2], rng.integers(0, 1 << 60, 5).astype(np.uint64)]) for _ in range(9)]
    plan = sharing_plan(queries)
    parts = [[t] for t in plan.terms.tolist()]
    for left, right in plan.rounds:
        parts += [parts[a] + parts[b] for a, b in zip(left, right)]
    for terms, summands in zip(queries, plan.queries):
        assert sorted(sum((parts[s] for s in summands), [])) == sorted(terms.tolist())
    assert all(len(summands) < 10 for summands in plan.queries)
