"""Rank all documents for many queries at once, computing shared parts of queries once.

A document's score for a query is a sum over the query's terms, so queries that share terms share
partial sums. ``sharing_plan`` mines them: in each round, the pairs of summands that stand
together in most queries become new summands, so that shared sets of two, four and more terms
grow into a graph. A task then fills one accumulator per term for a batch of documents, adds up
the shared sets along the graph, each once, and joins them into the scores of all queries.

The queries are worked on in blocks, each against all documents, so the plan and the accumulators
stay bounded however many there are. The texts are read once: what later steps need of a
document, its length and the counts of the terms that some query holds, is stored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.words import in_slices, word_hashes
from marketlens.operators.joins import materialize

TOP = 10
BLOCK_QUERIES = 512
BATCH_DOCUMENTS = 512
# Only so many of the most used summands are searched for pairs; this bounds the time to plan.
MINED_SUMMANDS = 1024
_IN_TERM = np.array([chr(b).isalnum() for b in range(128)] + [True] * 128)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of each text: runs of letters, digits and non-ASCII characters."""
    return word_hashes(texts, lower=True, in_word=lambda data: _IN_TERM[data])


@dataclass(frozen=True)
class SharingPlan:
    """``summands`` starts with ``terms`` (a term that a query repeats stands there again); each
    round adds new summands, the sums of two earlier ones. ``queries`` lists what each query adds up."""
    terms: np.ndarray
    rounds: list[tuple[np.ndarray, np.ndarray]]
    queries: list[np.ndarray]


def sharing_plan(queries: list[np.ndarray]) -> SharingPlan:
    """Mine the sets of terms that queries share; ``queries`` holds each one's terms with repeats."""
    numbers: dict[tuple[int, int], int] = {}
    sets = []
    for terms in queries:
        repeats = [(term, nth) for term, count in Counter(terms.tolist()).items() for nth in range(count)]
        sets.append({numbers.setdefault(key, len(numbers)) for key in repeats})
    size, rounds = len(numbers), []
    while True:
        used = Counter(s for summands in sets for s in summands)
        often = np.array([s for s, n in used.most_common(MINED_SUMMANDS) if n > 1], np.int64)
        held = np.array([[s in summands for s in often] for summands in sets], np.float32)
        together = np.triu(held.T @ held, 1) if len(often) else np.zeros((0, 0))
        left, right = np.nonzero(together > 1)
        taken, pairs = set(), []
        for at in np.argsort(-together[left, right], kind="stable"):
            pair = {int(often[left[at]]), int(often[right[at]])}
            if not taken & pair:
                taken |= pair
                pairs.append(sorted(pair))
        if not pairs:
            break
        for new, pair in enumerate(pairs, size):
            for summands in sets:
                if summands.issuperset(pair):
                    summands.difference_update(pair)
                    summands.add(new)
        size += len(pairs)
        rounds.append(tuple(np.array(pairs).T))
    return SharingPlan(np.array([term for term, _ in numbers], np.uint64), rounds,
                       [np.array(sorted(summands), np.int64) for summands in sets])


def _count_batches(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Length of each text and counts of its terms that are in ``wanted`` (sorted hashes)."""
    for batch in in_slices(batches, 1):
        hashes, counts = _terms(batch.column(1))
        at = np.minimum(np.searchsorted(wanted, hashes), max(len(wanted) - 1, 0))
        hit = wanted[at] == hashes if len(wanted) else np.zeros(len(hashes), bool)
        owner = np.repeat(np.arange(len(counts)), counts)[hit]
        cells, times = np.unique(owner * max(len(wanted), 1) + at[hit], return_counts=True)
        offsets = np.searchsorted(cells, np.arange(len(counts) + 1) * max(len(wanted), 1)).astype(np.int32)
        terms = pa.array((cells % max(len(wanted), 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts), pa.ListArray.from_arrays(offsets, terms),
             pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))],
            names=["doc_id", "length", "terms", "times"])


def _scores(plan: SharingPlan, weights: np.ndarray, rows: np.ndarray, places: np.ndarray,
            batch: pa.RecordBatch, n_documents: int, n_terms: int) -> np.ndarray:
    """Scores of the batch's documents, one row per query.

    ``places`` numbers the plan's terms among all known ones, ``rows`` gives each of these its
    row here.
    """
    lengths, terms = batch.column(1).to_numpy(), batch.column(2)
    size = len(plan.terms) + sum(len(left) for left, _ in plan.rounds)
    sums = np.zeros((size, len(lengths)), np.int64)
    doc = np.repeat(np.arange(len(lengths)), terms.value_lengths().to_numpy())
    term, times = terms.flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
    damping = 25 + (75 * lengths * n_documents) // n_terms
    value = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * damping[doc]))
    # Terms of other blocks share the last row.
    by_term = np.zeros((rows.max(initial=0) + 1, len(lengths)), np.int64)
    by_term[rows[term], doc] = value
    sums[:len(plan.terms)] = by_term[rows[places]]
    done = len(plan.terms)
    for left, right in plan.rounds:
        np.add(sums[left], sums[right], out=sums[done:done + len(left)])
        done += len(left)
    return np.stack([sums[summands].sum(axis=0) for summands in plan.queries])


def _top_batches(batches: Iterator[pa.RecordBatch], plan: SharingPlan, weights: np.ndarray,
                 places: np.ndarray, numbers: np.ndarray, top: int, n_documents: int,
                 n_terms: int) -> Iterator[pa.RecordBatch]:
    """The task's ``top`` documents of each query."""
    known = np.unique(places)
    rows = np.full(len(weights), len(known))
    rows[known] = np.arange(len(known))
    best = np.zeros((0, 3), np.int64)
    least = np.ones(len(plan.queries), np.int64)
    for batch in batches:
        for at in range(0, len(batch), BATCH_DOCUMENTS):
            part = batch.slice(at, BATCH_DOCUMENTS)
            scores = _scores(plan, weights, rows, places, part, n_documents, n_terms)
            query, doc = np.nonzero(scores >= least[:, None])
            best = np.concatenate([best, np.stack(
                [query, -scores[query, doc], part.column(0).to_numpy()[doc]], axis=1)])
            best = best[np.lexsort((best[:, 2], best[:, 1], best[:, 0]))]
            first = np.searchsorted(best[:, 0], np.arange(len(least)))
            best = best[np.arange(len(best)) - first[best[:, 0]] < top]
            ends = np.searchsorted(best[:, 0], np.arange(len(least)), side="right")
            full = ends - np.searchsorted(best[:, 0], np.arange(len(least))) == top
            least[full] = -best[ends[full] - 1, 1]
    yield pa.RecordBatch.from_arrays(
        [pa.array(numbers[best[:, 0]]), pa.array(best[:, 2]), pa.array(-best[:, 1])],
        names=["query", "doc_id", "score"])


def _document_counts(found: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` terms stands."""
    counts = np.zeros(size, np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        counts[term] = n
    return counts


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each item, by BM25 in integers.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A term's
    weight falls with the number of documents that hold it; its count in a document is damped and
    set against the document's length. Scores are above 0; equal ones are ranked by doc_id. A null or
    empty text has no terms: such an item has no rows, such a document counts for nothing.
    Equal rows of ``items`` count once; items that share an id but not a text are ranked each on
    their own. Rows of ``documents`` that repeat a doc_id are ranked each on their own; one without a doc_id counts
    in the statistics but can't be named, so it isn't ranked. Other columns are ignored.
    """
    spark = documents.sparkSession
    queries = materialize(items.select("item_id", "text").where("text is not null").distinct()
                          .withColumn("query", F.monotonically_increasing_id()))
    hashed = materialize(queries.select("query", "text").mapInArrow(_query_batches, "query long, terms array<long>"))
    wanted = np.array(sorted(r[0] & (1 << 64) - 1 for r in hashed.select(F.explode("terms")).distinct()
                             .toLocalIterator()), np.uint64)
    found = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_count_batches, wanted=wanted),
        "doc_id long, length long, terms array<int>, times array<int>"))
    n_documents, n_terms = found.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    held = _document_counts(found, len(wanted))
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * held + 1))).astype(np.int64)

    rows, tops = hashed.toLocalIterator(), []
    named = found.where("doc_id is not null and size(terms) > 0")
    while block := list(islice(rows, BLOCK_QUERIES)):
        plan = sharing_plan([np.array(row.terms, np.int64).view(np.uint64) for row in block])
        search = partial(_top_batches, plan=plan, weights=weights, places=np.searchsorted(wanted, plan.terms),
                         numbers=np.array([row["query"] for row in block]), top=top,
                         n_documents=n_documents, n_terms=n_terms or 1)
        tops.append(named.mapInArrow(search, "query long, doc_id long, score long"))
    if not tops:
        tops = [spark.createDataFrame([], "query long, doc_id long, score long")]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = (reduce(DataFrame.union, tops).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= top))
    return ranked.join(queries, "query").select("item_id", "rank", "doc_id", "score")


def _query_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, counts = _terms(batch.column(1))
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))],
            names=["query", "terms"])
