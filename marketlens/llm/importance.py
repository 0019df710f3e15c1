"""Choose documents that resemble a target by importance resampling.

Two generative models over hashed words and word pairs, one of the target documents and one
of all documents, give each document the log ratio of its likelihoods, averaged per feature.
Gumbel noise on these weights and a cut at the k largest sample k documents without
replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import in_slices, shingle_hashes, word_hashes

BUCKETS = 1 << 16
MAX_TARGET_DOCUMENTS = 20_000
# Weight of a document's mean log ratio against the noise.
SHARPNESS = 20.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every word and word pair, owning row of each)."""
    words, counts = word_hashes(texts, lower=True)
    pairs, pair_counts = shingle_hashes(words, counts, 2)
    rows = np.arange(len(counts))
    return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(
        [np.repeat(rows, counts), np.repeat(rows, pair_counts)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in in_slices(batches, 0):
        buckets, rows = _features(batch.column(0))
        chosen = batch.column(1).to_numpy(zero_copy_only=False)[rows]
        raw += np.bincount(buckets, minlength=BUCKETS)
        target += np.bincount(buckets[chosen], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)],
                                     names=["bucket", "raw", "target"])


def importance_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, weight, kept) for every document.

    The target is a hash-random sample of up to ``MAX_TARGET_DOCUMENTS`` documents labelled
    with quality 1; all documents make up the raw model. As many documents are kept as the
    share of quality 1 among the labels suggests. Equal input gives equal output. A text
    without words has weight 0; without labels every document is kept.
    """
    documents = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    share = 1.0 if share is None else share
    target = (labels.where("quality = 1").select("doc_id", F.lit(True).alias("chosen"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TARGET_DOCUMENTS).distinct())
    counted = (documents.join(F.broadcast(target), "doc_id", "left")
               .select("text", F.coalesce("chosen", F.lit(False)).alias("chosen"))
               .mapInArrow(_count, "bucket long, raw long, target long")
               .groupBy("bucket").agg(F.sum("raw"), F.sum("target")))
    counts = np.ones((2, BUCKETS))
    for bucket, raw, chosen in counted.collect():  # one row per bucket
        counts[:, bucket] += raw, chosen
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    ratio = logs[1] - logs[0]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            buckets, rows = _features(batch.column(1))
            total = np.bincount(rows, ratio[buckets], minlength=batch.num_rows)
            number = np.bincount(rows, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total / np.maximum(number, 1))], names=["doc_id", "weight"])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighted = documents.mapInArrow(weigh, "doc_id long, weight double").withColumn(
        "key", SHARPNESS * F.col("weight") - F.log(-F.log(uniform)))
    # The k-th largest key, within a hundred-thousandth of all ranks.
    limit = weighted.agg(F.percentile_approx("key", 1 - share, 100_000)).first()[0]
    return weighted.select("doc_id", "weight", (F.col("key") >= F.lit(limit)).alias("kept"))
