"""From raw documents to token ids: clean, remove near copies and secrets, mix, encode.

A missing or repeated doc_id loses nothing: the stages tell rows apart by a key over their id,
source and text. All columns pass through up to the last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.line_quality import clean_documents
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.piece_tokens import encode_documents
from marketlens.llm.secrets import redact_secrets
from marketlens.llm.source_mix import mix_sources
from marketlens.operators.joins import bounded_broadcast, materialize
from marketlens.session import new_work_dir

# Share of five-word shingles from which two documents count as copies of one.
MIN_SIMILARITY_PCT = 80


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with the ``key`` that tells it from others."""
    # A hash passes over nulls, so the flag keeps a source apart from a text of the same letters.
    key = F.xxhash64("doc_id", F.col("source").isNull(), "source", "text")
    return docs.select(F.struct("*").alias("row"), key.alias("key"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    A document without a doc_id stays only if its whole group has none. Of rows with the same
    id, source and text one stays. Documents without words are no one's duplicates.
    """
    rows = _keyed(docs)
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), MIN_SIMILARITY_PCT)
    groups = groups.groupBy(F.col("doc_id").alias("key")).agg(
        F.first("component_id").alias("component"), F.count("*").alias("copies"))
    ids = rows.select("key", F.col("row.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "copies"))
    kept = materialize(ids.join(groups, "key").groupBy("component").agg(first.alias("first"))
                       .select("first.key", "first.copies"))
    single, repeated = (rows.join(bounded_broadcast(kept.where(some)), "key", "left_semi")
                        for some in ("copies = 1", "copies > 1"))
    return single.union(repeated.dropDuplicates(["key"])).select("row.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; repeated rows are taken alike."""
    rows = _keyed(docs)
    mixed = mix_sources(rows.select(F.col("key").alias("doc_id"), "row.source", "row.text"))
    copies = materialize(mixed.groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
                         .where("copies > 0"))
    return (rows.join(bounded_broadcast(copies), "key")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicate removal", deduplicate),
    ("secret removal", remove_secrets),
    ("source mix", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read by the next."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
