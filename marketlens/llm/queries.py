"""Queries that apply the operators to stored tables: each takes (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.fingerprints import fingerprint_report
from marketlens.llm.html_text import extract_text
from marketlens.llm.importance import importance_sample
from marketlens.llm.line_quality import judge_documents
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.piece_tokens import encode_documents
from marketlens.llm.repeats import remove_repeats
from marketlens.llm.search import rank_documents
from marketlens.llm.secrets import secret_report
from marketlens.llm.source_mix import mix_sources
from marketlens.llm.spelling import misspelt_words, spelling_groups
from marketlens.llm.token_files import read_tokens, write_tokens
from marketlens.llm.warc_files import read_archives, write_archives
from marketlens.session import new_work_dir


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _output_folder(spark: SparkSession, purpose: str) -> str:
    folder = new_work_dir(spark, purpose)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return folder


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and list their records as read back."""
    folder = _output_folder(spark, "warc")
    return read_archives(write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder), folder)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates(_documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality measures and whether the line rules keep it."""
    return judge_documents(_documents(spark, root))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Each document's secrets: counts by kind, a digest of the known shapes, and all spans."""
    return secret_report(_documents(spark, root))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and how near it is to an edited copy and to the next document."""
    return fingerprint_report(_documents(spark, root))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return mix_sources(_documents(spark, root))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents sampled for their likeness to those labelled as good."""
    return importance_sample(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode_documents(_documents(spark, root))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as Arrow files and list the documents read back."""
    folder = _output_folder(spark, "tokens")
    return read_tokens(write_tokens(_documents(spark, root), folder), folder)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in earlier passages, and a digest of the rest."""
    return remove_repeats(_documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """The frequent form behind each word of the documents that looks like a misspelling."""
    return spelling_groups(misspelt_words(_documents(spark, root)))
