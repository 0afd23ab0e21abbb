"""Runnable jobs over a folder of tables, one per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressline.llm import (
    byte_pairs,
    license_scan,
    line_spread,
    near_duplicates,
    packing,
    page_archives,
    quality_model,
    quality_rules,
    source_mix,
    token_files,
    vector_links,
)
from pressline.runtime import checkpoint_root, new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_quality_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, with cutoffs proven on labelled ones."""
    return quality_rules.quality_verdicts(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    )


def remove_widespread_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_spread.cleaned_documents(_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix by source weights takes."""
    return source_mix.mix_plan(_table(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned quality score of every document."""
    return quality_model.quality_scores(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    )


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near duplicates every vector has, and the group it belongs to."""
    return vector_links.linked_vectors(_table(spark, tables_dir, "embeddings"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices that stand in every document."""
    return license_scan.license_findings(_table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and list every record read back from them."""
    pages = _table(spark, tables_dir, "pages")
    records = page_archives.archived_pages(pages, new_work_dir(spark, "archives"))
    return records.drop("url", "payload")


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and list what the files hold."""
    documents = _table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "tokens")
    token_files.write_tokens(documents, folder)
    return token_files.token_digests(token_files.read_tokens(spark, folder))


def encode_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-pair token ids and of the bytes they decode to."""
    return byte_pairs.round_trips(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
