"""The corpus operators on a folder of tables, as functions of ``(spark, tables_dir)``.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` marks some of them as
toxic or of good quality; ``benchmark`` has ``item_id`` and ``text``; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.llm import (decontaminate, exact_dedup, language, manifest, mixing, near_dedup, personal_data, quality,
                             sentence_dedup, source_audit, suffix_dedup, toxicity, web_archive)
from transitlens.llm.setup import prepare


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that lie in 400-byte strings found elsewhere too."""
    return suffix_dedup.repeats_report(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers of each document, plain and disguised."""
    return personal_data.personal_data_report(_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are equal but for white space, and which of them stays."""
    return exact_dedup.mark_copies(_table(spark, tables_dir, "documents"))


def repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the sentence spans that an earlier one has."""
    return sentence_dedup.without_repeated_sentences(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return near_dedup.near_duplicate_report(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix by source weights takes each document."""
    return mixing.mixing_report(_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document and its share."""
    return language.language_report(_table(spark, tables_dir, "documents")).drop("spans")


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    return decontaminate.contamination_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def web_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back in order of URL and time."""
    return web_archive.archive_report(_table(spark, tables_dir, "pages"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document."""
    return toxicity.toxicity_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document."""
    return quality.quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of a language are from each other, and each one's own terms."""
    return source_audit.divergence_report(_table(spark, tables_dir, "documents"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A hash tree over all documents, and whether it notices changed ones."""
    return manifest.manifest_report(_table(spark, tables_dir, "documents"))
