"""From raw documents to a training mix.

Each stage is a function of ``(spark, docs, tables_dir)``; its result is written and becomes the
next one's ``docs``.  All but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import decontaminate, exact_dedup, language, mixing, near_dedup
from transitlens.llm.rows import HELD_OUT, fold, free_name
from transitlens.llm.setup import prepare
from transitlens.plans.workspace import job_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with text in a language; ``lang`` becomes what the text is in."""
    prepare(spark)
    model = language.train(docs.filter(fold(F.col("doc_id")) != HELD_OUT))
    labelled = language.label_languages(docs, model, keep=docs.columns)
    pred = F.col(f"{labelled.columns[-1]}.lang_pred")
    return labelled.filter(pred != language.UNKNOWN).withColumn("lang", pred).select(docs.columns)


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is among ``ids``."""
    name = free_name(docs.columns, "kept_id")
    return docs.join(ids.select(F.col("doc_id").alias(name)), F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of each group of documents that are equal but for white space."""
    prepare(spark)
    return _keep(docs, exact_dedup.mark_copies(docs).filter("kept"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of each group of near duplicates."""
    prepare(spark)
    return _keep(docs, near_dedup.near_duplicate_report(docs).filter("kept"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    prepare(spark)
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    marked = decontaminate.mark_contamination(docs, benchmark, keep=docs.columns)
    return marked.filter(F.size(f"{marked.columns[-1]}.items") == 0).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and of which source."""
    prepare(spark)
    return mixing.mixing_report(docs)


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = job_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
