"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns its
whole result. ``documents`` holds doc_id, text, lang, source and n_chars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweight.llm import (
    filter_audit,
    hpy_model,
    line_dedup,
    mixing,
    ngram_join,
    rans,
    secrets,
    simhash,
    spotsigs,
    templates,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they tell a light edit from another text."""
    return spotsigs.edit_robustness(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from ``labels``."""
    return toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose word 5-grams overlap by 0.8 or more."""
    return ngram_join.near_copy_report(_table(spark, tables_dir, "documents"))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold questions of ``benchmark``, re-parameterised or not."""
    return templates.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold credentials."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of sources to target weights takes from each document."""
    return mixing.mixture(_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of documents that repeat earlier ones, up to a few edits."""
    return line_dedup.repeated_lines(_table(spark, tables_dir, "documents"))


def token_counts_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of all documents."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of the training ones."""
    return hpy_model.scores(_table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, and the index read back from them."""
    return rans.token_files(_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    counts = filter_audit.failure_counts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return filter_audit.filter_interactions(counts)


def near_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints differ in few bits."""
    return simhash.near_copy_report(_table(spark, tables_dir, "documents"))
