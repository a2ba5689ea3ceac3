"""Combining input folders into one corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def corpus_union(first: DataFrame, second: DataFrame) -> DataFrame:
    """UNION ALL of two corpora by column name. Files with the same name
    become one document because the document id is the file name."""
    return first.unionByName(second, allowMissingColumns=True)


def document_sources(corpus: DataFrame, first_dir: str = "corpus_a", second_dir: str = "corpus_b") -> DataFrame:
    """One row per document of the corpus: whether it has lines from each
    input folder and its number of lines over both. Columns: doc_id, in_a,
    in_b, n_lines."""
    return corpus.groupBy("doc_id").agg(
        F.bool_or(F.col("input_dir") == first_dir).alias("in_a"),
        F.bool_or(F.col("input_dir") == second_dir).alias("in_b"),
        F.count(F.lit(1)).alias("n_lines"),
    )
