"""Corpus profiles: one-row summaries, per-document profiles and
vocabulary distributions, all built from the same counted relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.functions.text import normalize, token_array


def _one_row_join(frames: list[DataFrame]) -> DataFrame:
    """Join one-row frames side by side on a constant key."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), on="_one", how="inner")
    return out.drop("_one")


def vocabulary_summary(n_docs: int, counts: DataFrame, doc_freqs: DataFrame, scores: DataFrame, cap: int = 20) -> DataFrame:
    """One row: n_docs, docs_with_tokens, kept_tokens, distinct_words,
    postings, max_doc_freq, distinct_scores, report_rows.

    The report size is the sum over distinct scores of min(count, cap), so no
    ranking is needed.
    """
    from_counts = counts.agg(
        F.count_distinct("doc_id").alias("docs_with_tokens"),
        F.coalesce(F.sum("word_count"), F.lit(0)).cast("bigint").alias("kept_tokens"),
        F.count(F.lit(1)).alias("postings"),
    )
    from_freqs = doc_freqs.agg(
        F.count(F.lit(1)).alias("distinct_words"), F.max("doc_freq").cast("bigint").alias("max_doc_freq")
    )
    per_score = scores.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    from_scores = per_score.agg(
        F.count(F.lit(1)).alias("distinct_scores"),
        F.coalesce(F.sum(F.least(F.col("n"), F.lit(cap))), F.lit(0)).cast("bigint").alias("report_rows"),
    )
    joined = _one_row_join([from_counts, from_freqs, from_scores])
    return joined.select(
        F.lit(n_docs).cast("bigint").alias("n_docs"),
        "docs_with_tokens",
        "kept_tokens",
        "distinct_words",
        "postings",
        "max_doc_freq",
        "distinct_scores",
        "report_rows",
    )


def document_profiles(documents: DataFrame, corpus: DataFrame, counts: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per counted document: n_lines, raw_tokens, kept_tokens,
    distinct_words, top_score (null when it keeps no token).

    ``documents`` has one row per counted doc_id; the other inputs are the
    corpus lines, the word counts and the scores.
    """
    tokens = F.size(token_array(normalize(F.col("text"))))
    lines = corpus.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(tokens).cast("bigint").alias("raw_tokens")
    )
    kept = counts.groupBy("doc_id").agg(
        F.sum("word_count").cast("bigint").alias("kept_tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    best = scores.groupBy("doc_id").agg(F.max("score").alias("top_score"))
    out = documents.select("doc_id")
    for part in (lines, kept, best):
        out = out.join(part, on="doc_id", how="left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "doc_id",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("raw_tokens", zero).alias("raw_tokens"),
        F.coalesce("kept_tokens", zero).alias("kept_tokens"),
        F.coalesce("distinct_words", zero).alias("distinct_words"),
        "top_score",
    )


def doc_freq_histogram(doc_freqs: DataFrame) -> DataFrame:
    """Words and postings per document-frequency value."""
    return doc_freqs.groupBy("doc_freq").agg(
        F.count(F.lit(1)).alias("words"), F.sum("doc_freq").cast("bigint").alias("postings")
    )


def hapax_words(counts: DataFrame) -> DataFrame:
    """Words occurring exactly once in the corpus, with their document."""
    totals = counts.groupBy("word").agg(F.sum("word_count").alias("total"), F.min("doc_id").alias("doc_id"))
    return totals.where(F.col("total") == 1).select("word", "doc_id")


def zero_idf_words(doc_freqs: DataFrame, n_docs: int) -> DataFrame:
    """Words whose integer N div doc_freq is 1, so every score is 0."""
    ratio = F.call_function("div", F.lit(n_docs).cast("bigint"), F.col("doc_freq"))
    return doc_freqs.where(ratio == 1).select("word", "doc_freq")
