"""Summaries of documents: the lines whose words weigh most in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.operators.joins import broadcast_if_small
from termweight.operators.ranking import top_k_per_group
from termweight.operators.tokens import kept_tokens
from termweight.session import stored


def document_summaries(corpus: DataFrame, stopwords: DataFrame, scores: DataFrame, k: int = 3, min_tokens: int = 5) -> DataFrame:
    """doc_id, rank, line_id, text and weight of each document's ``k`` best
    lines of ``corpus`` (line_id, doc_id, text).

    A line's weight is the mean score of its kept tokens, repeats included, to
    twelve decimals; equal weights rank by line_id. Lines of fewer than
    ``min_tokens`` kept tokens take no part, so that a single rare word is no
    summary. Scores are summed as decimals, so the order of rows is no matter.
    """
    # Documents and words meet as hashes, which are much shorter; texts stay where they are.
    hashed = lambda df, *more: df.select(F.xxhash64("doc_id").alias("_doc"), F.xxhash64("word").alias("_word"), *more)
    corpus = corpus.where(F.col("doc_id").isNotNull())
    tokens = hashed(kept_tokens(corpus.select("line_id", "doc_id", "text"), stopwords), "line_id")
    total = F.sum(F.col("score").cast("decimal(18,9)")).cast("double")
    lines = tokens.join(hashed(scores, "score"), ["_doc", "_word"]).groupBy("_doc", "line_id").agg(F.count(F.lit(1)).alias("_n"), total.alias("_total"))
    weighed = lines.where(F.col("_n") >= min_tokens).select("_doc", "line_id", F.round(F.col("_total") / F.col("_n"), 12).alias("weight"))
    best = top_k_per_group(weighed, "_doc", [F.col("weight").desc(), F.col("line_id").asc()], k)
    best = broadcast_if_small(stored(best, "best-lines"))
    texts = corpus.select("line_id", "doc_id", "text", F.xxhash64("doc_id").alias("_doc"))
    return texts.join(best, ["_doc", "line_id"]).select("doc_id", "rank", "line_id", "text", "weight")
