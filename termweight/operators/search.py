"""Keyword search over scored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.functions.numbers import round9
from termweight.operators.ranking import top_k_per_group
from termweight.operators.scoring import tfidf_join


def search(postings: DataFrame, n_docs: int, query_words: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query: item_id, rank, doc_id, relevance.

    ``query_words`` has the kept words (item_id, word) of the queries. The
    relevance of a document is the sum of its scores over a query's distinct
    words; documents with a relevance of 0 are not found. Only postings of
    words that some query holds are scored.
    """
    wanted = query_words.select("item_id", "word").distinct()
    scores = tfidf_join(postings.join(wanted.select("word").distinct(), "word", "left_semi"), n_docs)
    met = scores.where(F.col("score") > 0).join(wanted, "word")
    found = met.groupBy("item_id", "doc_id").agg(round9(F.sum("score")).alias("relevance")).where("relevance > 0")
    ranked = top_k_per_group(found, "item_id", [F.col("relevance").desc(), F.col("doc_id").asc()], k)
    return ranked.select("item_id", "rank", "doc_id", "relevance")
