"""Counting: occurrences per (word, document), document lengths, document
frequencies and the join of frequencies to postings.

Every count is a hash aggregation with a map-side partial step, so a hot
word or a huge document is pre-aggregated before the shuffle. Lengths and
frequencies are stored before they are joined, so their number is known: up to
a million of them go to all tasks and the counts stay where they are. Beyond
that the join shuffles both sides, where adaptive execution can split a skewed
key; a window would send a whole document, or word, to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweight.operators.joins import broadcast_if_small
from termweight.session import stored


def word_count(tokens: DataFrame) -> DataFrame:
    """One row per (word, doc_id) with its number of kept tokens."""
    return tokens.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("word_count"))


def doc_lengths(counts: DataFrame) -> DataFrame:
    """One row per document with its number of kept tokens."""
    return counts.groupBy("doc_id").agg(F.sum("word_count").cast("bigint").alias("doc_length"))


def words_per_doc(counts: DataFrame) -> DataFrame:
    """The postings: counts with each document's total of kept tokens.
    ``counts`` is read twice, so it should be stored."""
    lengths = broadcast_if_small(stored(doc_lengths(counts), "doc-lengths"))
    return counts.join(lengths, on="doc_id", how="inner").select(
        "word", "doc_id", "word_count", "doc_length"
    )


def words_per_doc_window(counts: DataFrame) -> DataFrame:
    """The postings through a window over each document.

    Same rows as ``words_per_doc``; it saves a join but holds a whole
    document in one task, so it only suits corpora without huge documents.
    """
    return counts.select(
        "word",
        "doc_id",
        "word_count",
        F.sum("word_count").over(Window.partitionBy("doc_id")).cast("bigint").alias("doc_length"),
    )


def doc_freq(postings: DataFrame, distinct_docs: bool = False) -> DataFrame:
    """One row per word with the number of documents that contain it.

    Postings have one row per (word, doc_id), so counting rows counts
    documents. ``distinct_docs=True`` counts distinct doc_id values instead,
    for inputs that may repeat a pair.
    """
    agg = F.count_distinct("doc_id") if distinct_docs else F.count(F.lit(1))
    return postings.groupBy("word").agg(agg.cast("bigint").alias("doc_freq"))


def join_doc_freq(postings: DataFrame, doc_freqs: DataFrame) -> DataFrame:
    """Attach each word's document frequency to its postings (many to one)."""
    known = broadcast_if_small(stored(doc_freqs.select("word", "doc_freq"), "word-freqs"))
    return postings.join(known, on="word", how="inner").select(
        *postings.columns, "doc_freq"
    )
