"""Term-weight scores of (word, document) pairs.

score = round9((word_count / doc_length) * log10(N div doc_freq))

The ratio N / doc_freq is an integer division by default, so a word in more
than half of the documents scores exactly 0 and is still output. With
``idf="real"`` the ratio is a real number. There is no smoothing and no
vector normalization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweight.functions.numbers import round9
from termweight.operators.counts import doc_freq, join_doc_freq

IDF_MODES = ("integer", "real")


def check_n_docs(n_docs: int) -> int:
    """Validate a corpus size: a positive integer."""
    if n_docs is None or int(n_docs) != n_docs or n_docs <= 0:
        raise ValueError(f"corpus size must be a positive integer, got {n_docs!r}")
    return int(n_docs)


def idf_ratio(n_docs: int | Column, doc_freq_col: Column, idf: str = "integer") -> Column:
    """N / doc_freq, truncated for ``idf="integer"``."""
    if idf not in IDF_MODES:
        raise ValueError(f"idf must be one of {IDF_MODES}, got {idf!r}")
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs).cast("bigint")
    if idf == "integer":
        return F.call_function("div", n.cast("bigint"), doc_freq_col.cast("bigint")).cast("double")
    return n.cast("double") / doc_freq_col.cast("double")


def score_column(
    word_count: Column, doc_length: Column, doc_freq_col: Column, n_docs: int | Column, idf: str = "integer"
) -> Column:
    """The rounded score of one posting. Fails at run time if a document
    frequency exceeds N, which would give a logarithm of zero."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs).cast("bigint")
    raw = (word_count.cast("double") / doc_length.cast("double")) * F.log10(idf_ratio(n, doc_freq_col, idf))
    guarded = F.when(
        doc_freq_col > n,
        F.raise_error(F.concat(F.lit("corpus size is below a document frequency: "), doc_freq_col.cast("string"))),
    ).otherwise(raw)
    return round9(guarded)


def score_with_doc_freq(joined: DataFrame, n_docs: int, idf: str = "integer") -> DataFrame:
    """Scores of postings that already carry ``doc_freq``."""
    n = check_n_docs(n_docs)
    return joined.select(
        "word",
        "doc_id",
        score_column(F.col("word_count"), F.col("doc_length"), F.col("doc_freq"), n, idf).alias("score"),
    )


def tfidf_join(postings: DataFrame, n_docs: int, doc_freqs: DataFrame | None = None, idf: str = "integer") -> DataFrame:
    """Scores through a join of the postings with the document frequencies.

    The frequencies are aggregated with a map-side partial step and stored;
    ``join_doc_freq`` then leaves the postings where they are unless there are
    very many words. Pass ``doc_freqs`` to reuse them.
    """
    freqs = doc_freqs if doc_freqs is not None else doc_freq(postings)
    return score_with_doc_freq(join_doc_freq(postings, freqs), n_docs, idf)


def tfidf_window(postings: DataFrame, n_docs: int, idf: str = "integer") -> DataFrame:
    """Scores with the document frequency counted by a window over each word.

    Same rows as ``tfidf_join``; one shuffle fewer, but every posting of a
    word sits in one task, so it suits corpora without very common words.
    """
    n = check_n_docs(n_docs)
    df_col = F.count(F.lit(1)).over(Window.partitionBy("word"))
    return postings.select("word", "doc_id", "word_count", "doc_length", df_col.alias("doc_freq")).select(
        "word",
        "doc_id",
        score_column(F.col("word_count"), F.col("doc_length"), F.col("doc_freq"), n, idf).alias("score"),
    )
