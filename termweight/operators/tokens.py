"""From corpus lines to kept tokens: normalize, tokenize, drop short tokens
and stop words.

All four steps are narrow transformations that Spark pipelines into one pass
over the lines; the stop list is joined by a broadcast anti-join when its size
is checked to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.functions.text import at_least_utf16, normalize, token_array
from termweight.operators.joins import broadcast_if_small


def normalize_text(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace ``text`` by ``norm_text``: digits and , ; . : ! ? ( ) deleted,
    - ' " turned into spaces, lower-cased. Other columns are kept."""
    keep = [c for c in corpus.columns if c != text_col]
    return corpus.select(*keep, normalize(F.col(text_col)).alias("norm_text"))


def tokenize(normalized: DataFrame, text_col: str = "norm_text") -> DataFrame:
    """One row per token occurrence of the normalized text: the other columns,
    ``pos`` (0-based position among the line's tokens) and ``word``."""
    keep = [c for c in normalized.columns if c != text_col]
    return normalized.select(*keep, F.posexplode(token_array(F.col(text_col))).alias("pos", "word"))


def filter_short_tokens(tokens: DataFrame, min_length: int = 4) -> DataFrame:
    """Keep tokens of at least ``min_length`` UTF-16 code units."""
    return tokens.where(at_least_utf16(F.col("word"), min_length))


def stop_list_side(stopwords: DataFrame) -> DataFrame:
    """The stop list as the build side of the anti-join: distinct words,
    broadcast when its size is checked to be small."""
    return broadcast_if_small(stopwords.select(F.col("word")).distinct())


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, prepared: bool = False) -> DataFrame:
    """Drop tokens equal, as exact strings, to an entry of the stop list.
    ``prepared=True`` takes a list already passed through ``stop_list_side``
    (for jobs that reuse one list across many batches)."""
    stop = stopwords if prepared else stop_list_side(stopwords)
    return tokens.join(stop, on="word", how="left_anti").select(*tokens.columns)


def kept_tokens(
    corpus: DataFrame, stopwords: DataFrame, min_length: int = 4, text_col: str = "text", prepared: bool = False
) -> DataFrame:
    """The whole cleaning chain: normalize, tokenize, length filter, stop words."""
    return (
        corpus.transform(lambda df: normalize_text(df, text_col))
        .transform(tokenize)
        .transform(lambda df: filter_short_tokens(df, min_length))
        .transform(lambda df: remove_stopwords(df, stopwords, prepared))
    )
