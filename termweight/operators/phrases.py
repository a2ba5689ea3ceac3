"""Two-word phrases: words that follow each other more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.functions.text import at_least_utf16, normalize, token_array
from termweight.operators.tokens import stop_list_side
from termweight.session import checkpoint_root


def word_pairs(corpus: DataFrame, stopwords: DataFrame, min_length: int = 4) -> DataFrame:
    """first_word and second_word for every two neighbouring tokens of a line
    that are both kept. A dropped token between two words separates them.

    Pairs are formed inside each line's token array, so no line is shuffled.
    """
    lines = corpus.select(token_array(normalize(F.col("text"))).alias("_tokens"))
    n = F.greatest(F.size("_tokens") - 1, F.lit(0))
    zipped = F.arrays_zip(F.slice("_tokens", F.lit(1), n).alias("a"), F.slice("_tokens", F.lit(2), n).alias("b"))
    pairs = lines.select(F.explode(zipped).alias("_p")).select(F.col("_p.a").alias("first_word"), F.col("_p.b").alias("second_word"))
    stop = stop_list_side(stopwords)
    for side in ("first_word", "second_word"):
        pairs = pairs.where(at_least_utf16(F.col(side), min_length))
        pairs = pairs.join(stop.withColumnRenamed("word", side), on=side, how="left_anti")
    return pairs.select("first_word", "second_word")


def key_phrases(pairs: DataFrame, min_count: int = 5, min_strength: float = 10.83) -> DataFrame:
    """first_word, second_word, pair_count and strength of the pairs that come
    at least ``min_count`` times, more often than by chance, and whose
    log-likelihood ratio (strength) reaches ``min_strength``."""
    checkpoint_root(pairs.sparkSession)
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("pair_count")).checkpoint()
    total = F.lit(float(counts.agg(F.sum("pair_count")).first()[0] or 0))
    firsts = counts.groupBy("first_word").agg(F.sum("pair_count").alias("_a"))
    seconds = counts.groupBy("second_word").agg(F.sum("pair_count").alias("_b"))
    known = counts.where(F.col("pair_count") >= min_count).join(firsts, "first_word").join(seconds, "second_word")
    n, a, b = F.col("pair_count"), F.col("_a"), F.col("_b")

    def cell(seen, row, column):
        return F.when(seen > 0, seen * F.ln(seen * total / (row.cast("double") * column))).otherwise(0.0)

    ratio = 2 * (
        cell(n, a, b) + cell(a - n, a, total - b) + cell(b - n, total - a, b) + cell(total - a - b + n, total - a, total - b)
    )
    found = known.where(n * total > a.cast("double") * b).withColumn("strength", ratio)
    return found.where(F.col("strength") >= min_strength).select("first_word", "second_word", "pair_count", "strength")
