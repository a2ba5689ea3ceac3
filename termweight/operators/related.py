"""Related words: words that are used in the same surroundings.

How often words stand near each other is counted in Spark and weighed by how far
that exceeds chance. A factorisation of these weights gives each word a short
vector; words with similar surroundings get similar ones, even if they never meet.

Only words of a least frequency take part. Their number grows about with the
root of the corpus, so comparing all their vectors, block by block, grows no
faster than reading the corpus does.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.functions.text import at_least_utf16, normalize, token_array
from termweight.operators.joins import broadcast_if_small
from termweight.operators.ranking import rank_rows, top_k_per_group
from termweight.session import stored


def _neighbours(tokens: Column, reach: int) -> Column:
    """All (word, near) with ``near`` at most ``reach`` places after ``word``."""
    rest = lambda distance: F.greatest(F.size(tokens) - distance, F.lit(0))
    pairs = [
        F.arrays_zip(F.slice(tokens, F.lit(1), rest(d)).alias("word"), F.slice(tokens, F.lit(d + 1), rest(d)).alias("near"))
        for d in range(1, reach + 1)
    ]
    return F.concat(*pairs)


def surroundings(corpus: DataFrame, vocabulary: DataFrame, reach: int = 5, min_length: int = 4) -> DataFrame:
    """id, near and weight for words of ``vocabulary`` (id, word) that stand within
    ``reach`` tokens of each other in a line more often than by chance. The
    weight is the logarithm of how much more often; short tokens are passed over."""
    tokens = F.filter(token_array(normalize(F.col("text"))), lambda token: at_least_utf16(token, min_length))
    lines = corpus.select(tokens.alias("tokens")).where(F.size("tokens") > 1)
    pairs = lines.select(F.explode(_neighbours(F.col("tokens"), reach)).alias("pair")).select("pair.*").where("word != near")
    known = broadcast_if_small(vocabulary.select("id", "word"))
    pairs = pairs.join(known, "word").select("id", F.col("near").alias("word"))
    pairs = pairs.join(known.withColumnRenamed("id", "near"), "word").select("id", "near")
    pairs = pairs.groupBy(F.least("id", "near").alias("id"), F.greatest("id", "near").alias("near")).agg(F.count(F.lit(1)).alias("n"))
    pairs = stored(pairs, "word-neighbours")
    both = pairs.unionByName(pairs.select(F.col("near").alias("id"), F.col("id").alias("near"), "n"))
    sums = stored(both.groupBy("id").agg(F.sum("n").alias("total")), "word-neighbour-sums")
    everything = float(sums.agg(F.sum("total")).first()[0] or 0)
    near_sums = sums.select(F.col("id").alias("near"), F.col("total").alias("near_total"))
    ratio = F.col("n") * everything / (F.col("total").cast("double") * F.col("near_total"))
    return both.join(sums, "id").join(near_sums, "near").select("id", "near", F.ln(ratio).alias("weight")).where("weight > 0")


def word_vectors(weights: DataFrame, rank: int = 48) -> DataFrame:
    """id and vector (unit length) of every word that has surroundings."""
    if weights.isEmpty():
        return weights.select("id", F.array().cast("array<float>").alias("vector"))
    als = ALS(rank=rank, maxIter=8, regParam=0.1, alpha=4.0, implicitPrefs=True, seed=7, userCol="id", itemCol="near", ratingCol="weight")
    factors = als.fit(weights).userFactors
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda sum_, x: sum_ + x * x))
    return factors.select("id", F.transform("features", lambda x: (x / F.greatest(length, F.lit(1e-12))).cast("float")).alias("vector"))


def nearest(vectors: DataFrame, k: int, n_blocks: int, rank: int = 48) -> DataFrame:
    """id, rank, other: the ``k`` other rows of ``vectors`` (id, vector) with the
    highest cosine, then the lowest id. Rows meet in pairs of blocks, each a task
    of bounded size that hands on its ``k`` best only. A null vector is like no other."""

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        return np.array([np.zeros(rank, np.float32) if v is None else v for v in rows["vector"]], np.float32).reshape(len(rows), rank)

    def compared(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("id")
        likeness = np.round(matrix(asked) @ matrix(others).T, 5)
        ids, other_ids = asked["id"].to_numpy(), others["id"].to_numpy()
        likeness[ids[:, None] == other_ids[None, :]] = -np.inf
        best = np.argsort(-likeness, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({"id": np.repeat(ids, best.shape[1]), "other": other_ids[best].ravel()})
        found["likeness"] = np.take_along_axis(likeness, best, 1).ravel()
        return found[found["id"] != found["other"]]

    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    own = (F.col("id") % n_blocks).cast("int")
    asked = vectors.select("id", "vector", own.alias("a"), blocks.alias("b")).groupBy("a", "b")
    others = vectors.select("id", "vector", blocks.alias("a"), own.alias("b")).groupBy("a", "b")
    met = asked.cogroup(others).applyInPandas(compared, "id int, other int, likeness float")
    return top_k_per_group(met, "id", [F.col("likeness").desc(), F.col("other")], k).select("id", "rank", "other")


def related_words(corpus: DataFrame, kept: DataFrame, k: int = 10, min_count: int = 50, block: int = 2048) -> DataFrame:
    """word, rank and related_word: for every word that comes at least
    ``min_count`` times in ``kept``, the ``k`` others with the most similar
    surroundings in the lines of ``corpus``, most similar first; all others if
    there are fewer. Ties go by word, and so do words without any surroundings."""
    counts = kept.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    words = rank_rows(counts.select("word"), [F.col("word")], rank_col="id")
    words = stored(words.select(F.col("id").cast("int").alias("id"), "word"), "common-words")
    vectors = word_vectors(surroundings(corpus, words))
    vectors = stored(words.select("id").join(vectors, "id", "left"), "word-vectors")
    found = nearest(vectors, k, max(1, math.ceil(words.count() / block)))
    others = words.select(F.col("id").alias("other"), F.col("word").alias("related_word"))
    return found.join(words, "id").join(others, "other").select("word", "rank", "related_word")
