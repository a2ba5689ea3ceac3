"""Approximate statistics in bounded memory.

The vocabulary size uses Spark's HyperLogLog++ aggregate. Document and token
frequencies use a count-min sketch built as a DataFrame aggregation: each
item adds its weight to one counter in each of ``depth`` rows of ``width``
counters, chosen by independent hashes. The sketch has at most
depth × width rows whatever the corpus size, so it is broadcast to read the
estimates back; an estimate is the smallest of a word's counters and never
lies below the true value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_vocabulary_size(tokens: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: distinct_words_est, a HyperLogLog++ estimate of the number
    of distinct words with relative standard deviation ``rsd``."""
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words_est"))


def sketch_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """Width and depth of a count-min sketch that overestimates by at most
    epsilon × total with probability at least 1 - delta per item."""
    return math.ceil(math.e / epsilon), math.ceil(math.log(1 / delta))


def _buckets(word: Column, width: int, depth: int) -> Column:
    """Array of (row, bucket) pairs of a word, one per sketch row."""
    return F.array(
        *[
            F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(i), word), F.lit(width)).alias("bucket"))
            for i in range(depth)
        ]
    )


def count_min_sketch(items: DataFrame, weight: str | None, width: int, depth: int) -> DataFrame:
    """The sketch of ``items`` (a word column and an optional weight column)
    as rows (row, bucket, total); at most width × depth rows."""
    w = F.col(weight) if weight else F.lit(1)
    cells = items.select(F.explode(_buckets(F.col("word"), width, depth)).alias("c"), w.alias("_w"))
    return cells.groupBy(F.col("c.row").alias("row"), F.col("c.bucket").alias("bucket")).agg(
        F.sum("_w").cast("bigint").alias("total")
    )


def sketch_estimates(words: DataFrame, sketch: DataFrame, width: int, depth: int) -> DataFrame:
    """The estimate of each distinct word of ``words``: word, estimate."""
    probes = words.select("word", F.explode(_buckets(F.col("word"), width, depth)).alias("c")).select(
        "word", F.col("c.row").alias("row"), F.col("c.bucket").alias("bucket")
    )
    # The sketch has at most width × depth rows, so broadcasting it is bounded.
    hits = probes.join(F.broadcast(sketch), on=["row", "bucket"], how="left")
    return hits.groupBy("word").agg(F.min(F.coalesce(F.col("total"), F.lit(0))).cast("bigint").alias("estimate"))


def approx_doc_freq(postings: DataFrame, epsilon: float = 0.001, delta: float = 0.001) -> DataFrame:
    """word, doc_freq_est: a count-min estimate of each word's document
    frequency, never below it and at most epsilon × postings above it for
    all but a fraction delta of words."""
    width, depth = sketch_shape(epsilon, delta)
    sketch = count_min_sketch(postings.select("word"), None, width, depth)
    words = postings.select("word").distinct()
    return sketch_estimates(words, sketch, width, depth).withColumnRenamed("estimate", "doc_freq_est")


def approx_heavy_terms(counts: DataFrame, share: float = 0.005, epsilon: float = 0.0005, delta: float = 0.001) -> DataFrame:
    """word, tokens_est for the words whose estimated number of kept tokens
    reaches ``share`` of all kept tokens. Estimates never lie below the true
    count, so no heavy word is missed, and exceed it by at most epsilon × T
    with probability 1 - delta."""
    width, depth = sketch_shape(epsilon, delta)
    weighted = counts.select("word", "word_count")
    sketch = count_min_sketch(weighted, "word_count", width, depth)
    # Every token lands in each sketch row once, so one row's total is T.
    total = sketch.where(F.col("row") == 0).agg(F.sum("total")).first()[0] or 0
    words = counts.select("word").distinct()
    est = sketch_estimates(words, sketch, width, depth)
    return est.where(F.col("estimate") >= F.lit(share * total)).select(
        "word", F.col("estimate").alias("tokens_est")
    )


def approx_doc_length_quantiles(postings: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """q, doc_length_est: approximate quantiles of document length over the
    documents with a kept token. Each estimate is the length of a real
    document, with rank error at most 1 / accuracy."""
    lengths = postings.select("doc_id", "doc_length").dropDuplicates(["doc_id"])
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = lengths.agg(F.percentile_approx("doc_length", qs, accuracy).alias("est"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("est").alias("v"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.v").cast("bigint").alias("doc_length_est")
    )
