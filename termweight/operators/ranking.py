"""Ordering, ranking and capping of scores.

Ranks are computed without a global window: the rows are range-partitioned
and sorted by Spark, the sorted result is checkpointed so that it is fixed,
each partition's size is counted (one number per partition reaches the
driver), and a row's rank is its partition's offset plus its position inside
the partition. Per-group top-k uses ``row_number`` filters, which Spark turns
into a partial group limit before the shuffle, so a huge group never reaches
one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweight.functions.numbers import score_text
from termweight.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def score_order() -> list[Column]:
    """The report order: score descending, then word, then doc_id, strings
    compared by their UTF-8 bytes (Spark's binary string order)."""
    return [F.col("score").desc(), F.col("word").asc(), F.col("doc_id").asc()]


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Add a gap-free 1-based rank in ``order`` (within ``partition_by`` groups).

    The order must be total (unique keys) for ranks to be deterministic. The
    result comes back sorted by (group, rank), partition by partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(c).asc() for c in partition_by] + list(order)
    tagged = (
        df.orderBy(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: how many rows stand before it.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    mask = (1 << _ROW_BITS) - 1
    position = (F.col("_offset") + F.col("_row").bitwiseAND(F.lit(mask))).cast("bigint")
    with_pos = tagged.join(F.broadcast(offsets), on="_part").withColumn("_pos", position).drop("_offset")
    if partition_by:
        firsts = with_pos.groupBy(*partition_by).agg(F.min("_pos").alias("_first"))
        with_pos = with_pos.join(firsts, on=list(partition_by), how="inner")
        rank = F.col("_pos") - F.col("_first") + 1
    else:
        rank = F.col("_pos") + 1
    out = with_pos.withColumn(rank_col, rank.cast("bigint"))
    if partition_by:
        out = out.sortWithinPartitions("_pos")
    return out.drop("_part", "_row", "_pos", "_first")


def sort_scores(scores: DataFrame, limit: int | None = 20) -> DataFrame:
    """Scores ranked by score descending, then word, then doc_id; the first
    ``limit`` rows, or all of them for ``limit=None``. Columns: rank, word,
    doc_id, score."""
    if limit is None:
        ranked = rank_rows(scores, score_order())
    else:
        if limit < 0:
            raise ValueError("limit must be non-negative")
        # TakeOrderedAndProject: each partition keeps its top rows, then one
        # merge of at most limit * partitions rows.
        top = scores.orderBy(*score_order()).limit(limit)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*score_order())).cast("bigint"))
    return ranked.select("rank", "word", "doc_id", "score")


def cap_per_score(scores: DataFrame, k: int = 20) -> DataFrame:
    """At most ``k`` rows per distinct score value, the first by word, then
    doc_id. The cap is per score, not overall."""
    w = Window.partitionBy("score").orderBy(F.col("word").asc(), F.col("doc_id").asc())
    return scores.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def score_report(capped: DataFrame) -> DataFrame:
    """The ranked report of capped scores: rank, score_text (at most six
    decimals), word, doc_id, in rank order."""
    ranked = rank_rows(capped.select("word", "doc_id", "score"), score_order())
    return ranked.select("rank", score_text(F.col("score")).alias("score_text"), "word", "doc_id")


def top_k_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group of ``group_col``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(group_col).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_terms_per_document(scores: DataFrame, k: int = 10) -> DataFrame:
    """Each document's k best words by score, then word. Columns: doc_id,
    rank, word, score."""
    ranked = top_k_per_group(scores, "doc_id", [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("doc_id", "rank", "word", "score")


def top_documents_per_term(scores: DataFrame, k: int = 5) -> DataFrame:
    """Each word's k best documents by score, then doc_id. Columns: word,
    rank, doc_id, score."""
    ranked = top_k_per_group(scores, "word", [F.col("score").desc(), F.col("doc_id").asc()], k)
    return ranked.select("word", "rank", "doc_id", "score")
