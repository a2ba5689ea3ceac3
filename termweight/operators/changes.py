"""Differences between near copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.operators.joins import broadcast_if_small
from termweight.session import stored


def copy_changes(corpus: DataFrame, components: DataFrame) -> DataFrame:
    """doc_id, component, text, in_doc and in_first for each line text that a
    near copy holds more or less often than the first document of its group.

    ``components`` has doc_id and component (the doc_id of the first). Texts are
    compared exactly; the order of lines does not matter. Only lines of near
    copies move.
    """
    components = stored(components.select("doc_id", "component"), "copy-groups")
    counts = corpus.join(broadcast_if_small(components.select("doc_id")), "doc_id", "left_semi").groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("n"))
    copies = components.where("doc_id <> component")
    none = F.lit(0).cast("bigint")
    own = counts.join(copies, "doc_id").select("doc_id", "component", "text", F.col("n").alias("in_doc"), none.alias("in_first"))
    firsts = counts.select(F.col("doc_id").alias("component"), "text", "n").join(copies, "component")
    firsts = firsts.select("doc_id", "component", "text", none.alias("in_doc"), F.col("n").alias("in_first"))
    both = own.union(firsts).groupBy("doc_id", "component", "text").agg(F.sum("in_doc").alias("in_doc"), F.sum("in_first").alias("in_first"))
    return both.where("in_doc <> in_first")
