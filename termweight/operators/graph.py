"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node and component (its smallest node) for every node with an edge.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then itself and its smaller
    neighbours to the smallest of them. Paths shrink by a factor each time, so
    the number of rounds grows with the logarithm of the longest chain. Only
    minima are gathered by node, so a node with very many edges is no burden.
    Self-loops, repeated edges and null ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") < F.col("v"))).distinct().checkpoint()
    state = None
    while True:
        both = links.select("u", "v").union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")).select("v", F.col("m").alias("u")).where("u < v")
        # The same for smaller neighbours: links already run from v down to u.
        large = large.distinct()
        lowest = large.groupBy("v").agg(F.min("u").alias("m"))
        joined = large.join(lowest, "v")
        small = joined.select("v", F.col("m").alias("u")).union(joined.select(F.col("u").alias("v"), F.col("m").alias("u")))
        links = small.where("u < v").distinct().checkpoint()
        total = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if total == state:
            return links.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
                links.select("u", F.col("u").alias("component")).distinct()
            )
        state = total
