"""Groups of documents by subject: k-means on the sphere of unit vectors.

A first grouping comes from k-means over hashed vectors of fixed width. It is
then refined over the real words: centres are tables by word, so neither the
vocabulary nor the documents have to fit into one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.session import checkpoint_root

_WIDTH = 1024  # of the hashed vectors


def _dense(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """doc_id and features, the whole vector, from its filled places (slot, x)."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            piece = batch.iloc[i : i + rows]
            vectors = np.zeros((len(piece), _WIDTH + 1))
            # The last place keeps vectors off zero, which has no direction.
            vectors[:, _WIDTH] = 1e-6
            vectors[np.repeat(np.arange(len(piece)), piece["slot"].map(len)), np.concatenate(piece["slot"].to_list())] = np.concatenate(piece["x"].to_list())
            yield pd.DataFrame({"doc_id": piece["doc_id"], "features": list(vectors)})


def _first_groups(weights: DataFrame, k: int, seed: int) -> DataFrame:
    """doc_id and cluster by k-means over hashed vectors."""
    slot = F.pmod(F.xxhash64("word"), F.lit(_WIDTH)).cast("int")
    sign = F.when(F.pmod(F.xxhash64(F.lit("sign"), "word"), F.lit(2)) == 0, 1.0).otherwise(-1.0)
    sums = weights.groupBy("doc_id", slot.alias("slot")).agg(F.sum(F.col("weight") * sign).alias("x"))
    entries = sums.groupBy("doc_id").agg(F.collect_list(F.struct("slot", "x")).alias("e")).select("doc_id", "e.slot", "e.x")
    filled = entries.mapInPandas(_dense, f"doc_id {weights.schema['doc_id'].dataType.simpleString()}, features array<double>")
    vectors = filled.select("doc_id", array_to_vector("features").alias("features")).checkpoint()
    model = KMeans(k=k, distanceMeasure="cosine", maxIter=50, seed=seed, predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("doc_id", "cluster")


def _cosines(weights: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """doc_id, cluster and near: each document's cosine with every cluster's
    centre, null for clusters without documents."""
    sums = weights.join(groups, "doc_id").groupBy("word", "cluster").agg(F.sum("weight").alias("x")).checkpoint()
    # One row per cluster.
    norms = sums.groupBy("cluster").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
    units = sums.join(norms, "cluster").select("word", "cluster", (F.col("x") / F.col("norm")).alias("x"))
    centres = units.groupBy("word").agg(*[F.coalesce(F.sum(F.when(F.col("cluster") == i, F.col("x"))), F.lit(0.0)).alias(f"c{i}") for i in range(k)])
    products = weights.join(centres, "word").groupBy("doc_id").agg(*[F.sum(F.col("weight") * F.col(f"c{i}")).alias(f"c{i}") for i in range(k)])
    return products.join(groups, "doc_id").select("doc_id", "cluster", F.array(*[f"c{i}" for i in range(k)]).alias("near"))


def document_clusters(weights: DataFrame, k: int = 16, seed: int = 7) -> DataFrame:
    """doc_id, cluster (0 to k - 1) and cosine with the cluster's centre for
    every document of ``weights`` (doc_id, word, weight; unit vectors).

    Documents move to their nearest centre until at most one in 200 has another
    centre nearer by more than 0.01. A cluster that has run empty restarts from
    the document farthest from its centre, so all are used if there are at
    least ``k`` different vectors.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    checkpoint_root(weights.sparkSession)
    weights = weights.checkpoint()
    if weights.isEmpty():
        return weights.select("doc_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("cosine"))
    groups = _first_groups(weights, k, seed).checkpoint()
    while True:
        near = _cosines(weights, groups, k)
        own = F.element_at("near", F.col("cluster") + 1)
        rows = near.select("doc_id", "cluster", own.alias("cosine"), F.array_max("near").alias("best"), "near").checkpoint()
        nearer = F.count_if(F.col("best") > F.col("cosine") + 0.01)
        # At most k cluster numbers.
        n, away, used, farthest = rows.agg(
            F.count(F.lit(1)), nearer, F.collect_set("cluster"), F.min(F.struct("cosine", "doc_id"))
        ).first()
        free = sorted(set(range(k)) - set(used))
        restart = bool(free) and farthest["cosine"] < 1 - 1e-9
        if 200 * away <= n and not restart:
            return rows.select("doc_id", "cluster", "cosine")
        # A document stays unless another centre is truly nearer.
        nearest = F.when(F.col("best") > F.col("cosine") + 1e-9, F.array_position("near", F.col("best")).cast("int") - 1).otherwise(F.col("cluster"))
        if restart:
            nearest = F.when(F.col("doc_id") == farthest["doc_id"], free[0]).otherwise(nearest)
        groups = rows.select("doc_id", nearest.alias("cluster"))
