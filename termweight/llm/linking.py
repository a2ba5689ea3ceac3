"""Groups of linked rows, without comparing all pairs of a group.

A similarity join first puts rows that may be alike under common keys. Here the
keys' members become components: in each round, members outside a key's largest
component meet one member of it, drawn anew, and verified links join
components, so a large group of copies closes after a few comparisons per row. Only keys that
still hold several components are searched in full, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.operators.graph import connected_components
from termweight.session import work_dir

_TILE = 1500


def linked(
    members: DataFrame,
    features: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    search: Callable[[dict[str, np.ndarray]], np.ndarray],
    rounds: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """Components (node, component) and verified links (a, b) of ``members``
    (key, id).

    ``verify`` keeps the rows of true links among pairs (a, b, and other columns). ``search`` gets the
    columns of two tiles that meet (id, component, side and those of
    ``features``, which has one row per id) and returns the pairs (a, b) of
    different components that may be links, one of either side.
    """
    spark = members.sparkSession
    links: DataFrame | None = None
    labels: DataFrame | None = None  # of equal labels, all are linked; the converse comes at the end

    def several(turn: int) -> DataFrame:
        """Members of keys with several labels, and ``most``: the label that most
        of the key's members have, with one of them."""
        now = members.withColumn("component", F.col("id"))
        if labels is not None:
            now = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        drawn = F.min(F.struct(F.xxhash64(F.lit(turn), "id").alias("draw"), F.col("id").alias("hub"))).alias("drawn")
        parts = now.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), drawn)
        most = F.max(F.struct("n", "component", "drawn")).alias("most")
        keys = parts.groupBy("key").agg(F.count(F.lit(1)).alias("components"), F.sum("n").alias("n"), most)
        return now.join(keys.where("components > 1"), "key")

    def verified(pairs: DataFrame) -> DataFrame:
        nonlocal links
        path = work_dir(spark, "links")
        verify(pairs).write.parquet(path)
        found = spark.read.schema(pairs.schema).parquet(path)
        links = found.select("a", "b") if links is None else links.union(found.select("a", "b"))
        return found

    for turn in range(rounds):
        met = several(turn).where(F.col("component") != F.col("most.component"))
        hub = F.min(F.struct("most.drawn.draw", "most.drawn.hub", "most.component")).alias("to")
        pairs = met.groupBy("id").agg(hub).select(F.col("id").alias("a"), F.col("to.hub").alias("b"), F.col("to.component").alias("component"))
        found = verified(pairs)
        if found.isEmpty():
            break
        moved = found.select(F.col("a").alias("id"), "component")
        labels = moved if labels is None else moved.union(labels.join(moved, "id", "left_anti"))
    groups = connected_components(links)
    labels = groups.withColumnRenamed("node", "id")
    found = verified(_searched(several(rounds), features, search))
    return (groups if found.isEmpty() else _joined(groups, found)), links


def _joined(groups: DataFrame, found: DataFrame) -> DataFrame:
    """``groups`` after further links, which only need to join whole components."""
    ends = found.select("a", "b")
    for end in ("a", "b"):
        named = groups.select(F.col("node").alias(end), "component")
        ends = ends.join(named, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    whole = connected_components(ends).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    nodes = groups.select("node", "component").union(whole.select("component", "component")).distinct()
    return nodes.join(whole, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def _searched(mixed: DataFrame, features: DataFrame, search: Callable[[dict[str, np.ndarray]], np.ndarray]) -> DataFrame:
    """Pairs that ``search`` finds under each key. A key's members are dealt to
    tiles, and each two tiles meet. Of keys with the same members one is enough,
    and a pair comes out under the smallest key that both have, so just once."""
    whole = F.struct(F.bit_xor(F.xxhash64("id")).alias("members"), F.count(F.lit(1)).alias("n")).alias("bag")
    one = mixed.groupBy("key").agg(whole).groupBy("bag").agg(F.min("key").alias("key")).select("key")
    tiles = F.ceil(F.col("n") / _TILE).cast("int")
    searched = mixed.join(one, "key", "left_semi")
    features = features.join(searched.groupBy("id").agg(F.collect_set("key").alias("keys")), "id")
    dealt = searched.withColumn("tile", F.pmod(F.xxhash64("id"), tiles).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    # Of two tiles, the lower is side 0; a tile that meets itself is both.
    own = dealt.select(
        "key", "id", "component", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"),
        F.when(F.col("tile") == F.col("other"), -1).otherwise((F.col("tile") > F.col("other")).cast("int")).alias("side"),
    )

    def meetings(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "x", "y"])
        keys = {i: frozenset(own) for i, own in zip(rows["id"], rows.pop("keys"))}
        columns = {name: rows[name].to_numpy() for name in rows.columns}
        new = np.any([columns[c][1:] != columns[c][:-1] for c in ("key", "x", "y")], axis=0)
        bounds = [0, *(np.flatnonzero(new) + 1), len(rows)]
        found = []
        for i, j in zip(bounds, bounds[1:]):
            pairs = search({name: c[i:j] for name, c in columns.items()}).tolist()
            found += [(a, b) for a, b in pairs if min(keys[a] & keys[b]) == columns["key"][i]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # Most meetings are small, so a task gets many at a time.
    # A stated number of partitions also keeps adaptive execution from joining
    # them into one task: the rows are few bytes but much work.
    tasks = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch = F.pmod(F.xxhash64("key", "x", "y"), F.lit(16 * tasks))
    dealt = own.join(features, "id").withColumn("batch", batch).repartition(tasks, "batch")
    return dealt.groupBy("batch").applyInPandas(meetings, "a bigint, b bigint")
