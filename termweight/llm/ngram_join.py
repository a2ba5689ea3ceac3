"""Near copies of documents: a Jaccard join of word 5-gram sets through a tree
over count vectors.

The n-grams of a text are hashed into groups, and the counts by group are a
point. Two sets can share at most the sum of the coordinate-wise minima of
their points, so a packed tree of bounding boxes over the points finds the few
partners that may reach the threshold, and their sets are compared in full.

A single tree does not spread over a cluster, and in many dimensions most boxes
of a whole corpus meet. So documents first come together under keys of joined
minimum hashes: two documents at the threshold miss all 32 keys with a chance
of 1e-10, and unlike ones rarely share any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from termweight.llm.filters import BitFilter
from termweight.llm.linking import linked
from termweight.llm.text import few_at_a_time, mixed, shingles, utf8
from termweight.session import work_dir

GROUPS, KEYS, ROWS = 1024, 32, 3
NUMERATOR, DENOMINATOR = 80, 100  # least Jaccard index of a link
_LEAF = 16
_MULTIPLIERS = (np.random.default_rng(20).integers(0, 2**31, KEYS * ROWS) * 2 + 1).astype(np.uint32)
_SHIFTS = np.random.default_rng(21).integers(0, 2**32, KEYS * ROWS).astype(np.uint32)


def group_counts(members: np.ndarray) -> np.ndarray:
    """How many members of a set fall into each hash group."""
    return np.bincount((members >> np.uint64(54)).astype(np.int64), minlength=GROUPS)


def _packed(counts: np.ndarray) -> bytes:
    """A byte for each group, or four if one holds more than 255 members."""
    return counts.astype(np.uint8 if counts.max() < 256 else "<u4").tobytes()


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, np.uint8 if len(counts) == GROUPS else "<u4")


def block_keys(members: np.ndarray) -> np.ndarray:
    """The keys under which a non-empty set meets its likely partners."""
    least = np.full(KEYS * ROWS, 2**32 - 1, np.uint32)
    low = members.astype(np.uint32)
    for i in range(0, len(low), 1024):
        values = low[i : i + 1024, None] * _MULTIPLIERS + _SHIFTS
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(least, values.min(axis=0), out=least)
    key = np.arange(KEYS, dtype=np.uint64)
    for column in least.reshape(KEYS, ROWS).T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def linkable(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes link if they share so many members."""
    return DENOMINATOR * shared >= NUMERATOR * (size_a + size_b - shared)


class CountTree:
    """A packed R-tree over group counts: points sorted by size and leading
    coordinates, boxes around runs of them. Boxes and a first look at points use
    sums of neighbouring groups, the last look all groups."""

    def __init__(self, points: np.ndarray) -> None:
        self.given = points
        coarse, sizes = self.coarse(points), points.sum(axis=1, dtype=np.int64)
        self.order = np.lexsort((*coarse.T[:4], sizes))
        self.points, self.sums, self.sizes = points[self.order], coarse[self.order], sizes[self.order]
        starts = np.arange(0, len(points), _LEAF)
        self.upper = np.maximum.reduceat(self.sums, starts, axis=0)
        self.smallest = self.sizes[starts]

    @staticmethod
    def coarse(points: np.ndarray) -> np.ndarray:
        sums = points.reshape(*points.shape[:-1], -1, 8).sum(axis=-1, dtype=np.uint32)
        return sums.astype(np.uint16) if not sums.size or sums.max() < 2**16 else sums

    def partners(self, point: np.ndarray) -> np.ndarray:
        """Indexes of the points whose sets may link with that of ``point``."""
        size, sums = int(point.sum(dtype=np.int64)), self.coarse(point)
        # Sets whose sizes differ too much cannot link.
        low, high = np.searchsorted(self.sizes, (NUMERATOR * size // DENOMINATOR, DENOMINATOR * size // NUMERATOR + 1))
        boxes = np.arange(low // _LEAF, min(len(self.upper), high // _LEAF + 1))
        shared = np.minimum(self.upper[boxes], sums).sum(axis=1, dtype=np.int64)
        boxes = boxes[linkable(shared, size, self.smallest[boxes])]
        at = (boxes[:, None] * _LEAF + np.arange(_LEAF)).ravel()
        at = at[at < len(self.points)]
        for points, own in ((self.sums, sums), (self.points, point)):
            shared = np.minimum(points[at], own).sum(axis=1, dtype=np.int64)
            at = at[linkable(shared, size, self.sizes[at])]
        return self.order[at]


def _search(rows: dict[str, np.ndarray]) -> np.ndarray:
    ids, components, sides = rows["id"], rows["component"], rows["side"]
    tree = CountTree(np.stack([_unpacked(c) for c in rows["counts"]]))
    found = [np.empty((0, 2), np.int64)]
    for i in np.flatnonzero(sides < 1):
        near = tree.partners(tree.given[i])
        near = near[(components[near] != components[i]) & ((sides[near] == 1) | ((sides[i] == -1) & (ids[near] > ids[i])))]
        found.append(np.stack((np.full(len(near), ids[i]), ids[near]), axis=1))
    return np.concatenate(found)


@F.pandas_udf(BooleanType())
def _link(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")
        both = np.concatenate((x, y))
        both.sort()
        out.append(bool(linkable((both[1:] == both[:-1]).sum(), len(x), len(y))))
    return pd.Series(out, dtype="bool")


def _rows(docs: DataFrame) -> DataFrame:
    """key, text and doc_id. ``key`` stands for id and text of a row; rows that
    are equal in both count as one document."""
    return docs.select(_key().alias("key"), F.col("doc_id").cast("bigint"), utf8().alias("text"))


def _key() -> F.Column:
    return F.xxhash64(F.col("doc_id").isNull(), F.col("doc_id").cast("bigint"), utf8())


def _set_id(members: np.ndarray) -> int | None:
    """A hash of a whole set; an empty one has none."""
    return int((mixed(members).sum(dtype=np.uint64) ^ np.uint64(len(members))).view(np.int64)) if len(members) else None


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in few_at_a_time(batches):
        sets = [shingles(text) for text in batch["text"]]
        yield pd.DataFrame(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_id": pd.array([_set_id(s) for s in sets], "Int64"),
                "blocks": [block_keys(s) if len(s) else [] for s in sets],
            }
        )


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """id, counts and members (the sorted set) of the rows in ``wanted`` (id, key)."""
    keys = BitFilter.sized(wanted, "key")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_at_a_time(batches):
            batch = batch[keys.may_hold(batch["key"].to_numpy())]
            sets = [shingles(text) for text in batch["text"]]
            counts = [_packed(group_counts(s)) for s in sets]
            yield pd.DataFrame({"key": batch["key"], "counts": counts, "members": [s.astype("<u8").tobytes() for s in sets]})

    found = _rows(docs).select("key", "text").mapInPandas(rows, "key bigint, counts binary, members binary")
    return found.join(wanted, "key").select("id", "counts", "members").dropDuplicates(["id"])


def near_copy_components(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per row of ``docs``: key, doc_id, n_shingles, and component, the same for
    all rows that links reach (null for texts without words, which link with
    nothing). Also the links (a, b) found between different shingle sets.

    Documents link when the Jaccard index of their sets is at least 0.8. Rows
    with equal sets are one node, so exact copies are never compared.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "shingles")
    schema = "key bigint, doc_id bigint, n_shingles bigint, set_id bigint, blocks array<bigint>"
    _rows(docs).mapInPandas(_scan, schema).write.parquet(path)
    sets = spark.read.parquet(path)

    keyed = sets.select(F.col("set_id").alias("id"), "key", F.explode("blocks").alias("block"))
    shared = keyed.groupBy("block").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    path = work_dir(spark, "blocks")
    met = keyed.join(shared.select("block"), "block", "left_semi").groupBy("block", "id").agg(F.min("key").alias("key"))
    met.write.parquet(path)
    met = spark.read.parquet(path)

    # The full set of one row for each node that meets another.
    one = met.groupBy("id").agg(F.min("key").alias("key"))
    path = work_dir(spark, "sets")
    _full_sets(docs, one).write.parquet(path)
    full = spark.read.parquet(path)

    def verify(pairs: DataFrame) -> DataFrame:
        side = lambda x: full.select(F.col("id").alias(x), F.col("members").alias(f"members_{x}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(_link("members_a", "members_b")).select(pairs.columns)

    groups, links = linked(met.select(F.col("block").alias("key"), "id"), full.select("id", "counts"), verify, _search)
    rows = sets.select("key", "doc_id", "n_shingles", "set_id")
    found = rows.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    return found.select("key", "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")), links


def near_copy_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id of the component) of
    every row. A document without words is its own component; null ids are
    passed over unless a component has no other."""
    rows, _ = near_copy_components(docs)
    firsts = rows.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = rows.join(firsts, "component", "left")
    own = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return named.select("doc_id", "n_shingles", own.alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each component, that of the smallest doc_id, with its columns
    unchanged. Documents without words all stay; rows equal in id and text
    count once."""
    rows, _ = near_copy_components(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("key")))["key"]
    kept = rows.where(F.col("component").isNotNull()).groupBy("component").agg(first.alias("key")).select("key")
    kept = kept.union(rows.where(F.col("component").isNull()).select("key").distinct())
    whole = docs.select(F.struct(*docs.columns).alias("doc"), _key().alias("key"))
    return whole.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
