"""Near copies by SimHash: documents whose fingerprints differ in few bits.

A fingerprint has a bit for each majority among the hashes of a text's word
triples. The search for near fingerprints rests on a table of their distances
to fixed reference fingerprints: two fingerprints can be no nearer than their
distances to any reference differ, so most pairs are ruled out by the table,
and the rest are compared bit by bit.

A table serves one task. To spread the search, fingerprints first come together
under two of four quarters of their bits: of four quarters, two differing bits
leave two unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from termweight.llm.linking import linked
from termweight.llm.text import utf8, words
from termweight.session import work_dir

DIFFERING, WIDTH, SEED = 2, 3, 42
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 24, np.uint64)
_SLICE = 200_000  # word triples whose bits are counted at a time


def triple_hashes(text: bytes) -> np.ndarray:
    """XXH64 of every run of three words joined by blanks; of all words if there
    are fewer."""
    tokens = words(text)
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.r_[0, ends + 1][: max(min(1, len(tokens)), len(tokens) - WIDTH + 1)].tolist()
    ends = ends[min(WIDTH, len(tokens)) - 1 :].tolist() if tokens else []
    return np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _SLICE):
        part = hashes[i : i + _SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    found = np.fromiter((majority(triple_hashes(text)) for text in texts), np.uint64, len(texts))
    return pd.Series(found.view(np.int64))


def fingerprint(column: str = "text") -> Column:
    """The fingerprint of a text column as a signed 64-bit number; 0 without words."""
    return _fingerprint(utf8(column))


def reference_distances(fingerprints: np.ndarray) -> np.ndarray:
    """A row for each fingerprint, a column for each reference."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ REFERENCES)


def near_pairs(fingerprints: np.ndarray, differing: int = DIFFERING) -> Iterator[tuple[int, np.ndarray]]:
    """Each place with the later ones, in the order of the first reference,
    whose fingerprints differ in at most ``differing`` bits."""
    table = reference_distances(fingerprints).astype(np.int16)
    order = np.argsort(table[:, 0], kind="stable")
    table, bits = table[order], fingerprints.view(np.uint64)[order]
    ends = np.searchsorted(table[:, 0], table[:, 0] + differing, "right")
    for i, end in enumerate(ends):
        near = np.arange(i + 1, end)
        near = near[np.abs(table[near] - table[i]).max(axis=1, initial=0) <= differing]
        yield order[i], order[near[np.bitwise_count(bits[near] ^ bits[i]) <= differing]]


def _search(rows: dict[str, np.ndarray]) -> np.ndarray:
    ids, components, sides = rows["id"], rows["component"], rows["side"]
    found = [np.empty((0, 2), np.int64)]
    for i, near in near_pairs(ids):
        near = near[(components[near] != components[i]) & ((sides[near] != sides[i]) | (sides[i] == -1))]
        found.append(np.stack((np.full(len(near), ids[i]), ids[near]), axis=1))
    return np.concatenate(found)


def _quarters(of: Column) -> Column:
    """The keys of a fingerprint: any two quarters, with their places."""
    part = lambda i: F.shiftrightunsigned(of, 16 * i).bitwiseAND(F.lit(0xFFFF))
    return F.array(*(F.xxhash64(F.lit(4 * i + j), part(i), part(j)) for i, j in combinations(range(4), 2)))


def fingerprint_components(fingerprints: DataFrame) -> DataFrame:
    """fingerprint and component of all that differ from another one in at most
    two bits, directly or through others. Repeated ones count once."""
    spark = fingerprints.sparkSession
    path = work_dir(spark, "fingerprints")
    ids = fingerprints.select(F.col("fingerprint").alias("id")).distinct()
    ids.select("id", F.explode(_quarters(F.col("id"))).alias("key")).write.parquet(path)
    keyed = spark.read.parquet(path)
    several = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    path = work_dir(spark, "met")
    keyed.join(several.select("key"), "key", "left_semi").write.parquet(path)
    met = spark.read.parquet(path)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DIFFERING
    groups, _ = linked(met, met.select("id").distinct(), lambda pairs: pairs.where(near), _search)
    return groups.select(F.col("node").alias("fingerprint"), "component")


def near_copy_report(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row:
    the smallest doc_id that links reach. Documents link when their fingerprints
    differ in at most two bits; texts without words, null ones included, all
    have fingerprint 0. Null ids are passed over unless a component has no
    other."""
    spark = docs.sparkSession
    path = work_dir(spark, "simhash")
    docs.select(F.col("doc_id").cast("bigint"), fingerprint().alias("fingerprint")).write.parquet(path)
    rows = spark.read.parquet(path)
    # Copies are counted by fingerprint first, so a large group is one row from here on.
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = firsts.join(fingerprint_components(rows), "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    whole = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(whole, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
