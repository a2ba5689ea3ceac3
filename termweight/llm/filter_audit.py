"""How five quality filters overlap: what each removes in any order.

What a set of filters removes together is a cooperative game whose players are
the filters. Its potential is computed from the smallest coalitions up; a
filter's fair share of all removals (its Shapley value) is the potential of all
filters minus that of all but it. The difference between two coalitions is what
a filter removes when it runs after the others.

Documents enter as counts by the set of filters that they fail, so whatever the
size of the corpus, a part of it is one row of 32 counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
_SPACE = r"[\x20\x09-\x0D]+"
_COUNTS = ("n", "good", "toxic")


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each filter that looks at it alone: under 200 words;
    under half of the words distinct; over 2% capitals; any of ``#$%&*|``."""
    words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [n < 200, 100 * distinct < 50 * n, 100 * capitals > 2 * F.length(text), text.rlike("[#$%&*|]")]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part (the source; null counts as empty), failed (one bit per filter, A
    lowest), and the documents with that pair: n, good (quality 1), toxic.

    The last filter fails a text that a smaller doc_id has, anywhere in
    ``docs``; a null id is larger than all others, and rows of one id with the
    same text all count as the first. Null texts count as empty. Of repeated
    labels of a document the highest counts. Equal texts fail the same text
    filters, so after a hash of the text has been taken no text moves, and
    copies are counted before they meet.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    failed = sum((f.cast("int") * F.lit(1 << i) for i, f in enumerate(text_failures(text))), F.lit(0))
    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(text.cast("binary"))).alias("content"), failed.alias("failed"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = rows.join(marks, "doc_id", "left")
    sums = [F.count(F.lit(1)).alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS[1:])]
    by_id = rows.groupBy("content", "part", "doc_id").agg(F.first("failed").alias("failed"), *sums)
    # Of each content, a part holds one row: all its copies, and those of its smallest id.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), *_COUNTS)).alias("first")
    copies = by_id.groupBy("content", "part").agg(F.first("failed").alias("failed"), first, *(F.sum(c).alias(c) for c in _COUNTS))
    place = F.struct("first.last", "first.id")
    copies = copies.withColumn("leads", place == F.min(place).over(Window.partitionBy("content")))
    fresh = [F.when(F.col("leads"), F.col(f"first.{c}")).otherwise(0).alias(c) for c in _COUNTS]
    again = [(F.col(c) - F.when(F.col("leads"), F.col(f"first.{c}")).otherwise(0)).alias(c) for c in _COUNTS]
    both = F.array(F.struct("failed", *fresh), F.struct((F.col("failed") + 16).alias("failed"), *again))
    split = copies.select("part", F.explode(both).alias("row")).select("part", "row.*")
    return split.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in _COUNTS))


def removed_by(counts: np.ndarray) -> np.ndarray:
    """For rows of counts by failed filters: how many each coalition removes."""
    sets = np.arange(counts.shape[1])
    return counts @ ((sets[:, None] & sets[None, :]) > 0).astype(np.int64)


def potentials(removed: np.ndarray) -> np.ndarray:
    """The potential of each coalition times the number of orders of all
    filters, which makes it whole: a coalition's worth plus the potentials
    without each of its members, divided by its size."""
    players = removed.shape[1].bit_length() - 1
    found = np.zeros_like(removed)
    for coalition in range(1, removed.shape[1]):  # its parts are smaller numbers
        members = [1 << i for i in range(players) if coalition >> i & 1]
        without = sum(found[:, coalition ^ member] for member in members)
        found[:, coalition] = (factorial(players) * removed[:, coalition] + without) // len(members)
    return found


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    everyone = (1 << len(FILTERS)) - 1
    for batch in batches:
        if not len(batch):
            continue
        n, good, toxic = (np.stack(batch[c].to_numpy()).astype(np.int64) for c in _COUNTS)
        gone, good_gone, toxic_gone = removed_by(n), removed_by(good), removed_by(toxic)
        potential = potentials(gone)
        for order in permutations(range(len(FILTERS))):
            before = 0
            for step, i in enumerate(order, 1):
                after, own = before | 1 << i, 1 << i
                here = gone[:, after] - gone[:, before]
                yield pd.DataFrame(
                    {
                        "part": batch["part"],
                        "filter_order": "".join(FILTERS[j] for j in order),
                        "step": step,
                        "kept": n.sum(axis=1) - gone[:, after],
                        "removed": here,
                        "redundant": gone[:, own] - here,
                        "unique_fails": n[:, own],
                        "good_lost": good_gone[:, after] - good_gone[:, before],
                        "toxic_lost": toxic_gone[:, after] - toxic_gone[:, before],
                        "shapley": potential[:, everyone] - potential[:, everyone ^ own],
                    }
                )
                before = after


def filter_interactions(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``failure_counts``:
    documents kept after the step, removed in it, failing its filter but removed
    earlier (redundant), failing no other filter (unique_fails), good and toxic
    ones among the removed, and ``shapley``: what the step's filter removes,
    summed over all orders. No documents give no rows."""
    at = lambda c: F.map_from_entries(F.collect_list(F.struct("failed", c)))
    filled = lambda c: F.transform(F.sequence(F.lit(0), F.lit(31)), lambda k: F.coalesce(F.element_at(at(c), k), F.lit(0)))
    parts = counts.groupBy("part").agg(*(filled(c).alias(c) for c in _COUNTS))
    longs = ", ".join(f"{c} bigint" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return parts.mapInPandas(_steps, f"part string, filter_order string, step int, {longs}")
