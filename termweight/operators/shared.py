"""Passages that different documents have in common, and where they stand.

A text is compared by its windows of ``width`` tokens. Moving every window of a
corpus would cost several times the corpus, so texts first meet by a few
fingerprints: of all half-size windows inside a full one, that of least hash.
Texts that share a full window choose the same fingerprint from it. Only full
windows whose fingerprint also stands in another text are then compared.

Windows are counted by value, never paired, so a passage in a million documents
costs a row for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweight.functions.text import normalize, token_array
from termweight.session import stored


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` token hashes, from those of runs half as long."""
    if len(tokens) < width:
        return np.empty(0, np.uint64)
    size, runs = 1, tokens
    while 2 * size <= width:
        runs, size = _joined(runs[:-size], runs[size:]), 2 * size
    rest = width - size
    return _joined(runs[: len(runs) - rest], runs[rest:]) if rest else runs


def fingerprints(tokens: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` tokens the least hash of the half-size windows in it."""
    least = window_hashes(tokens, width // 2)
    size, span = 1, width - width // 2 + 1
    if len(least) < span:
        return np.empty(0, np.uint64)
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = span - size
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _hashed(tokens: object) -> np.ndarray:
    return np.asarray(tokens, np.int64).view(np.uint64)


def _slices(batches: Iterator[pd.DataFrame], rows: int = 100) -> Iterator[pd.DataFrame]:
    """The same rows, few texts at a time."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i : i + rows]


def shared_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """doc_id, start, n_words, n_docs and passage_id of every shared passage.

    A passage is a longest stretch of at least ``width`` tokens in a text whose
    windows of ``width`` tokens all stand in the same ``n_docs`` documents, two
    at least. ``start`` is the number of its first token, from 0. Equal passages
    have one passage_id. Case, digits and line breaks do not matter. Each row
    is a document of its own, repeated ids included; a null text has no tokens.
    """
    tokens = F.transform(token_array(normalize(F.col("text"))), lambda token: F.xxhash64(token))
    texts = docs.select("doc_id", tokens.alias("tokens")).where(F.size("tokens") >= width)
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "shared-texts")

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            values = [np.unique(fingerprints(_hashed(text), width)).view(np.int64) for text in batch["tokens"]]
            yield pd.DataFrame({"row": np.repeat(batch["row"], list(map(len, values))), "value": np.concatenate(values)})

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            found = []
            for row, text, met in zip(batch["row"], batch["tokens"], batch["met"]):
                hashes = _hashed(text)
                start = np.flatnonzero(np.isin(fingerprints(hashes, width), _hashed(met)))
                value = window_hashes(hashes, width)[start]
                first = np.zeros(len(start), bool)
                first[np.unique(value, return_index=True)[1]] = True
                found.append(pd.DataFrame({"row": row, "start": start, "value": value.view(np.int64), "first": first}))
            yield pd.concat(found)

    values = stored(texts.select("row", "tokens").mapInPandas(chosen, "row bigint, value bigint"), "shared-values")
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("value")
    met = values.join(common, "value").groupBy("row").agg(F.collect_list("value").alias("met"))
    found = texts.select("row", "tokens").join(met, "row").mapInPandas(windows, "row bigint, start int, value bigint, first boolean")
    found = stored(found, "shared-windows")

    # Two windows stand in the same documents if number and combined hash of these agree.
    holders = found.where("first").groupBy("value").agg(F.count(F.lit(1)).alias("n_docs"), F.bit_xor(F.xxhash64("row")).alias("holders"))
    order = Window.partitionBy("row").orderBy("start")
    same = (F.lag("start").over(order) == F.col("start") - 1) & (F.lag("holders").over(order) == F.col("holders"))
    same = same & (F.lag("n_docs").over(order) == F.col("n_docs"))
    placed = found.join(holders.where("n_docs > 1"), "value").withColumn("begins", (~F.coalesce(same, F.lit(False))).cast("int"))
    placed = placed.withColumn("stretch", F.sum("begins").over(order))
    # The hash of a stretch depends on all its windows and on their order.
    link = F.xxhash64("value", F.lag("value").over(Window.partitionBy("row", "stretch").orderBy("start")))
    passages = placed.withColumn("link", link).groupBy("row", "stretch", "n_docs").agg(
        F.min("start").alias("start"),
        (F.count(F.lit(1)) + width - 1).cast("int").alias("n_words"),
        F.bit_xor("link").alias("links"),
    )
    passage_id = F.xxhash64("n_words", "links").alias("passage_id")
    return passages.join(texts.select("row", "doc_id"), "row").select("doc_id", "start", "n_words", "n_docs", passage_id)
