"""Periods in which a word is suddenly common."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_runs(gains: np.ndarray, price: float) -> np.ndarray:
    """For rows of daily gains, which days belong to runs, so that the sum of
    their gains minus ``price`` per run is largest.

    Decodes two states, inside and outside a run, day by day for all rows at
    once: entering a run costs the price.
    """
    rows, days = gains.shape
    outside, inside = np.zeros(rows), np.full(rows, -np.inf)
    stayed, left = np.zeros((days, rows), bool), np.zeros((days, rows), bool)
    for day in range(days):
        left[day], stayed[day] = inside > outside, inside >= outside - price
        outside, inside = np.maximum(outside, inside), np.maximum(inside, outside - price) + gains[:, day]
    held = np.zeros((days, rows), bool)
    now = inside > outside
    for day in range(days - 1, -1, -1):
        held[day] = now
        now = np.where(now, stayed[day], left[day])
    return held.T


def word_bursts(daily: DataFrame, days: DataFrame) -> DataFrame:
    """word, first_day, last_day, documents and strength of every burst.

    ``daily`` has the number of documents with a word on a day (word, day, r),
    ``days`` the number of all documents of each day (day, d). A day's gain is
    how much better the counts fit twice the word's usual share than the usual
    share itself; each burst costs the logarithm of the number of days. Words in
    half of the documents or more cannot double and have no burst.
    """
    # One row per day of the corpus.
    calendar = days.orderBy("day").toPandas()
    size, total = len(calendar), float(calendar["d"].sum())
    price = float(np.log(max(1, size)))
    number = daily.sparkSession.createDataFrame(list(zip(calendar["day"], range(size))), "day date, number int")
    per_word = daily.join(F.broadcast(number), "day").groupBy("word").agg(
        F.collect_list("number").alias("numbers"), F.collect_list("r").alias("counts"), F.sum("r").alias("documents")
    )
    # No day gains more than its documents times the logarithm of 2.
    likely = per_word.where((F.col("documents") < 0.5 * total) & (F.col("documents") * float(np.log(2)) > price))
    d, dates = calendar["d"].to_numpy(float), calendar["day"].to_numpy()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i : i + 1000]
                r = np.zeros((len(part), size))
                for row, numbers, counts in zip(r, part["numbers"], part["counts"]):
                    row[numbers] = counts
                p = r.sum(axis=1, keepdims=True) / total
                gains = r * np.log(2) + (d - r) * np.log((1 - 2 * p) / (1 - p))
                held = np.pad(best_runs(gains, price), ((0, 0), (1, 1)))
                words, first = np.nonzero(held[:, 1:-1] & ~held[:, :-2])
                _, last = np.nonzero(held[:, 1:-1] & ~held[:, 2:])
                sums = lambda values: [values[w, a : b + 1].sum() for w, a, b in zip(words, first, last)]
                found = {"word": part["word"].to_numpy()[words], "first_day": dates[first], "last_day": dates[last]}
                yield pd.DataFrame(found | {"documents": np.array(sums(r), np.int64), "strength": np.array(sums(gains), float)})

    return likely.select("word", "numbers", "counts").mapInPandas(
        decode, "word string, first_day date, last_day date, documents bigint, strength double"
    )
