"""Sections of a text: where its subject changes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.operators.tokens import kept_tokens

_BREAK = "\r\n|\r|\n"


def best_cuts(lines: list[list[int]]) -> list[int]:
    """Which lines begin a section, so that the sections cost least.

    ``lines`` holds the numbers of each line's words, at least one a line. A
    section of m words costs ln(n) and, for each of its words, ln((m + v) / (f +
    1)): n and v are the text's words and different words, f how often the word
    occurs in the section. Solved line by line; the cost of all sections that
    end at a line is kept as steps at the earlier occurrences of its words.
    """
    sizes = np.array([len(line) for line in lines])
    n, kinds = int(sizes.sum()), len({word for line in lines for word in line})
    f = np.arange(n + 2)
    gain = np.diff(f * np.log(f + 1.0))  # of the (f + 1)th occurrence in a section
    steps_of = np.r_[gain[0], np.diff(gain)].tolist()
    steps, places = [0.0] * len(lines), defaultdict(list)
    before = np.r_[0, np.cumsum(sizes)]
    best, start = np.zeros(len(lines) + 1), [0] * len(lines)
    for at, line in enumerate(lines):
        for word in line:
            earlier = places[word]
            earlier.append(at)
            for place, step in zip(reversed(earlier), steps_of):
                steps[place] += step
        shared = np.cumsum(steps[at::-1])[::-1]
        m = before[at + 1] - before[: at + 1]
        cost = best[: at + 1] + np.log(n) + m * np.log(m + kinds) - shared
        start[at] = int(np.argmin(cost))
        best[at + 1] = cost[start[at]]
    cuts, at = [], len(lines) - 1
    while at >= 0:
        cuts.append(start[at])
        at = start[at] - 1
    return cuts[::-1]


def _sections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for doc_id, n_lines, line_nos, words in zip(*(batch[c] for c in ("doc_id", "n_lines", "line_nos", "words"))):
            order = np.argsort(line_nos, kind="stable")
            numbers, starts = np.unique(line_nos[order], return_index=True)
            by_line = [line.tolist() for line in np.split(words[order], starts[1:])]
            firsts = numbers[best_cuts(by_line)].tolist()
            firsts[0] = 0
            found += [(doc_id, i, a, b - 1) for i, (a, b) in enumerate(zip(firsts, [*firsts[1:], n_lines]), 1)]
        yield pd.DataFrame(found, columns=["doc_id", "section", "first_line", "last_line"])


def subject_sections(docs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """doc_id, section (from 1), first_line and last_line (from 0) of the
    sections of every text with kept words. All but the first section begin at a
    line with such a word. ``docs`` has one row per doc_id."""
    lines = F.split("text", _BREAK)
    ends = F.col("text").endswith("\n") | F.col("text").endswith("\r")
    lines = F.when(ends, F.slice(lines, F.lit(1), F.size(lines) - 1)).otherwise(lines)
    whole = docs.select("doc_id", lines.alias("lines"))
    rows = whole.select("doc_id", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("line_no", "text"))
    words = kept_tokens(rows, stopwords).select("doc_id", "n_lines", "line_no", F.xxhash64("word").alias("word"))
    texts = words.groupBy("doc_id", "n_lines").agg(F.collect_list(F.struct("line_no", "word")).alias("words"))
    # Two arrays of numbers reach Python as such; an array of pairs would become one object a word.
    texts = texts.select("doc_id", "n_lines", F.col("words.line_no").alias("line_nos"), F.col("words.word").alias("words"))
    return texts.mapInPandas(_sections, "doc_id bigint, section int, first_line int, last_line int")
