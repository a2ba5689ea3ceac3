"""Stretches of a text that repeat themselves, such as a paragraph pasted again
and again or a phrase that a generator got stuck in.

A run is a stretch of words with a smallest period q, at least two periods and
12 words long, that cannot be extended. Short periods are found by comparing
the words with themselves at each lag. For longer ones, at each scale the texts
are sampled by minimizers: of each window of word sequences the one with the
least hash. Inside a run, windows one period apart are equal and choose the
same place, so equal minimizers at such a distance are seeds, which are
extended as far as the words agree.

Sequences within runs of much shorter periods would be chosen everywhere, so
they are left out. That can hide one kind of run: two stretches of one short
period whose rhythm breaks where they meet. These are found from the short
runs themselves.

Texts are searched many at a time, one after the other with a word between them
that occurs nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.llm.text import hashes, mixed, utf8, window_hashes

LEAST = 12  # words in a run
_SCALE = 2 * LEAST  # the first scale; shorter periods are scanned directly
_SLICE = 400_000  # words searched at a time
_NONE = np.uint64(2**64 - 1)


def _stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of successive numbers in ``places``."""
    cuts = np.flatnonzero(np.diff(places) != 1)
    return places[np.r_[0, cuts + 1]], places[np.r_[cuts, len(places) - 1]] + 1


def _short_periods(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Rows (start, end, period) of all runs with a period below the first scale."""
    for lag in range(1, min(_SCALE, len(tokens))):
        same = np.flatnonzero(tokens[lag:] == tokens[:-lag])
        if len(same):
            starts, ends = _stretches(same)
            long = ends - starts >= max(LEAST - lag, lag)
            yield np.stack((starts[long], ends[long] + lag, np.full(long.sum(), lag)), axis=1)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    reach, least = 1, values
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the least of some window that holds them."""
    if len(values) < width:
        return np.empty(0, np.int64)
    least = _window_minima(values, width)
    # The largest minimum of all windows around a place is its own value if it is chosen.
    ends = np.zeros(width - 1, np.uint64)
    most = ~_window_minima(~np.r_[ends, least, ends], width)
    return np.flatnonzero((values == most) & (values != _NONE))


def _seeds(values: np.ndarray, scale: int) -> np.ndarray:
    """Rows (place, lag) of equal minimizers from ``scale`` to below twice as far
    apart. Of the sequences left, equal ones are more than a quarter of the scale
    apart, so within that distance a place has at most seven like it."""
    at = _minimizers(values, scale // 2)
    at = at[np.argsort(values[at], kind="stable")]
    found = [np.empty((0, 2), np.int64)]
    for k in range(1, 8):
        a, b = at[:-k], at[k:]
        near = (values[a] == values[b]) & (b - a >= scale) & (b - a < 2 * scale)
        found.append(np.stack((a[near], (b - a)[near]), axis=1))
    return np.concatenate(found)


def _agree(tokens: np.ndarray, place: int, lag: int, step: int) -> int:
    """How many words from ``place`` on, forwards or backwards, equal those
    ``lag`` later."""
    count, size = 0, 64
    most = len(tokens) - lag - place if step > 0 else place + 1
    while count < most:
        size = min(size, most - count)
        low = place + count if step > 0 else place - count - size + 1
        differ = np.flatnonzero((tokens[low : low + size] != tokens[low + lag : low + lag + size])[::step])
        if len(differ):
            return count + int(differ[0])
        count, size = count + size, 2 * size
    return count


def _extended(tokens: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The runs around seeds (place, lag)."""
    found, lag, end = [], 0, 0
    for place, own in seeds[np.lexsort((seeds[:, 0], seeds[:, 1]))].tolist():
        if own == lag and place < end:
            continue
        start, end, lag = place - _agree(tokens, place - 1, own, -1), place + _agree(tokens, place, own, 1), own
        if end - start >= lag:
            found.append((start, end + lag, lag))
    return np.array(found, np.int64).reshape(-1, 3)


def _broken_rhythms(tokens: np.ndarray, runs: np.ndarray, scale: int) -> np.ndarray:
    """Runs with a period at this scale whose two halves lie in two runs of one
    much shorter period that touch or overlap."""
    short = runs[runs[:, 2] <= scale // 4]
    short = short[np.lexsort((short[:, 0], short[:, 2]))]
    a, b = short[:-1], short[1:]
    meet = (a[:, 2] == b[:, 2]) & (b[:, 0] <= a[:, 1]) & (np.minimum(a[:, 1] - a[:, 0], b[:, 1] - b[:, 0]) >= scale)
    found, ties = [np.empty((0, 3), np.int64)], []
    for (a0, a1, period), (b0, b1, _) in zip(a[meet].tolist(), b[meet].tolist()):
        # Where the first run has the words with which the second begins.
        root = tokens[b0 : b0 + period]
        shifts = [t for t in np.flatnonzero(tokens[a0 : a0 + period] == root[0]).tolist() if (tokens[a0 + t : a0 + t + period] == root).all()]
        if not shifts:
            continue
        lags = np.arange(scale + (b0 - a0 - shifts[0] - scale) % period, min(2 * scale, a1 - a0 + 1, b1 - b0 + 1), period)
        starts, ends = np.maximum(a0, b0 - lags), np.minimum(a1, b1 - lags)
        # Only where both runs end at once can the words go on agreeing.
        tie = (a0 == b0 - lags) | (a1 == b1 - lags)
        ties += [(start, lag) for start, end, lag in zip(starts[tie].tolist(), ends[tie].tolist(), lags[tie].tolist()) if start < end]
        whole = (ends - starts >= lags) & ~tie
        found.append(np.stack((starts, ends + lags, lags), axis=1)[whole])
    return np.concatenate([*found, _extended(tokens, np.array(ties, np.int64).reshape(-1, 2))])


def _smallest(runs: np.ndarray) -> np.ndarray:
    """``runs`` by start and end, each with its smallest period only: a stretch
    also has the multiples of its period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)]] if len(runs) else runs


def periodic_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Rows (start, end, period) of all runs of each text, given as hashes of its
    words, by start and then period."""
    # Longest first: a scale only concerns the texts that hold two such periods.
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    breaks = mixed(np.arange(1, len(texts) + 1, dtype=np.uint64) ^ np.uint64(0xA5A5_5A5A_C3C3_3C3C))
    tokens = np.concatenate([part for i, own in zip(order, breaks) for part in (texts[i], own[None])])
    runs = _smallest(np.concatenate([np.empty((0, 3), np.int64), *_short_periods(tokens)]))
    scale, values = _SCALE, window_hashes(tokens, LEAST)
    while len(sizes) and 2 * scale <= sizes[0]:
        width = scale // 2
        last = int(np.searchsorted(-sizes, -2 * scale, "right")) - 1
        size = int(begins[last] + sizes[last]) + 1
        tokens, values = tokens[:size], values[: size - width + 1].copy()
        whole = values.copy()
        for start, end, _ in runs[(runs[:, 2] <= width // 2) & (runs[:, 1] - runs[:, 0] >= width) & (runs[:, 1] <= size)].tolist():
            values[start : end - width + 1] = _NONE
        inside = runs[runs[:, 1] <= size]
        found = (_extended(tokens, _seeds(values, scale)), _broken_rhythms(tokens, inside, scale))
        runs = _smallest(np.concatenate((runs, *found)))
        values = mixed(whole[:-width] * np.uint64(0x9E3779B97F4A7C15) + whole[width:])
        scale *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1
    cuts = np.searchsorted(owner, np.arange(len(order) + 1))
    out: list[np.ndarray] = [runs[:0]] * len(texts)
    for place, i in enumerate(order):
        out[i] = runs[cuts[place] : cuts[place + 1]] - [begins[place], begins[place], 0]
    return out


def first_periods(tokens: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that repeat an earlier period of a run."""
    if not len(runs):
        return tokens
    edge = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 1], -1)
    return [tokens[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]


def _slices(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        held.append(text.split())
        size += len(held[-1])
        if size >= _SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


_REPORT = "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, runs_sha256 string, collapsed_sha256 string"


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for texts in _slices(list(batch["text"])):
            for tokens, runs in zip(texts, periodic_runs([hashes(t) for t in texts])):
                lines = [(a, b - a, q) for a, b, q in runs.tolist()]
                start, length, period = min(lines, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
                listed = "".join(f"{a},{n},{q}\n" for a, n, q in lines)
                exponent = None if period is None else 1000 * length // period
                kept = b" ".join(first_periods(tokens, runs))
                rows.append((len(lines), start, length, period, exponent, sha256(listed.encode()).hexdigest(), sha256(kept).hexdigest()))
        found = pd.DataFrame(rows, columns=["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"])
        numbers = {c: "Int64" for c in found.columns[:5]}
        yield pd.concat((batch[["doc_id"]].reset_index(drop=True).astype("Int64"), found.astype(numbers)), axis=1)


def run_report(docs: DataFrame) -> DataFrame:
    """The runs of every row's text: n_runs; start, length, period and
    exponent_milli (thousandths of periods) of the longest one (of equally long
    ones the first, then that of the smallest period), null if there is none;
    checksums of all runs, as lines ``start,length,period``, and of the text's
    words without repeated periods. Null texts count as empty."""
    return docs.select(F.col("doc_id").cast("bigint"), utf8().alias("text")).mapInPandas(_scan, _REPORT)


def without_repeated_periods(docs: DataFrame) -> DataFrame:
    """``docs`` with each run cut down to its first period. Only texts that hold
    a run change; their words are then joined by single blanks."""

    @F.pandas_udf("string")
    def collapsed(texts: pd.Series) -> pd.Series:
        out = []
        for words in _slices(list(texts)):
            for tokens, runs in zip(words, periodic_runs([hashes(t) for t in words])):
                out.append(str(b" ".join(first_periods(tokens, runs)), "utf-8", "replace") if len(runs) else None)
        return pd.Series(out, dtype=object)

    names = [F.coalesce(collapsed(utf8()), F.col("text")).alias(c) if c == "text" else F.col(c) for c in docs.columns]
    return docs.select(*names)
