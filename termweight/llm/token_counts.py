"""Token counts of a byte-level BPE tokenizer by rank-synchronous merging.

The distinct pre-tokens of a batch become one ragged array of symbols. In each
round every pre-token merges its lowest-ranked pair, all at once; when no pair
has a rank any more, the symbols left are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.llm.text import utf8

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Parts that no pre-token crosses: white space and the text after it.
_UNITS = regex.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# The split of byte-level BPE vocabularies.
_PRE_TOKENS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# A blank next to other white space: there, splitting at blanks is not enough.
_BLANKS = regex.compile(rf" [{_SPACE}]")
_KNOWN_UNITS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such a vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the tokenizer file at ``path`` makes them, its special
    tokens within texts included."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        model = tokenizer["model"]
        vocabulary: dict[str, int] = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.n = 1 + max(vocabulary.values())
        keys = np.array([vocabulary[a] * self.n + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.start = np.zeros(256, np.int32)
        for letter, byte in byte_letters().items():
            self.start[byte] = vocabulary[letter]
        special = sorted((t["content"] for t in tokenizer.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.n + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], np.int32(2**31 - 1))

    def symbols_left(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Number of tokens of each pre-token (none is empty)."""
        none = np.int32(2**31 - 1)
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        symbols = self.start[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        counts = sizes.copy()
        while len(symbols) > 1:
            rank = np.full(len(symbols), none, np.int32)
            rank[:-1] = self._rank(symbols[:-1], symbols[1:])
            rank[:-1][owner[:-1] != owner[1:]] = none
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            going = lowest != none
            if not going.any():
                break
            lengths = np.diff(np.r_[starts, len(symbols)])
            hit = (rank == np.repeat(lowest, lengths)) & (rank != none)
            # Of overlapping pairs (a a a) every other one merges, from the left.
            at = np.flatnonzero(hit)
            run = np.cumsum(np.r_[True, np.diff(at) > 1]) - 1
            first = at[np.r_[True, np.diff(run) > 0]]
            at = at[(at - first[run]) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.repeat(going, lengths)
            keep[at + 1] = False
            counts -= np.bincount(owner[at], minlength=len(counts))
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def _learn(self, units: list[str]) -> None:
        pieces = [_PRE_TOKENS.findall(unit) for unit in units]
        kinds = {p for group in pieces for p in group}
        new = [p for p in kinds if p not in self.known]
        if new:
            self.known.update(zip(new, self.symbols_left([p.encode() for p in new]).tolist()))
        for unit, group in zip(units, pieces):
            self.known[unit] = sum([self.known[p] for p in group])

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. What is kept between calls is bounded; it only saves time."""
        if len(self.known) > _KNOWN_UNITS:
            self.known.clear()
        known, out, open_units = self.known.get, [0] * len(texts), []
        for i, text in enumerate(texts):
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                out[i] = len(parts) - 1
            for part in parts:
                counts = list(map(known, units := _units(part)))
                if None in counts:
                    open_units.append((i, [u for u, n in zip(units, counts) if n is None]))
                    counts = filter(None, counts)
                out[i] += sum(counts)
        self._learn(list({u for _, units in open_units for u in units}))
        for i, units in open_units:
            out[i] += sum(map(self.known.__getitem__, units))
        return out


def _units(text: str) -> list[str]:
    """``text`` in parts that no pre-token crosses."""
    if _BLANKS.search(text) or text.endswith(" "):
        return _UNITS.findall(text)
    first, *others = text.split(" ")
    return [first, *[f" {word}" for word in others]] if first else [f" {word}" for word in others]


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def in_pieces(texts: list[str], most: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``most`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def token_counts(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of
    every document; null texts count as empty. ``tokenizer`` is the path of a
    byte-level BPE file, relative to TOKENIZER_DIR on the executors."""

    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        counter = _counter(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        whole = [str(t, "utf-8", "replace") for t in texts]
        return pd.Series([n for a, b in in_pieces(whole) for n in counter.count(whole[a:b])], dtype="int64")

    rows = docs.select("doc_id", utf8().alias("text")).select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), counted("text").alias("n_tokens")
    )
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
