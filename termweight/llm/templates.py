"""Removal of benchmark questions from training texts, re-parameterised ones
included.

Texts are read as templates: numbers, measures and names become typed slots,
other words stay. Runs of template words are joined by hash with those of the
benchmark. A match counts if most of its slots are consistent, each value of
the question standing for one and the same value in the text; so a question with
other numbers or names is found, and a chance resemblance is not. Some conflicts
are allowed, as one value may play two roles in a question. Runs made mostly of
slots and questions of a few words say too little as templates; they must be
met word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.llm.filters import BitFilter
from termweight.llm.text import hashes, mixed, utf8, window_hashes

WINDOW, RUN = 8, 13
_WORD, _NUMBER, _NAME, _UNIT, _NONE = range(5)
_SLOTS = np.array([0, 0x5DEECE66D1, 0x2545F49141, 0x1B873593F1, 0], np.uint64)
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”‘’«»„¿¡…–—"
_DIGITS = re.compile(r"[0-9][0-9.,:/x×^-]*[^\W\d_]{0,3}")
UNITS = frozenset(
    """mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter
    liters litre litres second seconds minute minutes hour hours day days week weeks month months year years dollar
    dollars euro euros cent cents percent degree degrees meter meters metre metres gram grams kilometer kilometers
    mph kmh""".split()
)


class Templates(dict):
    """Word -> code. The low 4 bits hold the kind and whether a sentence ends,
    the rest a hash of the word. Bounded by ``read``; it only saves time."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(_MARKS)
        ends = word.rstrip("\"')]”’»*#%&$")[-1:] in (".", "!", "?")
        if not bare:
            kind = _NONE
        elif _DIGITS.fullmatch(bare):
            kind = _NUMBER
        elif bare.lower() in UNITS:
            kind = _UNIT
        elif bare[0].isupper() and not bare.isupper():
            kind = _NAME
        else:
            kind = _WORD
        code = int(hashes([(bare or word).lower().encode()])[0]) & ~15 | kind << 1 | ends
        self[word] = code
        return code

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Template hashes, slot flags and words of a text, without mere marks;
        then the hashes of the words themselves and of the marks before each.

        A capital at the start of a sentence makes no name, a unit is a slot
        after a number only.
        """
        if len(self) > 500_000:
            self.clear()
        words = text.split()
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        kinds = (codes >> np.uint64(1)).astype(np.int64) & 7
        real = np.flatnonzero(kinds != _NONE)
        starts = np.ones(len(words), bool)
        starts[1:] = codes[:-1] & np.uint64(1) == 1
        marks = np.cumsum(np.where(kinds == _NONE, codes, np.uint64(0)), dtype=np.uint64)[real]
        marks[1:] -= marks[:-1].copy()
        codes, kinds, starts = codes[real], kinds[real], starts[real]
        kinds[(kinds == _NAME) & starts] = _WORD
        after_number = np.zeros(len(kinds), bool)
        after_number[1:] = kinds[:-1] == _NUMBER
        kinds[(kinds == _UNIT) & ~after_number] = _WORD
        slots = kinds != _WORD
        return np.where(slots, _SLOTS[kinds], codes & ~np.uint64(15)), slots, [words[i] for i in real], codes & ~np.uint64(15), marks


def template_windows(read: tuple, width: int, spare: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the runs of ``width`` words of a text that was
    read, and whether each is literal.

    Runs of ``WINDOW`` words, at least half of them plain, are templates; all
    others are literal, marks between the words included. With ``spare``, runs
    with that many plain words too many are literal as well: whether a capital
    makes a name depends on the words before the run.
    """
    codes, slots, _, literal, marks = read
    if len(codes) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    plain = np.cumsum(np.r_[0, ~slots])
    plain = plain[width:] - plain[:-width]
    at = np.flatnonzero(plain >= width / 2) if width >= WINDOW else np.empty(0, np.int64)
    exact = np.flatnonzero(plain - spare < width / 2) if width >= WINDOW else np.arange(len(plain))
    found = window_hashes(codes, width)[at]
    if len(exact):
        words = literal[exact]
        for k in range(1, width):
            words = mixed(words + literal[exact + k] + mixed(marks[exact + k]))
        found = np.r_[found, words]
    return np.r_[at, exact], found, np.arange(len(found)) >= len(at)


_ROWS = "id bigint, width int, at int, n int, hash bigint, places array<int>, slots array<string>"


def _windows(rows: DataFrame, widths: list[int], wanted: BitFilter | None = None) -> DataFrame:
    """Windows of every text of (id, text); with ``wanted``, only those that
    it may hold."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates()
        for batch in batches:
            out = []
            for key, raw in zip(batch["id"], batch["text"]):
                read = templates.read(str(raw, "utf-8", "replace"))
                _, slots, words, _, _ = read
                for width in widths:
                    at, codes, literal = template_windows(read, width, spare=int(wanted is not None))
                    if wanted is None:
                        if width != min(WINDOW, len(words)):
                            continue
                        keep = range(len(at))
                    else:
                        keep = np.flatnonzero(wanted.may_hold(codes))
                    for i in keep:
                        a = int(at[i])
                        places = [] if literal[i] else [j for j in range(a, a + width) if slots[j]]
                        values = [words[j].strip(_MARKS).lower() for j in places]
                        out.append((key, width, a, len(words), int(codes[i].astype(np.int64)), places, values))
            yield pd.DataFrame(out, columns=["id", "width", "at", "n", "hash", "places", "slots"])

    return rows.mapInPandas(found, _ROWS)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """key, item_id and covered for every document (key, text) that holds at
    least ``coverage`` of an item's words in template windows, most slots
    consistent, or ``RUN`` of its words in a row.

    Items of fewer than ``WINDOW`` words are matched whole and word for word, as
    are windows of mostly numbers, names and units. Empty texts match nothing.
    """
    items = _windows(benchmark.select(F.col("item_id").cast("bigint").alias("id"), utf8().alias("text")), list(range(1, WINDOW + 1)))
    items = items.checkpoint()
    widths = sorted(r["width"] for r in items.select("width").distinct().collect())
    texts = docs.select(F.col("key").alias("id"), utf8().alias("text"))
    theirs = _windows(texts, widths, BitFilter(items, "hash"))
    theirs = theirs.select(F.col("id").alias("key"), "width", "hash", F.col("at").alias("there"), F.col("slots").alias("values"))
    met = theirs.join(items.withColumnRenamed("id", "item_id"), ["width", "hash"])
    # Windows of one occurrence of an item lie at one distance from it.
    one = met.groupBy("key", "item_id", "n", (F.col("there") - F.col("at")).alias("distance")).agg(
        F.collect_set("at").alias("at"), F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("places", "slots", "values")))).alias("pairs")
    )
    distinct = lambda of: F.size(F.array_distinct(F.transform("pairs", of)))
    conflicts = distinct(lambda p: F.struct(p["slots"], p["values"])) - distinct(lambda p: p["slots"])
    consistent = 2 * conflicts <= F.size("pairs")
    in_a_row = F.exists("at", lambda a: F.forall(F.sequence(a, a + (RUN - WINDOW)), lambda b: F.array_contains("at", b)))
    words = F.flatten(F.transform("at", lambda a: F.sequence(a, a + F.least(F.col("n"), F.lit(WINDOW)) - 1)))
    found = one.where(consistent).select("key", "item_id", "n", words.alias("words"), in_a_row.alias("in_a_row"))
    found = found.groupBy("key", "item_id", "n").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("words")))).alias("hit"), F.max("in_a_row").alias("in_a_row")
    )
    covered = (F.col("hit") / F.col("n")).alias("covered")
    return found.where((F.col("hit") >= coverage * F.col("n")) | F.col("in_a_row")).select("key", "item_id", covered)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, contaminated and items (the benchmark items found, in order) of
    every document."""
    found = benchmark_matches(docs.select(_key().alias("key"), "text"), benchmark)
    items = found.groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    rows = docs.select("doc_id", _key().alias("key")).join(items, "key", "left")
    return rows.select("doc_id", F.col("items").isNotNull().alias("contaminated"), F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))


def _key() -> F.Column:
    """Stands for a document's text: equal texts share their matches."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, columns unchanged."""
    found = benchmark_matches(docs.select(_key().alias("key"), "text"), benchmark).select("key").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _key().alias("key"))
    return rows.join(found, "key", "left_anti").select("doc.*")
