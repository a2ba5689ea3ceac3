"""Lines that repeat across documents, up to a few edits.

An edit join by segments: a line is split into one segment more than the edits
allowed, so at least one of them stands unchanged in any line within reach.
Segments have one size for a whole range of lengths and are counted from the
nearer end of the line, so a line probes those of all lines of similar length
with few of its own substrings. Lines that meet are verified by a bit-parallel
edit distance over a narrow band.

The edits allowed grow with the line, so that a long line with another word or
year in it still counts as a repetition and a short one with another meaning
does not.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from xxhash import xxh3_64_intdigest

from termweight.llm.filters import BitFilter
from termweight.llm.linking import linked
from termweight.llm.text import mixed, utf8
from termweight.session import work_dir

EDITS, PER_EDIT, SHORTEST = 8, 20, 20
_BASE = 0x9E3779B97F4A7C15


def reach(length: int, edits: int = EDITS, per_edit: int = PER_EDIT) -> int:
    """Edits within which a line of this length is repeated by one that is as
    long or longer: one for each ``per_edit`` characters, at most ``edits``."""
    return max(1, min(edits, length // per_edit))


@lru_cache(maxsize=8)
def _ranges(edits: int, per_edit: int) -> list[int]:
    """Where ranges of lengths begin whose lines have the same reach and size of segments."""
    lows = sorted({1, *(i * per_edit for i in range(1, edits + 1))})
    while lows[-1] < 2**31:
        lows.append(max(lows[-1] + 1, lows[-1] * 5 // 4))
    return lows


@lru_cache(maxsize=20_000)
def _probes(length: int, edits: int, per_edit: int, own: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a line of this length is cut for its keys: starts, ends, and hashes
    of the segment that the piece may match. With ``own``, only the line's own
    segments.

    Of one segment more than the edits, some segment i is whole with exactly i
    edits before it. So it has moved by at most i, and seen from the other end by
    no more than the edits that are left.
    """
    lows, probes = _ranges(edits, per_edit), set()
    last = bisect_right(lows, length) - 1
    for at in range(last, last - 1 if own else -1, -1):
        longest, most = lows[at + 1] - 1, reach(lows[at], edits, per_edit)
        if longest < length - edits:
            break
        if longest < length - most:
            continue
        size = lows[at] // (most + 1)
        for i in range(most + 1):
            moves = min(i, most - i)
            start = i * size if 2 * i <= most else length - (most - i + 1) * size
            for place in [start] if own else range(max(0, start - moves), min(length - size, start + moves) + 1):
                probes.add((place, place + size, lows[at] * (edits + 1) + i))
    starts, ends, numbers = np.array(sorted(probes), np.int64).reshape(-1, 3).T.copy()
    return starts, ends, mixed(numbers.astype(np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=8)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and their inverses."""
    of = lambda base: np.cumprod(np.full(1 << bits, base, np.uint64))
    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def segment_keys(
    lines: list[str], edits: int = EDITS, per_edit: int = PER_EDIT, own: bool = False, wanted: BitFilter | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which lines meet all lines within their reach, and the number
    of the line that each belongs to: those of the line's own segments, and those
    of substrings that can be a segment of a line that is equally long or
    shorter. With ``wanted``, only keys that it may hold."""
    if not lines:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    letters = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    up, down = _powers(max(16, len(letters).bit_length()))
    # A piece's hash is a difference of prefix sums, shifted to where all pieces start.
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * up[: len(letters)], out=sums[1:])
    cuts = [_probes(length, edits, per_edit, own) for length in lengths.tolist()]
    owner = np.repeat(np.arange(len(lines)), [len(starts) for starts, *_ in cuts])
    begins = (np.cumsum(lengths) - lengths)[owner]
    starts, ends, numbers = (np.concatenate(part) for part in zip(*cuts))
    starts, ends = starts + begins, ends + begins
    keys = mixed((sums[ends] - sums[starts]) * down[starts] ^ numbers).view(np.int64)
    if wanted is not None:
        held = wanted.may_hold(keys)
        keys, owner = keys[held], owner[held]
    return keys, owner


def within(a: str, b: str, edits: int) -> bool:
    """Whether two lines are at most ``edits`` insertions, deletions and
    replacements apart. Columns of the distance matrix are bit vectors of
    vertical differences, over the rows within ``edits`` of the diagonal."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > edits:
        return False
    if a == b:
        return True
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << (i + edits)
    width = 2 * edits + 1
    mask, bottom = (1 << width) - 1, 1 << (width - 1)
    up, down = mask & ~((1 << edits) - 1), 0
    distance, row = edits, edits
    for j, letter in enumerate(b):
        same = places.get(letter, 0) >> j & mask
        flat = ((((same & up) + up) ^ up) | same | down) & mask
        right_up = (down | ~(flat | up)) & mask
        right_down = flat & up
        row += 1
        if row <= len(a):
            distance += not flat & bottom
        else:
            at = bottom >> (row - len(a))
            distance += bool(right_up & at) - bool(right_down & at)
        shifted = flat >> 1
        up = (right_down | ~(shifted | right_up)) & mask
        down = shifted & right_up
        if distance - up.bit_count() > edits:  # so is the whole column
            return False
    return distance <= edits


def letter_counts(lines: list[str]) -> np.ndarray:
    """A row for each line: how many of its letters fall into each of 32 groups."""
    letters = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) % 32
    owner = np.repeat(np.arange(len(lines)), np.fromiter(map(len, lines), np.int64, len(lines)))
    counts = np.bincount(32 * owner + letters, minlength=32 * len(lines)).reshape(-1, 32)
    return np.minimum(counts, 2**15 - 1).astype("<i2")


def _search(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Pairs of different components whose lengths and letters are near enough.
    Lines are taken by length, so each meets only a run of the others, and an
    edit adds one letter at most and takes one away."""
    order = np.argsort(rows["length"], kind="stable")
    ids, components, sides, lengths, reaches = (rows[c][order] for c in ("id", "component", "side", "length", "reach"))
    counts = np.frombuffer(b"".join(rows["letters"][order]), "<i2").reshape(-1, 32)
    ends, found = np.searchsorted(lengths, lengths + reaches, "right"), [np.empty((0, 2), np.int64)]
    for i, end in enumerate(ends):
        near = np.arange(i + 1, end)
        near = near[(components[near] != components[i]) & ((sides[near] != sides[i]) | (sides[i] == -1))]
        more = np.maximum(counts[near] - counts[i], 0).sum(axis=1)
        near = near[(more <= reaches[i]) & (more - (lengths[near] - lengths[i]) <= reaches[i])]
        found.append(np.stack((np.full(len(near), ids[i]), ids[near]), axis=1))
    return np.concatenate(found)


def _lines(text: bytes) -> list[str]:
    return str(text, "utf-8", "replace").split("\n")


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").isNull(), F.col("doc_id").cast("bigint"), utf8())


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[list[str]]]]:
    """The lines of successive texts, about a million characters at a time, and
    the place of the first text."""
    first, held, size = 0, [], 0
    for place, scalar in enumerate(texts):
        text = scalar.as_py()
        held.append(_lines(text))
        size += len(text)
        if size >= 1_000_000:
            yield first, held
            first, held, size = place + 1, [], 0
    if held:
        yield first, held


def _own_segments(docs: DataFrame, edits: int, per_edit: int) -> DataFrame:
    """Keys of the segments of all lines."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch["text"]):
                lines = {line for text in texts for line in text if len(line) >= SHORTEST and not line.isspace()}
                keys, _ = segment_keys(list(lines), edits, per_edit, own=True)
                yield pa.record_batch([pa.array(np.unique(keys))], ["key"])

    return docs.select(utf8().alias("text")).mapInArrow(rows, "key bigint")


def _scanned(rows: DataFrame, edits: int, per_edit: int) -> DataFrame:
    """Every line that is not blank, with the keys under which it may meet others."""
    path = work_dir(rows.sparkSession, "segments")
    _own_segments(rows, edits, per_edit).write.parquet(path)
    wanted = BitFilter.sized(rows.sparkSession.read.parquet(path), "key")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, texts in _slices(batch["text"]):
                places = [(i, n) for i, text in enumerate(texts) for n, line in enumerate(text) if line and not line.isspace()]
                lines = [texts[i][n] for i, n in places]
                own, numbers = np.array(places, np.int64).reshape(-1, 2).T
                long = np.flatnonzero(np.fromiter(map(len, lines), np.int64, len(lines)) >= SHORTEST)
                found, owner = segment_keys([lines[i] for i in long.tolist()], edits, per_edit, wanted=wanted)
                ends = np.cumsum(np.bincount(long[owner], minlength=len(lines)))
                blocks = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(found))
                ids = np.fromiter(map(xxh3_64_intdigest, lines), np.uint64, len(lines)).view(np.int64)
                columns = [pa.array(keys[first + own]), pa.array(numbers.astype(np.int32)), pa.array(ids), blocks]
                yield pa.record_batch(columns, ["key", "line_no", "id", "blocks"])

    return rows.select("key", utf8().alias("text")).mapInArrow(scan, "key bigint, line_no int, id bigint, blocks array<bigint>")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """id, line, length and letters of the lines in ``wanted`` (id)."""
    ids = BitFilter.sized(wanted, "id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch["text"]):
                lines = list({line for text in texts for line in text if len(line) >= SHORTEST})
                own = np.fromiter(map(xxh3_64_intdigest, lines), np.uint64, len(lines)).view(np.int64)
                at = np.flatnonzero(ids.may_hold(own))
                found = [lines[i] for i in at.tolist()]
                sizes = np.fromiter(map(len, found), np.int32, len(found))
                letters = pa.array([row.tobytes() for row in letter_counts(found)], pa.binary())
                columns = [pa.array(own[at]), pa.array(found, pa.string()), pa.array(sizes), letters]
                yield pa.record_batch(columns, ["id", "line", "length", "letters"])

    found = docs.select(utf8().alias("text")).mapInArrow(rows, "id bigint, line string, length int, letters binary")
    return found.join(wanted, "id", "left_semi").dropDuplicates(["id"])


def repeated_lines(docs: DataFrame, edits: int = EDITS, per_edit: int = PER_EDIT) -> DataFrame:
    """doc_id, n_lines, repeated (numbers from 0 of the lines that repeat an
    earlier one) and row_key (a hash of id and text) for every row of ``docs``.

    Lines repeat each other if they are equal or, from 20 characters on, few
    edits apart, directly or through others: one for each ``per_edit``
    characters of the shorter line, at least one and at most ``edits``. The
    first stays: that of the smallest doc_id (null last), then of the smallest
    number. Blank lines never repeat; a null text has no line.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", _row_key().alias("key"))
    path = work_dir(spark, "lines")
    _scanned(rows, edits, per_edit).write.parquet(path)
    lines = spark.read.parquet(path)

    keyed = lines.select("id", F.explode("blocks").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    path = work_dir(spark, "blocks")
    keyed.join(shared.select("key"), "key", "left_semi").distinct().write.parquet(path)
    met = spark.read.parquet(path)
    path = work_dir(spark, "texts")
    _texts(docs, met.select("id").distinct()).write.parquet(path)
    texts = spark.read.parquet(path)

    @F.pandas_udf(BooleanType())
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within(x, y, reach(min(len(x), len(y)), edits, per_edit)) for x, y in zip(a, b)], dtype="bool")

    def verify(pairs: DataFrame) -> DataFrame:
        side = lambda x: texts.select(F.col("id").alias(x), F.col("line").alias(f"line_{x}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(near("line_a", "line_b")).select(pairs.columns)

    reaches = F.greatest(F.lit(1), F.least(F.lit(edits), F.floor(F.col("length") / per_edit))).cast("int")
    groups, _ = linked(met, texts.select("id", "length", "letters", reaches.alias("reach")), verify, _search)
    placed = lines.join(groups.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.select("key", "line_no", F.coalesce("component", "id").alias("class"))
    ids = rows.select("key", "doc_id").distinct()
    owners = placed.groupBy("class").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("class")
    several = placed.join(owners, "class").join(ids, "key")
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("key"), F.col("line_no"))
    firsts = several.groupBy("class").agg(F.min(place).alias("first"))
    again = several.join(firsts, "class").where(place != F.col("first"))
    repeated = again.groupBy("key").agg(F.array_sort(F.collect_set("line_no")).alias("repeated"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)
    found = rows.select("key", "doc_id", n_lines.cast("int").alias("n_lines")).join(repeated, "key", "left")
    numbers = F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")
    return found.select("doc_id", "n_lines", numbers, F.col("key").alias("row_key"))


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` found in them taken out of
    their texts, other columns unchanged."""
    numbers = repeated.where(F.size("repeated") > 0).select("row_key", "repeated").dropDuplicates(["row_key"])
    whole = docs.select(F.struct(*docs.columns).alias("doc"), _row_key().alias("row_key")).join(numbers, "row_key", "left")
    kept = F.filter(F.split(F.col("doc.text"), "\n"), lambda line, i: ~F.array_contains(F.coalesce("repeated", F.array().cast("array<int>")), i))
    text = F.when(F.col("repeated").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return whole.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
