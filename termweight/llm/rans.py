"""Token files: ids of documents in order, coded by a static range asymmetric
numeral system (rANS).

A file row is a segment: the ids of consecutive documents, cut into lanes of
equal length that are coded side by side with one frequency table. Each lane's
start in the payload, final state and checksum are its checkpoint, so any lane
can be decoded alone and many at once. Segments are rows of Parquet files,
which any store that Spark reaches can hold.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termweight.llm.text import utf8
from termweight.llm.token_counts import byte_letters
from termweight.session import work_dir

_LOW = np.uint64(1 << 31)  # states stay in [2^31, 2^63) and give off 32 bits at a time
_WORD = np.uint64(32)
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, their frequencies (each at least 1) and the bits of their sum, a
    power of two."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    bits = min(24, max(12, int(len(symbols)).bit_length() + 2))
    scaled = np.maximum(1, counts * (1 << bits) // counts.sum())
    # What rounding left over or short goes to the most frequent symbols.
    excess = int(scaled.sum()) - (1 << bits)
    for i in np.argsort(-scaled):
        take = max(excess, 1 - int(scaled[i])) if excess < 0 else min(excess, int(scaled[i]) - 1)
        scaled[i] -= take
        excess -= take
        if not excess:
            break
    return symbols, scaled, bits


def encode(ids: np.ndarray, lanes: int = 4096) -> dict:
    """A segment: table, payload and checkpoints of a non-empty array of ids."""
    n = len(ids)
    length = -(-n // min(lanes, n))
    lanes = -(-n // length)
    symbols, freq, bits = frequencies(ids)
    start = np.cumsum(freq) - freq
    at = np.full(lanes * length, -1, np.int64)
    index = np.zeros(int(symbols[-1]) + 1, np.int64)
    index[symbols] = np.arange(len(symbols))
    at[:n] = index[ids]
    grid = np.ascontiguousarray(at.reshape(lanes, length).T)
    freq64, start64 = freq.astype(np.uint64), start.astype(np.uint64)
    state = np.full(lanes, _LOW, np.uint64)
    words, given = np.zeros((length, lanes), np.uint32), np.zeros((length, lanes), bool)
    room, shift = np.uint64(63 - bits), np.uint64(bits)
    for step in range(length - 1, -1, -1):
        column = grid[step]
        live = slice(None) if column[-1] >= 0 else slice(0, int((column >= 0).sum()))
        f, c, x = freq64[column[live]], start64[column[live]], state[live]
        full = x >= (f << room)
        words[step, live] = x & np.uint64(0xFFFFFFFF)
        given[step, live] = full
        x = np.where(full, x >> _WORD, x)
        times = x // f
        state[live] = (times << shift) + (x - times * f) + c
    payload = words.T[given.T]
    ends = np.cumsum(given.sum(axis=0))
    return {
        "n": n,
        "lane_length": length,
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": freq.astype("<u4").tobytes(),
        "states": state.astype("<u8").tobytes(),
        "offsets": (ends - given.sum(axis=0)).astype("<u4").tobytes(),
        "checksums": np.array([zlib.crc32(ids[i : i + length].astype("<u4").tobytes()) for i in range(0, n, length)], "<u4").tobytes(),
        "payload": payload.astype("<u4").tobytes(),
    }


def decode(segment: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of lanes ``first`` to ``last`` (all by default); a damaged lane is
    an error."""
    symbols = np.frombuffer(segment["symbols"], "<u4")
    freq = np.frombuffer(segment["frequencies"], "<u4").astype(np.int64)
    bits = int(freq.sum()).bit_length() - 1
    slot_symbol = np.repeat(np.arange(len(freq), dtype=np.int32), freq)
    freq64, start64 = freq.astype(np.uint64), (np.cumsum(freq) - freq).astype(np.uint64)
    state = np.frombuffer(segment["states"], "<u8")[first:last].astype(np.uint64)
    at = np.frombuffer(segment["offsets"], "<u4")[first:last].astype(np.int64)
    payload = np.append(np.frombuffer(segment["payload"], "<u4"), np.uint32(0)).astype(np.uint64)
    length, n = int(segment["lane_length"]), int(segment["n"])
    total = min(n, (first + len(state)) * length) - first * length
    grid = np.zeros((length, len(state)), np.uint32)
    mask, shift, end = np.uint64((1 << bits) - 1), np.uint64(bits), len(payload) - 1
    short = total - (len(state) - 1) * length
    for step in range(length):
        live = slice(None) if step < short else slice(0, len(state) - 1)
        x = state[live]
        slot = x & mask
        symbol = slot_symbol[slot.view(np.int64)]
        grid[step, live] = symbols[symbol]
        x = freq64[symbol] * (x >> shift) + slot - start64[symbol]
        low = x < _LOW
        state[live] = np.where(low, (x << _WORD) | payload[np.minimum(at[live], end)], x)
        at[live] += low
    ids = grid.T.reshape(-1)[:total]
    checksums = np.frombuffer(segment["checksums"], "<u4")[first:last]
    for lane, expected in enumerate(checksums):
        if zlib.crc32(ids[lane * length : (lane + 1) * length].astype("<u4").tobytes()) != expected:
            raise ValueError(f"lane {first + lane} of a token segment is damaged")
    return ids


class WordIds(dict):
    """Token ids of words, as bytes, by a tokenizer that drops white space, so
    that a text's ids are those of its words in turn and each word is encoded
    once. Words count in lower case, as the tokenizer sees them, but for those
    that may hold a special string, which it looks for first. The memory of
    words is bounded; it only saves time."""

    def __init__(self, path: str, most: int = 400_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.most = most

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # letters of ASCII only are a single piece
            found = self._piece(word.lower().decode())
        elif (bare := word.rstrip(_MARKS))[-1:].isalnum() and bare != word and b"<|" not in word:
            found = self[bare] + self[word[len(bare) :]]  # marks after a letter or digit are a piece of their own
        else:
            text = str(word, "utf-8", "replace")
            letters = text.rstrip(_MARKS.decode())
            if letters.isalpha() and max(letters) < "\u0130" and b"<|" not in word:  # no normalization changes these
                found = self._piece(letters.lower().encode().decode("latin-1").translate(self.letters))
                found += self[word[len(letters.encode()) :]] if letters != text else b""
            else:
                found = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def _piece(self, letters: str) -> bytes:
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self) > self.most:
            self.clear()
        split = (text.lower().split() if b"<|" not in text else [w if b"<|" in w else w.lower() for w in text.split()] for text in texts)
        return [np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint32) for words in split]


@lru_cache(maxsize=2)
def _ids(path: str) -> WordIds:
    return WordIds(path)


SEGMENT = (
    "part int, segment int, doc_ids array<bigint>, n_ids array<bigint>, n bigint, lane_length int, symbols binary, "
    "frequencies binary, states binary, offsets binary, checksums binary, payload binary"
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1, segment_ids: int = 1 << 20
) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, to ``path``.

    Documents stand in ascending order of doc_id (null first), equal ids by
    text; null texts count as empty. A segment ends with the document that
    fills it. ``tokenizer`` is relative to TOKENIZER_DIR on the executors.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _ids(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        part, number, held, size, doc_ids = TaskContext.get().partitionId(), 0, [], 0, []

        def segment() -> pd.DataFrame:
            row = {"part": part, "segment": number, "doc_ids": doc_ids, "n_ids": [len(x) for x in held]}
            return pd.DataFrame([row | encode(np.concatenate(held))])

        for batch in batches:
            texts = [bytes(t) for t in batch["text"]]
            for i in range(0, len(texts), 256):
                for doc_id, ids in zip(batch["doc_id"][i : i + 256], words.encode(texts[i : i + 256])):
                    held.append(np.append(ids, np.uint32(end_id)))
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    size += len(held[-1])
                    if size >= segment_ids:
                        yield segment()
                        number, held, size, doc_ids = number + 1, [], 0, []
        if held:
            yield segment()
        words.clear()  # the process may go on to other work

    rows = docs.select(F.col("doc_id").cast("bigint"), utf8().alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(segments, SEGMENT).write.parquet(path)


def token_index(segments: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in token files:
    ``start`` counts the ids of all documents before it, the checksum is that of
    its decoded ids as little-endian 32-bit integers."""
    from pyspark.sql import Window

    # One row per part, then a running sum within each part.
    whole = segments.groupBy("part").agg(F.sum("n").alias("part_n"))
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = whole.select("part", F.coalesce(F.sum("part_n").over(so_far), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("part", "segment", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("before")).join(bases, "part")
    starts = starts.select("part", "segment", (F.col("base") + F.col("before")).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                ids = decode(row).astype("<u4")
                ends = np.cumsum(row["n_ids"])
                begins = ends - row["n_ids"]
                yield pd.DataFrame(
                    {
                        "part": row["part"],
                        "segment": row["segment"],
                        "doc_id": pd.array(row["doc_ids"], "Int64"),
                        "begin": begins,
                        "n_tokens": row["n_ids"],
                        "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)],
                    }
                )

    schema = "part int, segment int, doc_id bigint, begin bigint, n_tokens bigint, ids_crc32 bigint"
    found = segments.mapInPandas(documents, schema).join(starts, ["part", "segment"])
    return found.select("doc_id", (F.col("start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def token_files(docs: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Writes ``docs`` as token files in the session's shared folder and returns
    the index read back from them."""
    spark = docs.sparkSession
    path = work_dir(spark, "tokens")
    write_token_files(docs, path, tokenizer)
    return token_index(spark.read.schema(SEGMENT).parquet(path))
