"""Periodic runs against a plain search."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from termweight.llm import periodic_runs


def _plain(words: list) -> list[tuple[int, int, int]]:
    """All runs, by comparing the words with themselves at every distance."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(12, 2 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((a, b, q) for (a, b), q in found.items())


def _made_up(draw: random.Random) -> list[int]:
    """A text with many repetitions, some of them broken or nested."""
    out: list[int] = []
    letters = draw.choice([2, 3, 8, 1000])
    while len(out) < draw.choice([20, 150, 500]):
        root = [draw.randrange(letters) for _ in range(draw.choice([1, 2, 3, 7, 20, 30, 60, 110]))]
        if draw.random() < 0.3:
            root = (root[: draw.randint(1, 4)] * 60)[: draw.randint(20, 70)]
        length = draw.randint(1, int(3.5 * len(root)) + 1)
        out += (root * 5)[:length]
        if out and draw.random() < 0.3:
            out += out[-draw.randint(1, len(out)) :]
    return out


def test_runs_equal_a_plain_search():
    draw = random.Random(5)
    texts = [_made_up(draw) for _ in range(400)] + [[], [1], [1] * 11, [1] * 12, [1] * 300, [1, 2] * 100 + [1] + [1, 2] * 100]
    for i in range(0, len(texts), 50):
        part = texts[i : i + 50]
        found = periodic_runs.periodic_runs([np.array(t, np.uint64) + np.uint64(7) for t in part])
        for text, runs in zip(part, found):
            assert sorted(map(tuple, runs.tolist())) == _plain(text)


def test_report_and_collapsed_texts(spark):
    phrase = "the ship left the harbour at noon and came back".split()
    texts = {1: " ".join(["Once", *phrase * 3, "end"]), 2: None, 3: "", 4: "a  b\tc", 5: " ".join(["no"] * 12)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, "a b", 2)], "doc_id bigint, text string, period int")
    rows = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    checksum = lambda text: hashlib.sha256(text.encode()).hexdigest()
    one = rows[1]
    assert (one["n_runs"], one["start"], one["length"], one["period"], one["exponent_milli"]) == (1, 1, 30, 10, 3000)
    assert one["runs_sha256"] == checksum("1,30,10\n") and one["collapsed_sha256"] == checksum(" ".join(["Once", *phrase, "end"]))
    assert (rows[5]["start"], rows[5]["length"], rows[5]["period"]) == (0, 12, 1)
    for i in (2, 3, 4, None):
        assert rows[i]["n_runs"] == 0 and rows[i]["period"] is None
    assert rows[2]["collapsed_sha256"] == checksum("") and rows[4]["collapsed_sha256"] == checksum("a b c")
    kept = {r["doc_id"]: r["text"] for r in periodic_runs.without_repeated_periods(docs).collect()}
    assert kept == {**texts, 1: " ".join(["Once", *phrase, "end"]), 5: "no", None: "a b"}
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
