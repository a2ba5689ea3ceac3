"""Shared passages against all windows of small texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from termweight.operators import shared as SH


def _expected(texts: list[list[str]], width: int) -> list[tuple[int, int, int, int, tuple[str, ...]]]:
    holders = defaultdict(set)
    for doc, words in enumerate(texts):
        for i in range(len(words) - width + 1):
            holders[tuple(words[i : i + width])].add(doc)
    found = []
    for doc, words in enumerate(texts):
        sets = [holders[tuple(words[i : i + width])] for i in range(len(words) - width + 1)]
        start = 0
        for i in range(1, len(sets) + 1):
            if i == len(sets) or sets[i] != sets[start]:
                if len(sets[start]) > 1:
                    found.append((doc, start, i - start + width - 1, len(sets[start]), tuple(words[start : i + width - 1])))
                start = i
    return found


def _texts(seed: int, width: int) -> list[list[str]]:
    """Random texts that hold pieces of a few common ones, some of them twice."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    sources = [rng.choices(words, k=6 * width) for _ in range(4)]
    texts = []
    for _ in range(40):
        text = []
        for _ in range(rng.randrange(5)):
            source, at = rng.choice(sources), rng.randrange(5 * width)
            text += source[at : at + rng.randrange(3 * width)] + rng.choices(words, k=rng.randrange(4))
        texts.append(text)
    return [*texts, texts[0], ["same"] * 3 * width, ["same"] * 2 * width]


@pytest.mark.parametrize("width", [5, 8, 13])
def test_passages_equal_all_windows(spark, width):
    texts = _texts(width, width)
    rows = [(i, " ".join(text) if i % 2 else "\n".join(text).upper() + " 77") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string").repartition(5)
    found = SH.shared_passages(docs, width).collect()
    want = _expected(texts, width)
    assert sorted(tuple(r)[:4] for r in found) == sorted(w[:4] for w in want)
    words = {w[:2]: w[4] for w in want}
    ids = {(words[r["doc_id"], r["start"]], r["passage_id"]) for r in found}
    assert len(ids) == len({w for w, _ in ids}) == len({i for _, i in ids})


def test_repeated_ids_are_documents_of_their_own(spark):
    text = "a grey seal sat near the old harbour crane"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "a grey seal")], "doc_id bigint, text string")
    found = SH.shared_passages(docs, 4).collect()
    assert sorted((r["doc_id"] or 0, r["start"], r["n_words"], r["n_docs"]) for r in found) == [(0, 0, 9, 3), (1, 0, 9, 3), (1, 0, 9, 3)]
    assert SH.shared_passages(docs.limit(0), 4).count() == 0


def test_texts_with_a_common_window_choose_one_fingerprint():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**63, 50, np.int64).view(np.uint64)
    for _ in range(20):
        sides = [np.r_[rng.integers(0, 99, n).astype(np.uint64), common] for n in rng.integers(0, 60, 2)]
        assert SH.fingerprints(sides[0], 50)[-1] == SH.fingerprints(sides[1], 50)[-1]
