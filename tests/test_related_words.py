"""Related words: made-up synonyms find each other, and whole ranks for every word."""

from __future__ import annotations

import random

import numpy as np

from termweight.operators import related as RE
from termweight.operators import tokens as T


def test_synonyms_that_never_meet_find_each_other(spark):
    rng = random.Random(3)
    subjects = [[f"{a}{b}ol" for b in "bdfgklm"] for a in ("sea", "win", "for", "cit")]
    synonyms = [("vessel", "steamer"), ("breeze", "zephyr"), ("timber", "lumber"), ("street", "avenue")]
    lines = []
    for _ in range(1500):
        i = rng.randrange(4)
        around = rng.choices(subjects[i], k=5)
        lines.append((" ".join([*around[:3], rng.choice(synonyms[i]).upper(), "of", *around[3:], rng.choice(["often", "never"])]),))
    corpus = spark.createDataFrame([*lines, (None,), ("",), ("alone",)], "text string")
    stop = spark.createDataFrame([("often",)], "word string")
    found = RE.related_words(corpus, T.kept_tokens(corpus, stop), k=7, min_count=50, block=10).collect()
    ranked = {}
    for row in sorted(found, key=lambda r: (r["word"], r["rank"])):
        ranked.setdefault(row["word"], []).append(row["related_word"])
    assert len(ranked) == 4 * 7 + 8 + 1 and all(len(set(others) - {word}) == 7 for word, others in ranked.items())
    for i, (one, other) in enumerate(synonyms):
        assert other in ranked[one] and one in ranked[other]
        assert set(ranked[one]) <= {*subjects[i], other}


def test_few_words_and_none(spark):
    corpus = spark.createDataFrame([("grey seal",), ("seal",), ("harbour",), ("harbour",), ("grey",)], "text string")
    kept = T.kept_tokens(corpus, spark.createDataFrame([], "word string"))
    found = {tuple(r) for r in RE.related_words(corpus, kept, k=5, min_count=2).collect()}
    assert {(word, rank) for word, rank, _ in found} == {(word, rank) for word in ("grey", "seal", "harbour") for rank in (1, 2)}
    assert len({(word, other) for word, _, other in found}) == 6 and ("harbour", 1, "grey") in found
    assert RE.related_words(corpus, kept, min_count=3).count() == 0


def test_blocks_give_the_nearest_of_all(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 4)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id int, vector array<float>")
    found = {(r["id"], r["rank"]): r["other"] for r in RE.nearest(rows, 6, 7, rank=4).collect()}
    likeness = np.round(vectors @ vectors.T, 5)
    np.fill_diagonal(likeness, -9)
    order = np.argsort(-likeness, axis=1, kind="stable")
    assert found == {(i, r + 1): order[i, r] for i in range(60) for r in range(6)}
