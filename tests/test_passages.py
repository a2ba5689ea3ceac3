"""Passage search against every run of tokens of small texts."""

from __future__ import annotations

import math
import random

import pytest

from termweight.operators import passages as PA
from termweight.operators import tokens as T

WORDS = ["harbour", "crane", "seal", "lantern", "meadow", "copper", "of", "with", "violet", "engine", "pepper", "window"]


def _expected(docs: dict[int, list[str]], queries: dict[int, set[str]], k: int, width: int) -> dict[tuple[int, int], tuple]:
    want = {}
    for item, words in queries.items():
        freq = {w: sum(w in tokens for tokens in docs.values()) for w in words}
        weights = {w: math.log10(len(docs) // n) for w, n in freq.items() if n}
        found = []
        for doc, tokens in docs.items():
            runs = ((a, b) for a in range(len(tokens)) for b in range(a + 1, min(len(tokens), a + width) + 1))
            rated = [(-round(math.fsum(weights.get(w, 0) for w in set(tokens[a:b])), 9), b - a, a) for a, b in runs]
            if rated and min(rated)[0] < 0:
                weight, size, start = min(rated)
                found.append((weight, size, doc, " ".join(tokens[start : start + size])))
        for rank, (weight, _, doc, passage) in enumerate(sorted(found)[:k], 1):
            want[item, rank] = doc, pytest.approx(-weight, abs=2e-9), passage
    return want


@pytest.mark.parametrize("k, width", [(3, 4), (10, 30)])
def test_best_passages_equal_all_runs(spark, k, width):
    rng = random.Random(k)
    docs = {i: rng.choices(WORDS, range(1, len(WORDS) + 1), k=rng.randrange(1, 40) if i % 3 else 2) for i in range(40)}
    queries = {i: rng.sample([w for w in WORDS if w not in ("of", "with")], 1 + i % 5) for i in range(8)}
    rows = [(i, rng.choice([" ", "\n"]).join(tokens).title()) for i, tokens in docs.items()]
    texts = spark.createDataFrame([*rows, (40, None), (41, "")], "doc_id bigint, text string")
    asked = [(i, " ".join([*words, words[0].upper()])) for i, words in queries.items()]
    asked = spark.createDataFrame([*asked, (90, None), (91, "nothing known")], "item_id bigint, text string")
    stop = spark.createDataFrame([("with",)], "word string")
    found = PA.passage_search(texts, T.kept_tokens(asked, stop), k, width).collect()
    want = _expected(docs | {40: [], 41: []}, {i: set(words) for i, words in queries.items()}, k, width)
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["weight"], r["passage"]) for r in found} == want


def test_no_documents_and_no_queries(spark):
    texts = spark.createDataFrame([(1, "grey seal")], "doc_id bigint, text string")
    words = spark.createDataFrame([(1, "seal")], "item_id bigint, word string")
    assert PA.passage_search(texts.limit(0), words).count() == 0
    assert PA.passage_search(texts, words.limit(0)).count() == 0
