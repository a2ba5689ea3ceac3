"""Phrases and keyword search against plain Python on small corpora."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from termweight.operators import counts as C
from termweight.operators import phrases as PH
from termweight.operators import search as SE
from termweight.operators import tokens as T


def test_pairs_need_neighbours_that_are_kept(spark):
    lines = spark.createDataFrame([("Harbour crane with crane crane",), ("grey seal, a harbour",), ("alone",), (None,), ("",)], "text string")
    stop = spark.createDataFrame([("with",)], "word string")
    pairs = Counter(tuple(r) for r in PH.word_pairs(lines, stop).collect())
    assert pairs == {("harbour", "crane"): 1, ("crane", "crane"): 1, ("grey", "seal"): 1}


def test_phrase_strength(spark):
    rows = [("north", "harbour")] * 8 + [("north", "wind")] * 2 + [("cold", "harbour")] * 1 + [("cold", "wind")] * 9
    pairs = spark.createDataFrame(rows, "first_word string, second_word string")
    found = {(r[0], r[1]): (r[2], r[3]) for r in PH.key_phrases(pairs, 5, 5.0).collect()}
    # 2 * sum of O ln(O / E) over the cells 8, 2, 1, 9 with sums 10, 10 and 9, 11 of 20.
    want = 2 * (8 * math.log(8 / 4.5) + 2 * math.log(2 / 5.5) + math.log(1 / 4.5) + 9 * math.log(9 / 5.5))
    assert found.keys() == {("north", "harbour"), ("cold", "wind")}
    assert found["north", "harbour"] == (8, pytest.approx(want)) and found["cold", "wind"] == (9, pytest.approx(want))
    assert PH.key_phrases(pairs.limit(0)).count() == 0


def test_search_ranks_by_summed_scores(spark):
    stop = spark.createDataFrame([("with",)], "word string")
    texts = [(1, "harbour crane"), (2, "harbour harbour harbour seal"), (3, "grey seal"), (4, None), (5, "harbour crane"), (6, "other words")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "CRANE harbour crane"), (2, "nothing here"), (3, None), (4, "seal")], "item_id bigint, text string")
    postings = C.words_per_doc(C.word_count(T.kept_tokens(docs, stop)))
    rows = SE.search(postings, 6, T.kept_tokens(queries, stop), k=2).collect()
    crane, harbour, seal = math.log10(6 // 2), math.log10(6 // 3), math.log10(6 // 2)
    want = {(1, 1): (1, (crane + harbour) / 2), (1, 2): (5, (crane + harbour) / 2), (4, 1): (3, seal / 2), (4, 2): (2, seal / 4)}
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == {key: (doc, pytest.approx(x, abs=2e-9)) for key, (doc, x) in want.items()}
