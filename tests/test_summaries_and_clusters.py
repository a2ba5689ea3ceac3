"""Summaries and clusters of small corpora, worked out by hand."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from termweight.operators.clusters import _dense, document_clusters
from termweight.operators.summaries import document_summaries


def test_lines_rank_by_mean_score_of_kept_tokens(spark):
    lines = [
        (1, "a", "harbour harbour crane"), (2, "a", "crane crane, with crane"), (3, "a", "harbour"), (4, "a", "HARBOUR crane harbour"),
        (5, "b", "crane seal"), (6, "a", None), (7, "a", ""),
    ]
    corpus = spark.createDataFrame(lines, "line_id bigint, doc_id string, text string")
    stop = spark.createDataFrame([("with",)], "word string")
    scores = spark.createDataFrame([("harbour", "a", 0.4), ("crane", "a", 0.1), ("crane", "b", 0.2), ("seal", "b", 0.3)], "word string, doc_id string, score double")
    rows = [tuple(r) for r in document_summaries(corpus, stop, scores, k=2, min_tokens=3).orderBy("rank").collect()]
    assert rows == [("a", 1, 1, "harbour harbour crane", 0.3), ("a", 2, 4, "HARBOUR crane harbour", 0.3)]
    short = [tuple(r)[:3] for r in document_summaries(corpus, stop, scores, k=1, min_tokens=1).orderBy("doc_id").collect()]
    assert short == [("a", 1, 3), ("b", 1, 5)]


def test_texts_of_summaries_stay_in_place(spark):
    corpus = spark.createDataFrame([(1, "a", "harbour crane"), (2, None, "harbour crane")], "line_id bigint, doc_id string, text string")
    stop = spark.createDataFrame([("with",)], "word string")
    scores = spark.createDataFrame([("harbour", "a", 0.4), ("crane", "a", 0.1), ("crane", None, 0.2)], "word string, doc_id string, score double")
    found = document_summaries(corpus, stop, scores, min_tokens=2)
    assert [tuple(r) for r in found.collect()] == [("a", 1, 1, "harbour crane", 0.25)]
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def _vectors(spark, docs):
    rows = [(doc, word, x / math.sqrt(sum(y * y for y in words.values()))) for doc, words in docs.items() for word, x in words.items()]
    return spark.createDataFrame(rows, "doc_id string, word string, weight double")


def test_clusters_follow_the_subjects(spark):
    ships = {f"ship{i}": {"harbour": 3.0, "crane": 2.0, f"s{i}": 1.0} for i in range(6)}
    birds = {f"bird{i}": {"wing": 3.0, "nest": 2.0, f"b{i}": 1.0} for i in range(6)}
    rows = document_clusters(_vectors(spark, ships | birds), k=2).collect()
    assert {(r["doc_id"][:4], r["cluster"]) for r in rows} in ({("ship", 0), ("bird", 1)}, {("ship", 1), ("bird", 0)})
    # The centre is (18, 12, 1 six times) before scaling, each document (3, 2, 1).
    want = (18 * 3 + 12 * 2 + 1) / math.sqrt((18**2 + 12**2 + 6) * 14)
    assert [r["cosine"] for r in rows] == [pytest.approx(want)] * 12


def test_filled_places_become_whole_vectors():
    batch = pd.DataFrame({"doc_id": ["a", "b", "c"], "slot": [[3, 0], [1023], [2]], "x": [[1.5, -2.0], [4.0], [0.0]]})
    pieces = list(_dense(iter([batch, batch.iloc[:0]]), rows=2))
    assert [list(p["doc_id"]) for p in pieces] == [["a", "b"], ["c"]]
    vectors = [v for p in pieces for v in p["features"]]
    assert [len(v) for v in vectors] == [1025] * 3
    filled = [{i: x for i, x in enumerate(v) if x} for v in vectors]
    assert filled == [{0: -2.0, 3: 1.5, 1024: 1e-6}, {1023: 4.0, 1024: 1e-6}, {1024: 1e-6}]


def test_every_cluster_is_used_if_vectors_suffice(spark):
    docs = {f"d{i}": {f"w{i % 4}": 1.0} for i in range(12)}
    rows = document_clusters(_vectors(spark, docs), k=4).collect()
    assert len(rows) == 12 and {r["cluster"] for r in rows} == {0, 1, 2, 3}
    few = document_clusters(_vectors(spark, {"a": {"x": 1.0}, "b": {"y": 1.0}, "c": {"y": 1.0}}), k=5).collect()
    assert len(few) == 3 and all(r["cosine"] == pytest.approx(1) for r in few)
    assert document_clusters(_vectors(spark, docs).limit(0), k=4).count() == 0
