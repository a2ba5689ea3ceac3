"""Hand-worked cases: merging a day in two runs, buckets without postings,
topics of unequal size, long chains of components."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from termweight.operators.graph import connected_components
from termweight.operators.topics import predict_topics, train_topic_model

LINES = "line_id bigint, input_dir string, rel_path string, line_no bigint, text string, file_modified_at timestamp, arrived_at timestamp"


def _lines(spark, rows):
    day = dt.datetime(2026, 3, 2, 12)
    full = [(i, "corpus_a", doc, i, text, day, day + dt.timedelta(hours=h)) for i, doc, text, h in rows]
    return spark.createDataFrame(full, LINES)


def test_topics_follow_naive_bayes_for_unequal_topics(spark):
    big = [("big%d" % i, w, 40) for i in range(9) for w in ("wind", "rain", "snow", "fish")]
    small = [("small", "fish", 3), ("small", "nets", 3)]
    new = [("new", "fish", 6), ("new", "nets", 2), ("other", "unseen", 5)]
    counts = spark.createDataFrame(big + small + new, "doc_id string, word string, word_count bigint")
    labels = spark.createDataFrame([(d, "weather") for d, w, _ in big if w == "wind"] + [("small", "fishing")], "doc_id string, topic string")
    predicted = {r["doc_id"]: r["topic"] for r in predict_topics(counts, *train_topic_model(counts, labels)).collect()}
    score = {"weather": math.log(0.9) + 6 * math.log(361 / 1445) + 2 * math.log(1 / 1445), "fishing": math.log(0.1) + 6 * math.log(4 / 11) + 2 * math.log(4 / 11)}
    assert predicted["new"] == max(score, key=score.get) == "fishing"
    assert predicted["small"] == "fishing" and predicted["other"] == predicted["big0"] == "weather"


def test_a_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1001), (None, 5)]
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}
    assert len(rows) == 303
