"""Document lengths and frequencies come to the postings, which stay where they are."""

from __future__ import annotations

from termweight.operators.counts import words_per_doc
from termweight.operators.scoring import tfidf_join
from termweight.operators.topics import predict_topics
from termweight.plans.jobs import score_counted_n


def test_postings_are_scored_in_place(spark):
    counts = spark.createDataFrame([("word", "a", 2), ("other", "a", 2), ("word", "b", 1)], "word string, doc_id string, word_count bigint")
    scores = tfidf_join(words_per_doc(counts), 20)
    assert sorted(tuple(r) for r in scores.collect()) == [("other", "a", 0.650514998), ("word", "a", 0.5), ("word", "b", 1.0)]
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_topics_are_predicted_in_one_pass_over_the_counts(spark):
    counts = spark.createDataFrame([("word", "a", 2), ("other", "b", 3), ("word", "c", 1), ("new", "d", 1)], "word string, doc_id string, word_count bigint")
    gains = spark.createDataFrame([("word", "x", 1.0), ("other", "y", 1.0)], "word string, topic string, gain double")
    bias = spark.createDataFrame([("x", -0.7, 1.0), ("y", -0.7, 1.0)], "topic string, bias double, norm double")
    found = predict_topics(counts, gains, bias)
    assert sorted(tuple(r) for r in found.collect()) == [("a", "x"), ("b", "y"), ("c", "x"), ("d", "x")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1


def test_scores_are_written_compressed(spark, tables_dir):
    files = score_counted_n(spark, tables_dir).inputFiles()
    assert files and all(name.endswith(".txt.gz") for name in files)
