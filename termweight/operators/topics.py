"""Topic-level views of the corpus: keywords of labelled topics and a topic
classifier learned from the labels.

Both treat a topic as the pool of its labelled documents and run on the same
count tables as the document scores, so they are joins and aggregations over
(word, topic) pairs; no document's words are ever gathered into one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.operators.counts import doc_freq, words_per_doc
from termweight.operators.joins import broadcast_if_small
from termweight.operators.ranking import top_k_per_group
from termweight.operators.scoring import tfidf_join
from termweight.session import stored


def clean_topic(topic: Column) -> Column:
    """A label's topic: white space trimmed from both ends, lower-cased."""
    return F.lower(F.regexp_replace(topic, r"^\s+|\s+$", ""))


def document_labels(doc_topics: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Cleaned labels (doc_id, topic), optionally only those given before
    ``before`` (an aware UTC datetime)."""
    labels = doc_topics
    if before is not None:
        labels = labels.where(F.col("labeled_at") < F.lit(before))
    return labels.select(F.col("doc_name").alias("doc_id"), clean_topic(F.col("topic")).alias("topic"))


def topic_counts(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Word counts of each topic's pooled documents: word, topic, word_count."""
    return (
        counts.join(labels, on="doc_id", how="inner")
        .groupBy("word", "topic")
        .agg(F.sum("word_count").cast("bigint").alias("word_count"))
    )


def topic_keywords(counts: DataFrame, labels: DataFrame, k: int = 15) -> DataFrame:
    """Each topic's ``k`` best words, scoring topics as documents: N is the
    number of topics with a kept token, doc_freq the number of topics using
    the word. Columns: topic, rank, word, score."""
    pooled = stored(topic_counts(counts, labels).withColumnRenamed("topic", "doc_id"), "topic-counts")
    postings = words_per_doc(pooled)
    n_topics = pooled.agg(F.count_distinct("doc_id")).first()[0]
    if not n_topics:
        return postings.sparkSession.createDataFrame([], "topic string, rank int, word string, score double")
    scores = tfidf_join(postings, int(n_topics), doc_freq(postings))
    ranked = top_k_per_group(scores, "doc_id", [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("doc_id").alias("topic"), "rank", "word", "score")


def train_topic_model(counts: DataFrame, labels: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes over word counts, as two tables.

    Returns ``(word_gains, topic_bias)``. word_gains holds, for every (word,
    topic) seen in training, gain = log((n + a) / a) >= 0, what the word adds
    over a word the topic never used. topic_bias holds each topic's log prior
    (bias) and log(N_t + a·|V|) (norm), which counts once per token. The term
    L_d·log(a) of a document is the same for every topic and is left out. Both tables have one row per
    training (word, topic) or per topic.
    """
    per_word = stored(topic_counts(counts, labels), "topic-words")
    vocab = per_word.select("word").distinct().count()
    docs = counts.select("doc_id").distinct().join(labels, on="doc_id")
    priors = docs.groupBy("topic").agg(F.count(F.lit(1)).alias("n_docs"))
    totals = per_word.groupBy("topic").agg(F.sum("word_count").alias("n_tokens"))
    n_train = docs.count()
    a = float(smoothing)
    topic_bias = priors.join(totals, on="topic").select(
        "topic",
        F.log(F.col("n_docs") / F.lit(n_train)).alias("bias"),
        F.log(F.col("n_tokens") + F.lit(a * vocab)).alias("norm"),
    )
    word_gains = per_word.select("word", "topic", F.log((F.col("word_count") + a) / a).alias("gain"))
    return word_gains, topic_bias


def predict_topics(counts: DataFrame, word_gains: DataFrame, topic_bias: DataFrame) -> DataFrame:
    """The most likely topic of every document in ``counts``.

    score(d, t) = bias_t - L_d·norm_t + sum over d's words w of c(d, w)·gain(w, t),
    with L_d the tokens of d that training has seen. Each word brings its gains
    for all topics along, so one pass over the counts adds them up. Ties go to
    the smaller topic name.
    Columns: doc_id, topic.
    """
    # One row per topic; the topic count is small and bounded by the labels.
    topics = topic_bias.collect()
    if not topics:
        raise ValueError("no training labels")
    gain = lambda topic: F.coalesce(F.sum(F.when(F.col("topic") == topic, F.col("gain"))), F.lit(0.0))
    gains = word_gains.groupBy("word").agg(*[gain(r["topic"]).alias(f"_gain{i}") for i, r in enumerate(topics)])
    known = counts.join(broadcast_if_small(stored(gains, "word-gains")), on="word", how="left")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    docs = known.groupBy("doc_id").agg(
        total(F.when(F.col("_gain0").isNotNull(), F.col("word_count"))).alias("_length"),
        *[total(F.col("word_count") * F.col(f"_gain{i}")).alias(f"_sum{i}") for i in range(len(topics))],
    )
    # Struct order: least negative score first, then the smaller name.
    scored = [
        F.struct((F.col("_length") * r["norm"] - r["bias"] - F.col(f"_sum{i}")).alias("s"), F.lit(r["topic"]).alias("topic"))
        for i, r in enumerate(topics)
    ]
    return docs.select("doc_id", F.array_min(F.array(*scored))["topic"].alias("topic"))


def topic_classifier(counts: DataFrame, doc_topics: DataFrame, train_before: dt.datetime) -> DataFrame:
    """Predicted topic of every document with a kept token, learned from the
    labels given before ``train_before``."""
    labels = document_labels(doc_topics, train_before)
    gains, bias = train_topic_model(counts, labels)
    return predict_topics(counts, gains, bias)
