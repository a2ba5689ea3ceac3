"""Streaming jobs over a feed of delivered lines.

Each ``start_*`` function takes the line stream (a streaming DataFrame with
the corpus_lines columns), its static inputs, an output folder and a
checkpoint folder, and starts the query. Each ``read_*`` function rebuilds
the job's current result from its output folder as a batch DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweight.operators.audits import DAY_MICROS, utc_date
from termweight.operators.counts import doc_freq, word_count, words_per_doc
from termweight.operators.scoring import tfidf_join
from termweight.operators.tokens import kept_tokens, stop_list_side
from termweight.session import stored
from termweight.sources.tables import corpus_scan
from termweight.streaming.changelog import changelog_writer, latest_rows, read_changes, write_batch


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB, so that the ids of all
    lines ever seen need not fit into the executors' memory. A query that is
    restarted keeps the kind of state that it began with."""
    before = spark.conf.get(_STATE_PROVIDER)
    spark.conf.set(_STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_PROVIDER, before)


def _start(df: DataFrame, name: str, sink, checkpoint: str, available_now: bool, mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _state_on_disk(df.sparkSession):
        return writer.start()


# Word counts --------------------------------------------------------------


def _start_counts(lines: DataFrame, stopwords: DataFrame, name: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Gives ``sink`` the word counts of each batch's new lines. Only the ids of
    lines are kept in state; what a batch adds is counted as a table of its own."""
    stop = stop_list_side(stopwords)

    def count(df: DataFrame, batch_id: int) -> None:
        sink(word_count(kept_tokens(df, stop, prepared=True)), batch_id)

    return _start(corpus_scan(lines), name, count, checkpoint, available_now, mode="append")


def start_word_count(
    lines: DataFrame, stopwords: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-document word counts, updated as lines arrive. Each line_id counts
    once however late its copy arrives (the seen ids are kept in state)."""
    return _start_counts(lines, stopwords, "word_count", changelog_writer(out_dir), checkpoint, available_now)


def read_word_count(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sum of what all batches added."""
    changes = read_changes(spark, out_dir, "word string, doc_id string, word_count bigint")
    return changes.groupBy("word", "doc_id").agg(F.sum("word_count").alias("word_count"))


# Document frequencies -----------------------------------------------------


def start_doc_freq(
    lines: DataFrame, stopwords: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """The documents of every kept word, updated as lines arrive. A
    (word, document) pair counts once, so repeated lines and later lines of
    a known document change nothing."""

    def store(counts: DataFrame, batch_id: int) -> None:
        write_batch(counts.select("word", "doc_id"), out_dir, batch_id)

    return _start_counts(lines, stopwords, "doc_freq", store, checkpoint, available_now)


def read_doc_freq(spark: SparkSession, out_dir: str) -> DataFrame:
    pairs = read_changes(spark, out_dir, "word string, doc_id string").select("word", "doc_id").distinct()
    return doc_freq(pairs)


# Daily term counts with late-line routing ---------------------------------


def _with_day(lines: DataFrame) -> DataFrame:
    """Adds day (UTC date of file_modified_at) and close_at (the end of that
    day plus 24 hours: lines arriving from then on are late)."""
    day_start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("file_modified_at")) / 86400) * 86400)
    return lines.withColumn("day", utc_date(F.col("file_modified_at"))).withColumn(
        "close_at", F.timestamp_micros(F.unix_micros(day_start) + 2 * DAY_MICROS)
    )


def start_daily_term_counts(
    lines: DataFrame,
    stopwords: DataFrame,
    out_dir: str,
    late_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Kept tokens per (day of file modification, word), counting on-time
    lines only; late lines go to ``late_dir``.

    The watermark runs on close_at with a 48-hour delay, which keeps it at the
    latest day seen: a day is final, and its state dropped, once lines of a
    day two days later have arrived, when no on-time line of it can still
    come. Returns the counting query and the late-line query.
    """
    dated = _with_day(lines.where(F.col("rel_path").isNotNull()))
    on_time = dated.where(F.col("arrived_at") < F.col("close_at")).withWatermark("close_at", "48 hours")
    corpus = corpus_scan(on_time, extra_cols=("day", "close_at"))
    tokens = kept_tokens(corpus, stopwords)
    counts = tokens.groupBy("close_at", "day", "word").agg(F.count(F.lit(1)).alias("tokens"))
    counting = _start(
        counts.select("day", "word", "tokens"), "daily_term_counts", changelog_writer(out_dir), checkpoint + "-counts", available_now
    )
    too_late = dated.where(F.col("arrived_at") >= F.col("close_at")).dropDuplicates(["line_id"])
    late = corpus_scan(too_late, extra_cols=("day", "close_at", "arrived_at"), dedupe=False)
    late_writer = late.writeStream.queryName("late_lines").outputMode("append").format("parquet")
    late_writer = late_writer.option("path", late_dir).option("checkpointLocation", checkpoint + "-late")
    late_writer = late_writer.trigger(availableNow=True) if available_now else late_writer.trigger(processingTime="1 minute")
    with _state_on_disk(late.sparkSession):
        return counting, late_writer.start()


def read_daily_term_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = read_changes(spark, out_dir, "day date, word string, tokens bigint")
    return latest_rows(changes, ["day", "word"], ["tokens"])


# First sightings of words -------------------------------------------------


def start_new_vocabulary(
    lines: DataFrame, stopwords: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """For every kept word, the earliest arrival time of a line using it and
    the smallest document among lines arriving at that time."""
    corpus = corpus_scan(lines, extra_cols=("arrived_at",), dedupe=False)
    stop = stop_list_side(stopwords)

    def store(df: DataFrame, batch_id: int) -> None:
        # Times alone are gathered by hash; names are compared only among the lines of a word's first time.
        tokens = kept_tokens(df, stop, prepared=True).select("word", "doc_id", "arrived_at")
        times = stored(tokens.groupBy("word").agg(F.min("arrived_at").alias("first_seen")), "first-times")
        at_first = tokens.join(times, "word").where("arrived_at = first_seen")
        write_batch(at_first.groupBy("word", "first_seen").agg(F.min("doc_id").alias("first_doc")), out_dir, batch_id)

    return _start(corpus, "new_vocabulary", store, checkpoint, available_now, mode="append")


def read_new_vocabulary(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = read_changes(spark, out_dir, "word string, first_seen timestamp, first_doc string")
    first = changes.groupBy("word").agg(F.min(F.struct("first_seen", "first_doc")).alias("_first"))
    return first.select("word", "_first.first_seen", "_first.first_doc")


# Score snapshots ----------------------------------------------------------


def start_score_snapshot(
    lines: DataFrame,
    stopwords: DataFrame,
    n_docs: int,
    out_dir: str,
    checkpoint: str,
    every: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Scores of all (word, document) pairs, republished as lines arrive.

    The stream keeps word counts current in a changelog; every ``every``
    batches (and always at the end of an available-now run, whose last batch
    has the highest id) a complete snapshot is computed from the current
    counts and written to ``snapshots/batch_id=<n>``, then a marker under
    ``published/`` makes it visible. Readers take the newest published one,
    so they never see a half-written snapshot.
    """
    changes_dir = os.path.join(out_dir, "counts")
    snapshots = os.path.join(out_dir, "snapshots")
    published = os.path.join(out_dir, "published")

    def publish(df: DataFrame, batch_id: int) -> None:
        write_batch(df, changes_dir, batch_id)
        if batch_id % every and not available_now:
            return
        spark = df.sparkSession
        # Lengths and frequencies are read from stored counts, not added up again for each of them.
        current = stored(read_word_count(spark, changes_dir), "current-counts")
        scores = tfidf_join(words_per_doc(current), n_docs, doc_freq(current))
        write_batch(scores, snapshots, batch_id)
        write_batch(spark.range(1).select(F.lit(batch_id).alias("snapshot")), published, batch_id)

    return _start_counts(lines, stopwords, "score_snapshot", publish, checkpoint, available_now)


def read_score_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    marks = read_changes(spark, os.path.join(out_dir, "published"), "snapshot bigint")
    latest = marks.agg(F.max("snapshot")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "word string, doc_id string, score double")
    return spark.read.parquet(os.path.join(out_dir, "snapshots", f"batch_id={latest}"))


# Hourly feed monitor ------------------------------------------------------


def start_file_arrivals(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per UTC hour of arrival: deliveries, distinct lines, files touched and
    late lines. Each batch stores its per-hour delivery counts and its
    distinct (hour, line) and (hour, file) keys; the report aggregates them,
    so a line delivered again in a later batch is still counted once."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("arrived_at")) / 3600) * 3600)
    late = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("file_modified_at"))) > DAY_MICROS
    feed = lines.select(hour.alias("hour"), "line_id", "input_dir", "rel_path", late.alias("late"))

    def store(df: DataFrame, batch_id: int) -> None:
        write_batch(df.groupBy("hour").agg(F.count(F.lit(1)).alias("deliveries")), os.path.join(out_dir, "deliveries"), batch_id)
        write_batch(df.select("hour", "line_id", "late").distinct(), os.path.join(out_dir, "lines"), batch_id)
        write_batch(df.select("hour", "input_dir", "rel_path").distinct(), os.path.join(out_dir, "files"), batch_id)

    return _start(feed, "file_arrivals", store, checkpoint, available_now, mode="append")


def read_file_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    deliveries = read_changes(spark, os.path.join(out_dir, "deliveries"), "hour timestamp, deliveries bigint")
    lines = read_changes(spark, os.path.join(out_dir, "lines"), "hour timestamp, line_id bigint, late boolean")
    files = read_changes(spark, os.path.join(out_dir, "files"), "hour timestamp, input_dir string, rel_path string")
    per_hour = deliveries.groupBy("hour").agg(F.sum("deliveries").cast("bigint").alias("deliveries"))
    distinct_lines = lines.select("hour", "line_id", "late").distinct().groupBy("hour").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count(F.when(F.col("late"), True)).alias("late_lines"),
    )
    touched = files.select("hour", "input_dir", "rel_path").distinct().groupBy("hour").agg(F.count(F.lit(1)).alias("files"))
    return (
        per_hour.join(distinct_lines, on="hour", how="left")
        .join(touched, on="hour", how="left")
        .select("hour", "deliveries", "distinct_lines", "files", "late_lines")
    )
