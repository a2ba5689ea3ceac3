"""What streams keep in state, and where: at most the ids of lines, never words, on disk."""

from __future__ import annotations

from termweight.plans.streaming_jobs import _stop, line_stream
from termweight.session import work_dir
from termweight.streaming import jobs as SJ


def _run(spark, tables_dir, start, *more) -> list:
    out = work_dir(spark, "stream-state")
    query = start(line_stream(spark, tables_dir), _stop(spark, tables_dir), *more, f"{out}/out", f"{out}/checkpoint")
    query.awaitTermination()
    return [kept for progress in query.recentProgress for kept in progress["stateOperators"]]


def _state_of(spark, tables_dir, start, *more) -> set[str]:
    return {kept["operatorName"] for kept in _run(spark, tables_dir, start, *more)}


def test_score_snapshot_keeps_line_ids(spark, small_tables_dir):
    assert _state_of(spark, small_tables_dir, SJ.start_score_snapshot, 100) == {"dedupe"}


def test_word_count_keeps_line_ids(spark, small_tables_dir):
    assert _state_of(spark, small_tables_dir, SJ.start_word_count) == {"dedupe"}


def test_doc_freq_keeps_line_ids(spark, small_tables_dir):
    assert _state_of(spark, small_tables_dir, SJ.start_doc_freq) == {"dedupe"}


def test_new_vocabulary_keeps_nothing(spark, small_tables_dir):
    assert _state_of(spark, small_tables_dir, SJ.start_new_vocabulary) == set()


def test_line_ids_are_kept_on_disk(spark, small_tables_dir):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    kept = _run(spark, small_tables_dir, SJ.start_word_count)
    assert kept and all(any(name.startswith("rocksdb") for name in k["customMetrics"]) for k in kept)
    assert spark.conf.get(provider) == before
