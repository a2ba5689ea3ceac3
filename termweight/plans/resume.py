"""Restarting stopped runs from the stages they saved.

Earlier runs left their stage files in the ``saved_stages`` table, one row
per line. A run can restart from a finished stage (one with a ``_SUCCESS``
row) if its saved configuration holds a usable corpus size. All runs are
restarted together: every step is keyed by run_id, so many small runs and
one huge run share the same distributed plan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweight.functions.numbers import score_text
from termweight.operators.ranking import rank_rows, score_order
from termweight.operators.scoring import score_column
from termweight.sources.stages import _parse_saved, parse_saved_stage, stage_lines

_DIGITS = r"^[0-9]+\z"


@dataclass
class ResumeResult:
    """Rows of the restarted runs, the runs that could not restart, and
    where each kind of output was written (None when not written)."""

    rows: DataFrame
    failed_runs: DataFrame
    out_dir: str | None


def finished_stages(saved: DataFrame) -> DataFrame:
    """(run_id, stage) pairs that have a _SUCCESS marker row."""
    return saved.where(F.col("file_name") == "_SUCCESS").select("run_id", "stage").distinct()


def run_sizes(saved: DataFrame) -> DataFrame:
    """Every run with a conf stage and its corpus size N, null when unusable.

    N is the value of the 'numberOfDocuments' conf line; it is usable when
    every such line of the run holds the same digits-only value of at least 1.
    """
    conf, _ = parse_saved_stage(saved, "conf")
    runs = saved.select("run_id").distinct()
    sizes = conf.where(F.col("key") == "numberOfDocuments").select(
        "run_id", F.when(F.col("value").rlike(_DIGITS), F.col("value").try_cast("bigint")).alias("n")
    )
    per_run = sizes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(F.col("n") >= 1, True)).alias("_good"),
        F.count_distinct("n").alias("_values"),
        F.min("n").alias("_n"),
    )
    usable = (F.col("_lines") == F.col("_good")) & (F.col("_values") == 1)
    return runs.join(per_run, on="run_id", how="left").select(
        "run_id", F.when(usable, F.col("_n")).alias("n_docs")
    )


def _restartable(saved: DataFrame, stage: str) -> tuple[DataFrame, DataFrame]:
    """Runs with a finished ``stage`` and usable N, and those with a finished
    ``stage`` but no usable N (failed, with a reason)."""
    done = finished_stages(saved).where(F.col("stage") == stage).select("run_id")
    sized = done.join(run_sizes(saved), on="run_id", how="left")
    ok = sized.where(F.col("n_docs").isNotNull()).select("run_id", "n_docs")
    failed = sized.where(F.col("n_docs").isNull()).select("run_id", F.lit("no usable corpus size").alias("reason"))
    return ok, failed


def _unique_lines(saved: DataFrame, stage: str, runs: DataFrame) -> DataFrame:
    """Valid lines of ``stage`` for ``runs``, identical lines of a run once."""
    valid = _parse_saved(saved, stage).where(F.col("reason").isNull())
    return valid.join(runs.select("run_id"), on="run_id").dropDuplicates(["run_id", "line"])


def _scores_per_run(postings: DataFrame, freqs: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores of postings (run_id, word, doc_id, word_count, doc_length) with
    frequencies (run_id, word, doc_freq) and run sizes (run_id, n_docs). Runs
    whose N is below their largest frequency give no rows and are failed."""
    largest = freqs.groupBy("run_id").agg(F.max("doc_freq").alias("_max_df"))
    checked = sizes.join(largest, on="run_id", how="left")
    good = checked.where(F.coalesce(F.col("_max_df"), F.lit(0)) <= F.col("n_docs")).select("run_id", "n_docs")
    failed = checked.where(F.col("_max_df") > F.col("n_docs")).select(
        "run_id", F.lit("corpus size below a document frequency").alias("reason")
    )
    joined = postings.join(freqs, on=["run_id", "word"]).join(good, on="run_id")
    scores = joined.select(
        "run_id",
        "word",
        "doc_id",
        score_column(F.col("word_count"), F.col("doc_length"), F.col("doc_freq"), F.col("n_docs")).alias("score"),
    )
    return scores, failed


def report_per_run(scores: DataFrame, cap: int = 20) -> DataFrame:
    """Capped, ranked report of each run's scores: run_id, rank, score_text,
    word, doc_id."""
    w = Window.partitionBy("run_id", "score").orderBy(F.col("word").asc(), F.col("doc_id").asc())
    capped = scores.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= cap).drop("_n")
    ranked = rank_rows(capped, score_order(), partition_by=["run_id"])
    return ranked.select("run_id", "rank", score_text(F.col("score")).alias("score_text"), "word", "doc_id")


def _write_per_run(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write one TSV folder per run under ``path`` (run_id=<id>/...)."""
    if "rank" in df.columns:  # a report's files, in name order, hold its lines in rank order
        df = df.repartitionByRange("run_id", "rank").sortWithinPartitions("run_id", "rank")
    df.select("run_id", stage_lines(df, columns).alias("value")).write.mode("overwrite").partitionBy(
        "run_id"
    ).text(path)


def _write_failed(failed: DataFrame, out_dir: str | None) -> DataFrame:
    """Runs that could not restart, with a reason, also written under ``out_dir``."""
    if out_dir:
        failed.write.mode("overwrite").parquet(os.path.join(out_dir, "failed"))
    return failed


def resume_from_counts(saved: DataFrame, out_dir: str | None = None, cap: int = 20) -> ResumeResult:
    """Finish the reports of runs that saved their word counts."""
    runs, failed = _restartable(saved, "counts")
    counts = _unique_lines(saved, "counts", runs).select("run_id", "word", "doc_id", "word_count")
    lengths = counts.groupBy("run_id", "doc_id").agg(F.sum("word_count").cast("bigint").alias("doc_length"))
    postings = counts.join(lengths, on=["run_id", "doc_id"])
    freqs = postings.groupBy("run_id", "word").agg(F.count_distinct("doc_id").alias("doc_freq"))
    scores, too_small = _scores_per_run(postings, freqs, runs)
    if out_dir:
        _write_per_run(postings, os.path.join(out_dir, "postings"), ["word", "doc_id", "word_count", "doc_length"])
        _write_per_run(scores, os.path.join(out_dir, "scores"), ["word", "doc_id", "score"])
    report = report_per_run(scores, cap)
    if out_dir:
        _write_per_run(report, os.path.join(out_dir, "report"), ["score_text", "word", "doc_id"])
    return ResumeResult(report, _write_failed(failed.unionByName(too_small), out_dir), out_dir)


def resume_from_postings(saved: DataFrame, out_dir: str | None = None) -> ResumeResult:
    """Produce the scores of runs that saved their postings, using their saved
    document frequencies when that stage finished too."""
    runs, failed = _restartable(saved, "postings")
    postings = _unique_lines(saved, "postings", runs).select("run_id", "word", "doc_id", "word_count", "doc_length")
    with_freqs = finished_stages(saved).where(F.col("stage") == "doc_freqs").select("run_id")
    saved_freqs = (
        _unique_lines(saved, "doc_freqs", runs.join(with_freqs, on="run_id"))
        .groupBy("run_id", "word")
        .agg(F.count(F.lit(1)).alias("_values"), F.min("doc_freq").alias("doc_freq"))
        .where(F.col("_values") == 1)
        .select("run_id", "word", "doc_freq")
    )
    counted_freqs = (
        postings.join(with_freqs, on="run_id", how="left_anti")
        .groupBy("run_id", "word")
        .agg(F.count_distinct("doc_id").alias("doc_freq"))
    )
    freqs = saved_freqs.unionByName(counted_freqs)
    scores, too_small = _scores_per_run(postings, freqs, runs)
    if out_dir:
        aside = postings.join(freqs, on=["run_id", "word"], how="left_anti")
        aside.write.mode("overwrite").parquet(os.path.join(out_dir, "without_frequency"))
        _write_per_run(scores, os.path.join(out_dir, "scores"), ["word", "doc_id", "score"])
        _write_per_run(report_per_run(scores), os.path.join(out_dir, "report"), ["score_text", "word", "doc_id"])
    return ResumeResult(scores, _write_failed(failed.unionByName(too_small), out_dir), out_dir)


def resume_from_scores(saved: DataFrame, out_dir: str | None = None, cap: int = 20) -> ResumeResult:
    """Produce the ranked reports of runs that saved their scores. No corpus
    size is needed."""
    done = finished_stages(saved).where(F.col("stage") == "scores").select("run_id")
    scores = _unique_lines(saved, "scores", done).select("run_id", "word", "doc_id", "score")
    report = report_per_run(scores, cap)
    if out_dir:
        _write_per_run(report, os.path.join(out_dir, "report"), ["score_text", "word", "doc_id"])
    empty = saved.sparkSession.createDataFrame([], "run_id string, reason string")
    return ResumeResult(report, empty, out_dir)
