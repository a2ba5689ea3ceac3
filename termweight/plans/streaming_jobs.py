"""Streaming jobs over a folder of tables: each reads ``corpus_lines`` as a
stream until all of it is consumed, and returns the job's final result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termweight.session import work_dir
from termweight.sources.tables import count_documents, read_stopword_table, read_table, stopword_scan
from termweight.streaming import jobs as SJ


def line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered lines as a stream of the table's own files."""
    schema = read_table(spark, tables_dir, "corpus_lines").schema
    # A pattern, as the table may be a file or a folder of files.
    return spark.readStream.schema(schema).parquet(f"{tables_dir}/corpus_lines.parquet*")


def _consumed(spark: SparkSession, tables_dir: str, start: Callable) -> str:
    """Starts a job with (stream, output folder, checkpoint folder), waits for
    its end and returns the output folder."""
    out = work_dir(spark, "stream")
    queries = start(line_stream(spark, tables_dir), f"{out}/out", f"{out}/checkpoint")
    for query in queries if isinstance(queries, tuple) else (queries,):
        query.awaitTermination()
    return f"{out}/out"


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stopword_scan(read_stopword_table(spark, tables_dir))


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per document, each delivered line counted once."""
    stop = _stop(spark, tables_dir)
    return SJ.read_word_count(spark, _consumed(spark, tables_dir, lambda s, o, c: SJ.start_word_count(s, stop, o, c)))


def streaming_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency of each word."""
    stop = _stop(spark, tables_dir)
    return SJ.read_doc_freq(spark, _consumed(spark, tables_dir, lambda s, o, c: SJ.start_doc_freq(s, stop, o, c)))


def streaming_daily_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per day of file modification, late lines set aside."""
    stop = _stop(spark, tables_dir)
    start = lambda s, o, c: SJ.start_daily_term_counts(s, stop, f"{o}/counts", f"{o}/late", c)
    return SJ.read_daily_term_counts(spark, f"{_consumed(spark, tables_dir, start)}/counts")


def streaming_new_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where each word was first seen."""
    stop = _stop(spark, tables_dir)
    return SJ.read_new_vocabulary(spark, _consumed(spark, tables_dir, lambda s, o, c: SJ.start_new_vocabulary(s, stop, o, c)))


def streaming_score_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all (word, document) pairs after the last line."""
    stop = _stop(spark, tables_dir)
    n = count_documents(read_table(spark, tables_dir, "corpus_files"))
    return SJ.read_score_snapshot(spark, _consumed(spark, tables_dir, lambda s, o, c: SJ.start_score_snapshot(s, stop, n, o, c)))


def streaming_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, repeats, files and late lines per hour of the feed."""
    return SJ.read_file_arrivals(spark, _consumed(spark, tables_dir, lambda s, o, c: SJ.start_file_arrivals(s, o, c)))
