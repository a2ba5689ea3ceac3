"""Sources over the delivered tables.

``corpus_lines`` holds one row per delivered line of a file in one of two
input folders; ``corpus_files`` lists those files; ``stopword_lines`` holds the
stop-word file line by line. The readers here turn them into the relations the
operators work on.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweight.operators.joins import broadcast_if_small
from termweight.session import work_dir

BOM = "\ufeff"  # the UTF-8 byte order mark, U+FEFF


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def is_corpus_file(rel_path: Column) -> Column:
    """True for files the job reads: not in a subfolder, not hidden or a
    marker (a base name starting with '_' or '.')."""
    return ~rel_path.contains("/") & ~rel_path.startswith("_") & ~rel_path.startswith(".")


def corpus_scan(lines: DataFrame, extra_cols: tuple[str, ...] = (), dedupe: bool = True) -> DataFrame:
    """The corpus: one row per delivered line of a readable file.

    Repeated deliveries of a line (same ``line_id``) are one line. The
    document id is the file's name as stored, so a name present in both input
    folders is one document whose lines stay separate rows. One byte order
    mark at the start of a file's first line is removed. Works on batch and
    streaming DataFrames alike; on a stream the de-duplication keeps every
    seen line_id in state unless the stream has a watermark in ``extra_cols``.

    Columns: input_dir, doc_id, line_no, text, then ``extra_cols``.
    """
    kept = lines.where(is_corpus_file(F.col("rel_path"))).select(
        *dict.fromkeys(("line_id", "input_dir", "rel_path", "line_no", "text", *extra_cols))
    )
    if not dedupe:
        unique = kept
    elif kept.isStreaming:
        unique = kept.dropDuplicates(["line_id", *extra_cols])
    else:
        unique = drop_repeated_lines(kept)
    text = F.col("text")
    strip_bom = (F.col("line_no") == 0) & text.startswith(BOM)
    return unique.select(
        "input_dir",
        F.col("rel_path").alias("doc_id"),
        "line_no",
        F.when(strip_bom, F.substring(text, 2, 1 << 30)).otherwise(text).alias("text"),
        *extra_cols,
    )


def drop_repeated_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id of a batch of lines whose copies are identical.

    For lines read straight from files, an aggregation over ids alone finds
    those delivered more than once and the copy to keep. It is written to the
    session's shared folder, so its size is known before the other copies are
    dropped: up to a million ids go to all executors and no text
    moves. Input without file positions is de-duplicated by a shuffle on line_id.
    """
    try:
        place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        placed = lines.withColumn("_place", place)
    except AnalysisException:
        return lines.dropDuplicates(["line_id"])
    copies = placed.groupBy("line_id").agg(F.count(F.lit(1)).alias("_copies"), F.min("_place").alias("_keep"))
    path = work_dir(lines.sparkSession, "repeated-lines")
    repeated = copies.where("_copies > 1").select("line_id", "_keep")
    repeated.write.parquet(path)
    repeated = broadcast_if_small(lines.sparkSession.read.schema(repeated.schema).parquet(path))
    joined = placed.join(repeated, on="line_id", how="left")
    return joined.where(F.col("_keep").isNull() | (F.col("_place") == F.col("_keep"))).select(*lines.columns)


def stopword_scan(stopword_lines: DataFrame) -> DataFrame:
    """The stop list: distinct entries, verbatim (no trimming, no case
    folding). Column: word."""
    return stopword_lines.select(F.col("entry").alias("word")).where(F.col("word").isNotNull()).distinct()


def read_stopword_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stop-word file table, failing if it does not exist."""
    path = os.path.join(tables_dir, "stopword_lines.parquet")
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # AnalysisException: path does not exist
        raise FileNotFoundError(f"stop-word file is missing: {path}") from exc


def count_documents(files: DataFrame) -> int:
    """N, the corpus size, from the file listing.

    Counts distinct names of readable files over both folders, empty and
    compressed files included, so documents that keep no word still count.
    Raises ``ValueError`` for an empty corpus.
    """
    n = (
        files.where(is_corpus_file(F.col("rel_path")))
        .agg(F.count_distinct("rel_path").alias("n_docs"))
        .first()["n_docs"]
    )
    if not n:
        raise ValueError("empty corpus: no readable file in the listing, N would be 0")
    return int(n)


def count_documents_frame(files: DataFrame) -> DataFrame:
    """``count_documents`` as a lazy one-row DataFrame (column n_docs) that
    fails when evaluated on an empty corpus."""
    n = F.count_distinct("rel_path")
    return files.where(is_corpus_file(F.col("rel_path"))).agg(
        F.when(n == 0, F.raise_error(F.lit("empty corpus: N would be 0")))
        .otherwise(n)
        .cast("bigint")
        .alias("n_docs")
    )
