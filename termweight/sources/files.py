"""Sources over folders of text files: one document per file.

A folder is read line by line with Spark's text source; each line is tagged
with its file's base name, which is the document id. Hidden and marker files
(names starting with '.' or '_') and subfolders are not read. Compressed
files are decompressed by their extension and keep it in their id.
"""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _doc_name():
    # Spark percent-encodes the file name in _metadata but leaves '+' alone,
    # so '+' is protected before decoding.
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_corpus_dir(spark: SparkSession, path: str, input_dir: str | None = None) -> DataFrame:
    """One row per line of every readable file in ``path``: input_dir,
    doc_id, text. Zero-byte files give no rows (they still count in N, see
    ``count_documents_dir``). A leading byte order mark is dropped by the
    line reader."""
    try:
        lines = spark.read.text(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"cannot read corpus folder {path}") from exc
    return lines.select(
        F.lit(input_dir or path).alias("input_dir"), _doc_name().alias("doc_id"), F.col("value").alias("text")
    )


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """The stop list of a one-entry-per-line file, verbatim. Fails if the
    file is missing."""
    try:
        lines = spark.read.text(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"stop-word file is missing: {path}") from exc
    return lines.select(F.col("value").alias("word")).distinct()


def listed_documents(spark: SparkSession, *paths: str) -> set[str]:
    """Base names of the readable files of the folders, empty files included.

    Uses the file index of a text scan, so names follow the same rules as the
    reader: hidden and marker files and subfolders are left out.
    """
    names: set[str] = set()
    for path in paths:
        try:
            files = spark.read.text(path).inputFiles()
        except AnalysisException as exc:
            raise FileNotFoundError(f"cannot read corpus folder {path}") from exc
        names.update(unquote(posixpath.basename(f)) for f in files)
    return names


def count_documents_dir(spark: SparkSession, *paths: str) -> int:
    """N for folders: distinct base names over all folders, empty files
    included. Raises ``ValueError`` when there is no document."""
    n = len(listed_documents(spark, *paths))
    if n == 0:
        raise ValueError("empty corpus: no readable file, N would be 0")
    return n
