"""A changelog sink for streams.

Every micro-batch is written to its own ``batch_id=<n>`` folder, replacing
that folder if a restarted query runs the same batch again, so writes are
idempotent. Readers rebuild the current table from all batches: by adding up
what each of them added or, for update-mode streams, by keeping each key's row
from the latest batch that touched it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``root``, replacing any earlier
    attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def changelog_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each batch to the changelog."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id)

    return write


def read_changes(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All changelog rows with their batch_id; empty when nothing was written."""
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")


def latest_rows(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current table: per key, the values of the latest batch."""
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
