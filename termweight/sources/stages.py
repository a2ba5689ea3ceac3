"""Stage files: headerless tab-separated text, one row per line.

``write_stage`` writes a relation as such a folder, replacing earlier
contents; ``read_stage`` reads one back into typed columns. The
``parse_saved_*`` functions read lines left in the ``saved_stages`` table by
earlier runs, validate them by exact rules and set malformed lines aside
with a reason instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweight.functions.numbers import nine_decimal_text, unsigned_decimal_regex

# Column layout of each stage kind.
STAGE_SCHEMAS: dict[str, T.StructType] = {
    "counts": T.StructType(
        [
            T.StructField("word", T.StringType()),
            T.StructField("doc_id", T.StringType()),
            T.StructField("word_count", T.LongType()),
        ]
    ),
    "postings": T.StructType(
        [
            T.StructField("word", T.StringType()),
            T.StructField("doc_id", T.StringType()),
            T.StructField("word_count", T.LongType()),
            T.StructField("doc_length", T.LongType()),
        ]
    ),
    "doc_freqs": T.StructType([T.StructField("word", T.StringType()), T.StructField("doc_freq", T.LongType())]),
    "scores": T.StructType(
        [
            T.StructField("word", T.StringType()),
            T.StructField("doc_id", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    ),
    "report": T.StructType(
        [
            T.StructField("score_text", T.StringType()),
            T.StructField("word", T.StringType()),
            T.StructField("doc_id", T.StringType()),
        ]
    ),
}

_BAD_FIELD = r"[\t\r\n]"


def _field_text(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DoubleType):
        return nine_decimal_text(col)
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def stage_lines(df: DataFrame, columns: Sequence[str]) -> Column:
    """One TAB-separated line of ``columns``, unquoted and unescaped. Doubles
    are printed with up to nine decimals. The line fails the job at run time
    if a field is null or a text field holds a TAB, CR or LF, since such a
    line could not be read back."""
    checks = []
    for name in columns:
        col = F.col(name)
        bad = col.isNull()
        if isinstance(df.schema[name].dataType, T.StringType):
            bad = bad | col.rlike(_BAD_FIELD)
        checks.append((bad, name))
    line = F.concat_ws("\t", *[_field_text(df, c) for c in columns])
    expr = None
    for bad, name in reversed(checks):
        err = F.raise_error(F.lit(f"field {name} is null or holds a TAB or line break"))
        expr = F.when(bad, err).otherwise(line if expr is None else expr)
    return line if expr is None else expr


def write_stage(df: DataFrame, path: str, columns: Sequence[str] | None = None, compression: str = "none") -> str:
    """Write ``df`` as headerless TSV text under ``path``, replacing earlier
    contents. Row order is kept, so a sorted DataFrame gives sorted files.
    With ``compression="gzip"`` the files take about a quarter of the space;
    readers unpack them by their extension."""
    cols = list(columns or df.columns)
    df.select(stage_lines(df, cols).alias("value")).write.mode("overwrite").text(path, compression=compression)
    return path


def read_stage(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a stage folder written by ``write_stage`` into typed columns.

    Lines are split on TAB only, with no quoting or escaping, so words such as
    '####', 'null' or 'back\\slash' come back unchanged. A line with the wrong
    number of fields or an unparsable number fails the read.
    """
    schema = STAGE_SCHEMAS[kind]
    parts = F.split(F.col("value"), "\t", -1)
    width = len(schema.fields)
    out = []
    for i, field in enumerate(schema.fields):
        raw = F.element_at(parts, i + 1)
        if isinstance(field.dataType, T.StringType):
            out.append(raw.alias(field.name))
            continue
        typed = raw.try_cast(field.dataType)
        bad = F.raise_error(F.concat(F.lit(f"malformed {kind} line in {path}: "), F.col("value")))
        out.append(F.when(typed.isNull(), bad).otherwise(typed).alias(field.name))
    lines = spark.read.text(path)
    checked = lines.select(
        F.when(F.size(parts) != width, F.raise_error(F.concat(F.lit(f"malformed {kind} line: "), F.col("value"))))
        .otherwise(F.col("value"))
        .alias("value")
    )
    return checked.select(*out)


# Validation rules of saved stage lines. A field is any text without a TAB.
_DIGITS = r"^[0-9]+\z"


def _split(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _parse_int(field: Column) -> Column:
    """The digits-only field as a bigint, null when not digits or too large."""
    return F.when(field.rlike(_DIGITS), field.try_cast("bigint"))


def _parse_saved(saved: DataFrame, stage: str) -> DataFrame:
    """Split and validate the non-null lines of one stage kind. Adds typed
    columns and ``reason`` (null for a valid line)."""
    rows = saved.where((F.col("stage") == stage) & F.col("line").isNotNull())
    parts = _split(F.col("line"))
    n = F.size(parts)
    f = [F.element_at(parts, i + 1) for i in range(4)]
    if stage == "counts":
        count = _parse_int(f[2])
        reason = (
            F.when(n != 3, F.lit("field_count"))
            .when((f[0] == "") | (f[1] == ""), F.lit("empty_field"))
            .when(~f[2].rlike(_DIGITS), F.lit("bad_number"))
            .when(count.isNull(), F.lit("number_out_of_range"))
            .when(count < 1, F.lit("count_below_one"))
        )
        typed = [f[0].alias("word"), f[1].alias("doc_id"), count.alias("word_count")]
    elif stage == "postings":
        count, length = _parse_int(f[2]), _parse_int(f[3])
        reason = (
            F.when(n != 4, F.lit("field_count"))
            .when((f[0] == "") | (f[1] == ""), F.lit("empty_field"))
            .when(~f[2].rlike(_DIGITS) | ~f[3].rlike(_DIGITS), F.lit("bad_number"))
            .when(count.isNull() | length.isNull(), F.lit("number_out_of_range"))
            .when((count < 1) | (length < 1), F.lit("count_below_one"))
            .when(count > length, F.lit("count_above_length"))
        )
        typed = [f[0].alias("word"), f[1].alias("doc_id"), count.alias("word_count"), length.alias("doc_length")]
    elif stage == "doc_freqs":
        freq = _parse_int(f[1])
        reason = (
            F.when(n != 2, F.lit("field_count"))
            .when(f[0] == "", F.lit("empty_field"))
            .when(~f[1].rlike(_DIGITS), F.lit("bad_number"))
            .when(freq.isNull(), F.lit("number_out_of_range"))
            .when(freq < 1, F.lit("count_below_one"))
        )
        typed = [f[0].alias("word"), freq.alias("doc_freq")]
    elif stage == "scores":
        score = F.when(f[2].rlike(unsigned_decimal_regex), f[2].try_cast("double"))
        reason = (
            F.when(n != 3, F.lit("field_count"))
            .when((f[0] == "") | (f[1] == ""), F.lit("empty_field"))
            .when(~f[2].rlike(unsigned_decimal_regex), F.lit("bad_number"))
            .when(score.isNull(), F.lit("number_out_of_range"))
        )
        typed = [f[0].alias("word"), f[1].alias("doc_id"), score.alias("score")]
    elif stage == "conf":
        reason = F.when(n != 2, F.lit("field_count")).when(f[0] == "", F.lit("empty_field"))
        typed = [f[0].alias("key"), f[1].alias("value")]
    else:
        raise ValueError(f"unknown stage kind {stage!r}")
    return rows.select("row_id", "run_id", "file_name", "line", *typed, reason.alias("reason"))


def parse_saved_stage(saved: DataFrame, stage: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows and the quarantine of one stage kind of saved lines.

    Returns ``(rows, quarantine)``: rows carry row_id, run_id, file_name and
    the typed fields; the quarantine carries row_id, run_id, file_name, line
    and reason. Both are lazy views of one parse.
    """
    parsed = _parse_saved(saved, stage)
    fields = [c for c in parsed.columns if c not in ("row_id", "run_id", "file_name", "line", "reason")]
    rows = parsed.where(F.col("reason").isNull()).select("row_id", "run_id", "file_name", *fields)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("row_id", "run_id", "file_name", "line", "reason")
    return rows, quarantine


def valid_line(stage: Column, line: Column) -> Column:
    """True when ``line`` is valid for the stage kind in ``stage``, by the
    same rules as ``parse_saved_stage``. Null for a null line."""
    parts = _split(line)
    n = F.size(parts)
    f = [F.element_at(parts, i + 1) for i in range(4)]

    def pos_int(x: Column) -> Column:
        v = _parse_int(x)
        return F.coalesce(v >= 1, F.lit(False))

    counts = (n == 3) & (f[0] != "") & (f[1] != "") & pos_int(f[2])
    postings = (
        (n == 4)
        & (f[0] != "")
        & (f[1] != "")
        & pos_int(f[2])
        & pos_int(f[3])
        & F.coalesce(_parse_int(f[2]) <= _parse_int(f[3]), F.lit(False))
    )
    doc_freqs = (n == 2) & (f[0] != "") & pos_int(f[1])
    scores = (
        (n == 3)
        & (f[0] != "")
        & (f[1] != "")
        & f[2].rlike(unsigned_decimal_regex)
        & F.coalesce(f[2].try_cast("double").isNotNull(), F.lit(False))
    )
    conf = (n == 2) & (f[0] != "")
    return (
        F.when(line.isNull(), F.lit(None))
        .when(stage == "counts", counts)
        .when(stage == "postings", postings)
        .when(stage == "doc_freqs", doc_freqs)
        .when(stage == "scores", scores)
        .when(stage == "conf", conf)
        .otherwise(F.lit(False))
    )
