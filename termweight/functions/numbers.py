"""Number rounding and printing that match java.text.DecimalFormat.

Scores are rounded half-to-even at nine decimals, judged on the exact binary
value of the double, and printed for the report with at most six decimals.
SQL ``format_number`` with a pattern string runs DecimalFormat with
HALF_EVEN rounding, which rounds on the exact binary value; ``round`` and
``bround`` round the shortest decimal form instead and get ties wrong.
DecimalFormat is slow, so it only decides numbers next to a tie; all others
are rounded by arithmetic, which gives the same result there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the two printing steps: up to nine and up to six decimals,
# no grouping, no exponent, no trailing zeros.
NINE_DECIMALS = "###.#########"
SIX_DECIMALS = "###.######"

# A plain unsigned decimal: digits, optionally a point and more digits.
unsigned_decimal_regex = r"^[0-9]+(\.[0-9]+)?\z"


def _format(x: Column, pattern: str) -> Column:
    # The Python wrapper of format_number only takes an integer scale; the SQL
    # function also accepts a pattern string.
    return F.call_function("format_number", x, F.lit(pattern))


def _far_from_tie(x: Column) -> Column:
    """True when ``x * 1e9`` is so small and so far from a half that its own
    rounding error cannot change what it is rounded to."""
    scaled = x * 1e9
    return (F.abs(x) < 1000) & (F.abs(scaled - F.floor(scaled) - 0.5) > 1e-3)


def nine_decimal_text(x: Column) -> Column:
    """The score as it is written to a stage file: up to nine decimals."""
    return _format(x, NINE_DECIMALS)


def round9(x: Column) -> Column:
    """The double nearest to ``x`` rounded half-even at nine decimals.

    Negative zero becomes 0.
    """
    rounded = F.when(_far_from_tie(x), F.rint(x * 1e9) / 1e9).otherwise(_format(x, NINE_DECIMALS).cast("double"))
    return rounded + F.lit(0.0)


def score_text(x: Column) -> Column:
    """The report text of a score: up to six decimals, '0' for zero."""
    text = _format(x, SIX_DECIMALS)
    return F.when(text == "-0", F.lit("0")).otherwise(text)
