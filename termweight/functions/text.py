"""Text expressions: normalization, tokenization and length in UTF-16 units.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted outright: the ten ASCII digits and eight punctuation marks.
DELETED_CHARS = "0123456789,;.:!?()"
# Characters turned into a space: hyphen-minus, apostrophe, straight double quote.
SPACED_CHARS = "-'\""

# A token is a maximal run of non-separators (separators: space, TAB, LF, CR,
# form feed) with every character up to U+0020 trimmed from both ends. The
# pattern matches exactly those trimmed runs and never an empty string, so
# splitting, trimming and dropping empties happen in one regex pass. A no-break
# space or a vertical tab inside a run does not split it.
TOKEN_PATTERN = r"[^\x00-\x20](?:[^ \t\n\r\f]*[^\x00-\x20])?"


def normalize(text: Column) -> Column:
    """Delete digits and , ; . : ! ? ( ), turn - ' " into spaces, lower-case.

    One ``translate`` does both: the three spaced characters come first with
    three spaces as their replacement, and the deleted characters have none.
    ``lower`` uses Spark's locale-independent Unicode mapping, so 'İ' becomes
    'i' plus a combining dot and a final capital sigma becomes 'ς'.
    """
    return F.lower(F.translate(text, SPACED_CHARS + DELETED_CHARS, "   "))


def token_array(norm_text: Column) -> Column:
    """Array of the tokens of an already normalized text, repeats kept.

    A null text gives an empty array.
    """
    return F.coalesce(
        F.regexp_extract_all(norm_text, F.lit(TOKEN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def utf16_length(word: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return (F.octet_length(F.encode(word, "UTF-16BE")) / 2).cast("int")


def at_least_utf16(word: Column, min_length: int) -> Column:
    """True when ``word`` has at least ``min_length`` UTF-16 code units.

    The code-point length is never larger than the UTF-16 length, so the cheap
    ``length`` test decides most words and only short ones are re-encoded.
    """
    return (F.length(word) >= min_length) | (
        F.octet_length(F.encode(word, "UTF-16BE")) >= 2 * min_length
    )
