"""Column expressions shared by the operators: text cleaning, token
splitting, UTF-16 length, score rounding and number printing."""

from termweight.functions.numbers import round9, score_text, unsigned_decimal_regex
from termweight.functions.text import normalize, token_array, utf16_length, at_least_utf16

__all__ = [
    "normalize",
    "token_array",
    "utf16_length",
    "at_least_utf16",
    "round9",
    "score_text",
    "unsigned_decimal_regex",
]
