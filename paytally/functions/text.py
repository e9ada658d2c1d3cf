"""Trimming and normalising text."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_replace,
    translate,
    trim,
    upper,
)

WHITE_SPACE = " \t\r\n"

# Every letter that decomposes into an ASCII letter and accents lies in this range.
_LATIN_CODE_POINTS = range(0x00C0, 0x2130)


def trim_whitespace(text: Column | str) -> Column:
    """`text` without outer spaces, tabs and line ends. Plain `trim` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def non_blank(text: Column | str) -> Column:
    """The trimmed text, or null if nothing is left of it."""
    return nullif(trim_whitespace(text), lit(""))


def trim_whitespace_sql(expression: str) -> str:
    """`trimmed` as SQL text, for `selectExpr` over dozens of columns."""
    return f"btrim({expression}, {WHITE_SPACE!r})"


def non_blank_sql(expression: str) -> str:
    """`non_blank` as SQL text."""
    return f"nullif({trim_whitespace_sql(expression)}, '')"


def strip_accents(text: Column | str) -> Column:
    """Latin letters reduced to their base letter, whether composed or decomposed."""
    accented, plain = _accent_table()
    return translate(regexp_replace(text, r"\p{M}", ""), accented, plain)


def comparable_name(name: Column | str) -> Column:
    """A name as upper-case words of A-Z, so that case, accents and spacing do not matter."""
    return trim(regexp_replace(upper(strip_accents(name)), "[^A-Z]+", " "))


@cache
def _accent_table() -> tuple[str, str]:
    bases = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, _LATIN_CODE_POINTS)
    }
    table = {
        letter: base
        for letter, base in bases.items()
        if base != letter and base.upper().isascii()
    }
    return "".join(table), "".join(table.values())
