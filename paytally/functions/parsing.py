"""Parse strings into numbers and dates.

Every parser ignores surrounding whitespace and returns null if the input does not match its
format. The format is validated before casting, because Spark's casts accept values (`1e3`,
`2024-01`) that are invalid in a payroll file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    substring,
    when,
)

from paytally.functions.text import trim_whitespace
from paytally.tables import MONEY

_NUMBER = r"^[+-]?\d+(?:\.\d+)?\z"
_INTEGER_PART = r"^[+-]?\d+(?=(?:\.\d+)?\z)"
_YEAR = r"(?!0000)\d{4}"
_TIME_AND_END = r"(?: +\d{1,2}:\d.*)?\z"
_DAY_AND_MONTH = r"^(\d{1,2})([/-])(\d{1,2})\2"
_DMY = rf"{_DAY_AND_MONTH}({_YEAR}){_TIME_AND_END}"
_DMY_SHORT_YEAR = rf"{_DAY_AND_MONTH}(\d\d){_TIME_AND_END}"
_DMY_FIXED_WIDTH = rf"^\d\d/\d\d/{_YEAR}\z"
_ISO = rf"^{_YEAR}-\d{{1,2}}-\d{{1,2}}(?={_TIME_AND_END})"


def is_number(text: Column | str) -> Column:
    """Check whether the text is digits with an optional sign and optional fractional part."""
    return _extract_match(text, _NUMBER).isNotNull()


def to_long(text: Column | str) -> Column:
    """Parse a 64-bit integer, truncating fractions as spreadsheets often write ids as `17.0`."""
    return _extract_match(text, _INTEGER_PART).try_cast("bigint")


def to_int(text: Column | str) -> Column:
    """Parse a 32-bit integer, truncating any fractional part."""
    return _extract_match(text, _INTEGER_PART).try_cast("int")


def to_double(text: Column | str) -> Column:
    """Parse a finite double."""
    value = _extract_match(text, _NUMBER).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def to_money(text: Column | str) -> Column:
    """Parse an amount and round it to cents, half away from zero."""
    return _extract_match(text, _NUMBER).try_cast(MONEY)


def to_bank_amount(text: Column | str) -> Column:
    """Parse a bank amount that uses commas as thousands separators."""
    return to_money(replace(text, lit(",")))


def to_iso_date(text: Column | str) -> Column:
    """Parse a yyyy-m-d date, ignoring any trailing time."""
    return _extract_match(text, _ISO).try_cast("date")


def to_dmy_date(text: Column | str) -> Column:
    """Parse a d/m/yyyy or d-m-yyyy date, ignoring any trailing time."""
    return _parse_day_first_date(text, {_DMY: "$4-$3-$1"})


def to_pay_date(text: Column | str) -> Column:
    """Parse a date like `to_dmy_date`, also accepting a two-digit year as 20yy."""
    return _parse_day_first_date(
        text, {_DMY: "$4-$3-$1", _DMY_SHORT_YEAR: "20$4-$3-$1"}
    )


def _parse_day_first_date(
    text: Column | str, iso_replacements: dict[str, str]
) -> Column:
    # Fast path: nearly all dates are dd/mm/yyyy, and substring is far cheaper than regexp_replace.
    year = substring(text, 7, 4)
    month = substring(text, 4, 2)
    day = substring(text, 1, 2)
    iso = when(rlike(text, lit(_DMY_FIXED_WIDTH)), concat_ws("-", year, month, day))
    text = trim_whitespace(text)
    for pattern, replacement in iso_replacements.items():
        iso = iso.when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
    return iso.try_cast("date")


def _extract_match(text: Column | str, pattern: str) -> Column:
    return regexp_substr(trim_whitespace(text), lit(pattern))


# Parser for each column type. Keys are the SQL types of the stored tables, plus formats
# specific to bank files. Strings need no parser.
PARSERS_BY_TYPE = {
    "bigint": to_long,
    "int": to_int,
    "double": to_double,
    MONEY: to_money,
    "date": to_dmy_date,
    "iso_date": to_iso_date,
    "bank_amount": to_bank_amount,
}
