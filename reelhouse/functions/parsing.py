"""Strict conversion of hand-typed text to column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

# The only spelling accepted for each type.
_PATTERNS_BY_TYPE = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: rf"{_INTEGER_PATTERN}(\.[0-9]+)?",
    DateType: _DATE_PATTERN,
    TimestampNTZType: f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}",
}


def parse_strictly(text: Column, kind: DataType) -> Column:
    """Convert text, ignoring outer spaces; null if it is misspelt, impossible or too large.

    A plain cast is too forgiving for money and times: it reads '1e3' as a price and '2025' as
    midnight on New Year's Day.
    """
    trimmed = trim(text)
    return when(
        trimmed.rlike(rf"\A(?:{_PATTERNS_BY_TYPE[type(kind)]})\z"),
        trimmed.try_cast(kind),
    )
