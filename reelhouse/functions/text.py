"""Contact detail normalization and string helpers for reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    substring,
    translate,
    trim,
    unhex,
    when,
)

MAX_PHONE_DIGITS = 15
MIN_PHONE_DIGITS = 7


def extract_digits(text: Column) -> Column:
    """Extract the Unicode decimal digits from `text` without converting them to ASCII."""
    return regexp_replace(text, r"\P{Nd}+", "")


def normalize_phone(phone: Column) -> Column:
    """Normalize a phone number to the customer table's format: digits only, truncated to 15."""
    return substring(extract_digits(phone), 1, MAX_PHONE_DIGITS)


def identifying_phone(phone: Column) -> Column:
    """Return the ASCII digits of `phone`, or null if too short or a placeholder like 0000000."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    has_distinct_digits = replace(digits, substring(digits, 1, 1)) != ""
    return when((length(digits) >= MIN_PHONE_DIGITS) & has_distinct_digits, digits)


def normalize_email(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if it has no '@'."""
    return when(
        email.contains("@"), translate(trim(email), ascii_uppercase, ascii_lowercase)
    )


def mailbox(email: Column) -> Column:
    """Return the normalized email address without any `+tag`, or null if it is malformed."""
    address = normalize_email(email)
    is_valid = address.rlike(r"\A[^@+][^@]*@[^@]+\z")
    return when(is_valid, regexp_replace(address, r"\+[^@]*@", "@"))


def row_key(key: Sequence[str]) -> Column:
    """Format the key columns as a change feed key: colon-separated decimal values."""
    return concat_ws(":", *key)


def checksum(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's values, length-prefixed to make the encoding unambiguous."""

    def encode_column(name: str) -> Column:
        text = col(name).cast("string")
        return coalesce(
            concat(octet_length(text).cast("string"), lit(":"), text), lit("-")
        )

    return unhex(sha2(concat(*map(encode_column, columns)), 256))


def concat_flag_names(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true flags in order, or null if none is true."""
    flag_names = concat_ws(",", *(when(flag, name) for name, flag in flags.items()))
    return nullif(flag_names, lit(""))


def first_flag_name(flags: Mapping[str, Column], default: str) -> Column:
    """Return the name of the first true flag, or `default` if none is true."""
    return coalesce(*(when(flag, name) for name, flag in flags.items()), lit(default))
