"""Parse and validate manually entered text against a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, length, struct, trim

from reelhouse.functions.parsing import parse_strictly
from reelhouse.functions.text import concat_flag_names
from reelhouse.schema import TEXT, Field

# An omitted value uses the column's default, if it has one. This sentinel requests null instead.
EXPLICIT_NULL = "NULL"


def _parse_field(field: Field) -> Column:
    raw_value = col("raw")[field.name]
    return raw_value if field.type == TEXT else parse_strictly(raw_value, field.type)


def _is_invalid(field: Field) -> Column:
    raw_value = col("raw")[field.name]
    is_null = isnull(field.name)
    is_invalid = is_null if field.required else is_null & raw_value.isNotNull()
    if field.defaults_to_now and not field.required:
        is_invalid &= trim(raw_value) != EXPLICIT_NULL
    if field.max_length is not None:
        is_invalid |= length(raw_value) > field.max_length
    return is_invalid


def conform(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast string columns to their declared types without raising on invalid data.

    Unparseable values become null. Adds `faults` (the alphabetical list of columns that violate a
    type, precision, length or not-null constraint, or null if there are none), `valid`, and `raw`
    (a struct of the original values).
    """
    sorted_fields = sorted(fields, key=lambda field: field.name)
    return (
        df.withColumn("raw", struct(*(field.name for field in fields)))
        .withColumns({field.name: _parse_field(field) for field in fields})
        .withColumn(
            "faults",
            concat_flag_names(
                {field.name: _is_invalid(field) for field in sorted_fields}
            ),
        )
        .withColumn("valid", isnull("faults"))
    )
