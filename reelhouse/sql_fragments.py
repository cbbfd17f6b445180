"""Reusable DuckDB SQL fragments for the reference queries in the `expected` modules.

The reference queries favor simplicity over scalability. They run on views named after the
tables, and the tests compare the Spark results against their output.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import DecimalType, IntegralType

from reelhouse.schema import TABLES, TIMESTAMP, Field

TABLE_NAMES = ", ".join(f"'{name}'" for name in TABLES)
STATUSES = "('PAID', 'PENDING', 'CANCELLED')"

PAID_ORDERS = "(SELECT * FROM ticket_orders WHERE payment_status = 'PAID')"

# The change feed with a `doc` column: the payload if it is a valid JSON object, otherwise null.
PARSED_FEED = """(
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*\\{')
                   THEN payload END::JSON AS doc
    FROM change_feed)"""


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def key_columns_sql(table: str) -> str:
    return ", ".join(TABLES[table].key)


def latest(table: str) -> str:
    """Return SQL that deduplicates a snapshot by key, keeping the most recently extracted row."""
    return f"""(SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {key_columns_sql(table)} ORDER BY extracted_at DESC) = 1)"""


LATEST_PAID_ORDERS = (
    f"(SELECT * FROM {latest('ticket_orders')} WHERE payment_status = 'PAID')"
)


def json_field(field: Field) -> str:
    """Return SQL that extracts `field` from `doc`; null on a JSON type mismatch or failed cast."""
    if isinstance(field.type, IntegralType):
        json_types = "'BIGINT', 'UBIGINT'"
    elif isinstance(field.type, DecimalType):
        json_types = "'BIGINT', 'UBIGINT', 'DOUBLE'"
    else:
        json_types = "'VARCHAR'"
    sql_type = "timestamp" if field.type == TIMESTAMP else field.type.simpleString()
    return f"""CASE WHEN json_type(doc, '$.{field.name}') IN ({json_types})
        THEN try_cast(doc ->> '{field.name}' AS {sql_type}) END AS {field.name}"""


def decoded_feed_sql(table: str) -> str:
    """Return SQL for all of a table's feed rows, with payloads decoded into the table's columns."""
    columns = ", ".join(map(json_field, TABLES[table].fields))
    return f"(SELECT *, {columns} FROM {PARSED_FEED} WHERE table_name = '{table}')"


def changes(table: str) -> str:
    """Return SQL for decoded changes with a non-null key, keeping the first delivery per LSN."""
    return f"""(SELECT * FROM {decoded_feed_sql(table)} WHERE {key_columns_sql(table)} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY lsn ORDER BY extracted_at) = 1)"""


def latest_changes_sql(table: str, condition: str = "true") -> str:
    """Return SQL for the highest-LSN change per key among those matching `condition`."""
    return f"""(SELECT * FROM {changes(table)} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {key_columns_sql(table)} ORDER BY lsn DESC) = 1)"""


def month_start_sql(timestamp: str) -> str:
    return f"date_trunc('month', {timestamp})::TIMESTAMP"


def seconds_between_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded to two decimal places.

    Uses integer arithmetic because DuckDB divides decimals in floating point.
    """
    hundredths = (
        f"(200 * abs({numerator}) + {denominator}) // (2 * nullif({denominator}, 0))"
    )
    return f"((sign({numerator}) * ({hundredths}))::BIGINT * 0.01)::DECIMAL(18, 2)"


def ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
