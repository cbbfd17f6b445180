"""DuckDB reference queries for the expected output of each scheduled job."""

from reelhouse.marts.expected import MART_SQL
from reelhouse.quality.expected import DQ_GATE_SQL
from reelhouse.schema import FILM_TABLES, TABLES
from reelhouse.sql_fragments import (
    PARSED_FEED,
    decoded_feed_sql,
    key_columns_sql,
    union_all,
)

READ_SOURCE_SQL = "SELECT * FROM ticket_orders"

FULL_REFRESH_FILM_DB_SQL = union_all(
    f"""SELECT '{spec.name}' AS table_name, count(*) AS row_count,
        count(DISTINCT ({key_columns_sql(spec.name)})) AS key_count,
        {" + ".join(f"count(*) - count({name})" for name in spec.columns)} AS null_cells,
        min(stamp) AS first_extracted_at, max(stamp) AS last_extracted_at
    FROM (SELECT *, TIMESTAMP '2026-01-01 01:00:00' AS stamp FROM {spec.name})"""
    for spec in FILM_TABLES
)

_SALES_MEASURES = ("total_revenue", "total_tickets_sold")
_MEASURES = {
    "film_revenues": _SALES_MEASURES,
    "cinema_revenues": _SALES_MEASURES,
    "category_revenues": _SALES_MEASURES,
    "monthly_revenue": _SALES_MEASURES,
    "top_films": _SALES_MEASURES,
    "customer_summary": ("total_spent", "total_tickets"),
    "avg_tickets": ("NULL", "total_tickets_sold"),
    "top_actors": ("total_revenue", "NULL"),
}


def _control_totals_sql(mart: str) -> str:
    revenue, tickets = _MEASURES.get(mart, ("NULL", "NULL"))
    return f"""SELECT '{mart}' AS mart, count(*) AS row_count,
        sum({revenue})::DECIMAL(18, 2) AS revenue, sum({tickets})::BIGINT AS tickets
    FROM ({MART_SQL[mart]})"""


REBUILD_MARTS_SQL = union_all(map(_control_totals_sql, MART_SQL))

HOURLY_REFRESH_SQL = f"""
WITH gate AS ({DQ_GATE_SQL})
SELECT 'gate' AS stage, table_name AS name, count(*) FILTER (violations > 0) AS amount,
    CASE WHEN amount = 0 THEN 'pass' ELSE 'fail' END AS status
FROM gate GROUP BY table_name
UNION ALL
SELECT DISTINCT 'publish', 'marts', if(gate_passed, 14, 0), if(gate_passed, 'done', 'blocked')
FROM gate
UNION ALL {union_all(f"SELECT 'land', '{name}', count(*), 'done' FROM {name}" for name in TABLES)}
"""

_ROUTES = ", ".join(f"('{spec.database}', '{name}')" for name, spec in TABLES.items())
PUBLISHED_TABLES = f"(VALUES {_ROUTES}) AS published(source_db, table_name)"

MINUTELY_CHANGE_SYNC_SQL = f"""
SELECT table_name, op, count(*) AS log_rows, count(DISTINCT lsn) AS changes,
    count(*) - count(doc) AS unreadable_rows, min(lsn) AS first_lsn, max(lsn) AS last_lsn
FROM {PARSED_FEED} NATURAL JOIN {PUBLISHED_TABLES}
GROUP BY ALL
"""

FOLLOW_SOURCE_COLUMNS_SQL = f"""
SELECT table_name, lsn, extracted_at, field, count(*) AS copies,
    CASE WHEN kind IN ('VARCHAR', 'BOOLEAN') THEN content ->> '$' END AS text_value,
    CASE WHEN kind NOT IN ('VARCHAR', 'BOOLEAN') THEN content::VARCHAR END AS json_value
FROM (
    SELECT table_name, lsn, extracted_at, sent.key AS field,
        sent.value AS content, sent.type AS kind
    FROM {PARSED_FEED} NATURAL JOIN {PUBLISHED_TABLES},
        json_each(doc) AS sent)
WHERE kind <> 'NULL' AND table_name || '.' || field NOT IN (
    {", ".join(f"'{name}.{column}'" for name in TABLES for column in TABLES[name].columns)})
GROUP BY ALL
"""

_REQUIRED_COLUMNS = {
    "showtimes": ["show_time"],
    "ticket_orders": ["number_of_tickets", "total_price"],
}


def _restored_table_ctes(table: str) -> str:
    spec = TABLES[table]
    not_null_sql = " AND ".join(
        f"{name} NOTNULL" for name in [*spec.key, *_REQUIRED_COLUMNS.get(table, [])]
    )
    return f"""{table}_history AS (
        SELECT *, op = 'delete' OR {not_null_sql} AS usable
        FROM {decoded_feed_sql(table)} WHERE changed_at <= '2025-12-01'
    ), {table} AS (
        SELECT {", ".join(spec.snapshot_schema.names)} FROM {table}_history WHERE usable
        QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY lsn DESC, extracted_at) = 1
            AND op <> 'delete')"""


_RESTORED_COUNTS = union_all(
    f"""SELECT 'table' AS layer, '{name}' AS name, (SELECT count(*) FROM {name}) AS row_count,
        count(*) FILTER (NOT usable) AS set_aside FROM {name}_history"""
    for name in TABLES
)

RESTORE_WAREHOUSE_SQL = f"""
WITH {", ".join(map(_restored_table_ctes, TABLES))}
SELECT * FROM ({_RESTORED_COUNTS})
UNION ALL BY NAME
SELECT 'mart' AS layer, mart AS name, * EXCLUDE mart FROM ({REBUILD_MARTS_SQL})
"""

ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH layers AS (
    SELECT 'log' AS layer, row_key, lsn AS position, full_name, email, phone_number
    FROM {decoded_feed_sql("customers")}
    UNION ALL
    SELECT 'snapshot', customer_id::VARCHAR, NULL, full_name, email, phone_number FROM customers
    UNION ALL
    SELECT 'uploads', customer_id::VARCHAR, line_id, full_name, email, phone_number
    FROM order_uploads
), fates AS (
    SELECT row_key, first(op ORDER BY lsn DESC, extracted_at) = 'delete' AS gone
    FROM change_feed WHERE table_name = 'customers' GROUP BY row_key
)
SELECT layer, row_key, position, if(gone, NULL, full_name) AS full_name,
    if(gone, NULL, email) AS email, if(gone, NULL, phone_number) AS phone_number,
    coalesce(gone, false) AS erased
FROM layers LEFT JOIN fates USING (row_key)
"""
