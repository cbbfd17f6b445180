"""Expected results of each data quality report, as DuckDB SQL."""

from collections.abc import Callable
from itertools import starmap

from reelhouse.marts.expected import FILM_RATINGS_SQL
from reelhouse.schema import FILM_TABLES, TABLES, TEXT, ForeignKey
from reelhouse.sql_fragments import (
    STATUSES,
    decoded_feed_sql,
    key_columns_sql,
    latest,
    month_start_sql,
    union_all,
)

_REQUIRED_COLUMNS = {
    "users": ("first_name", "last_name", "email"),
    "films": ("title", "user_rating"),
    "film_category": ("category_name",),
    "actors": ("actor_name",),
}
_BAD_RATINGS = "films WHERE user_rating NOT BETWEEN 1 AND 5"


def _status(violations: str) -> str:
    return f"CASE WHEN {violations} = 0 THEN 'pass' ELSE 'fail' END"


def _count(from_clause: str) -> str:
    return f"(SELECT count(*) FROM {from_clause})"


def _rows_with_nulls(table: str) -> str:
    return f"{table} WHERE " + " OR ".join(
        f"{column} IS NULL" for column in _REQUIRED_COLUMNS[table]
    )


def _duplicate_keys(from_clause: str, key: str) -> str:
    return f"(SELECT 1 FROM {from_clause} GROUP BY {key} HAVING count(*) > 1)"


def _by_cutoff(timestamp_column: str, table: str) -> str:
    return (
        f"coalesce({timestamp_column} <= (SELECT max(extracted_at) FROM {table}), true)"
    )


def _log_rows_at_cutoff(table: str) -> str:
    return f"change_feed WHERE table_name = '{table}' AND {_by_cutoff('extracted_at', table)}"


def _live_at_source(table: str, condition: str = "true") -> str:
    return f"""(SELECT op FROM change_feed WHERE table_name = '{table}' AND {condition}
        QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY lsn DESC, extracted_at) = 1)
        WHERE op <> 'delete'"""


def _rule_report_sql(checks: list[tuple[str, str, str, str]]) -> str:
    counts_sql = union_all(
        f"SELECT '{t}', '{check}', '{columns}', {_count(failed_rows)}"
        for t, check, columns, failed_rows in checks
    )
    return f"""SELECT *, {_status("violations")} AS status
        FROM ({counts_sql}) AS report(table_name, check_name, column_names, violations)"""


def _live_at_cutoff(table: str) -> str:
    return _live_at_source(table, _by_cutoff("changed_at", table))


def _gate_sql(expected_rows: Callable[[str], str]) -> str:
    checks = [
        *(
            (t, "row_count", f"abs({_count(t)} - {_count(expected_rows(t))})")
            for t in TABLES
        ),
        *(
            (t, "duplicate_key", _count(_duplicate_keys(t, key_columns_sql(t))))
            for t in TABLES
        ),
        *((t, "not_null", _count(_rows_with_nulls(t))) for t in ("users", "films")),
        ("films", "range", _count(_BAD_RATINGS)),
    ]
    return f"""
    SELECT *, {_status("violations")} AS status, bool_and(violations = 0) OVER () AS gate_passed
    FROM ({union_all(f"SELECT '{t}', '{check}', {count}" for t, check, count in checks)})
        AS checks(table_name, check_name, violations)"""


DQ_GATE_SQL = _gate_sql(_log_rows_at_cutoff)

DQ_GATE_REPLAYED_SQL = _gate_sql(_live_at_cutoff)


def _scorecard_row_sql(table: str) -> str:
    source_count = _count(_live_at_cutoff(table))
    null_status = (
        _status(_count(_rows_with_nulls(table)))
        if table in _REQUIRED_COLUMNS
        else "'N/A'"
    )
    domain_status = _status(_count(_BAD_RATINGS)) if table == "films" else "'N/A'"
    return f"""SELECT '{table}' AS table_name,
        {_status(f"{_count(table)} - {source_count}")} AS row_count_check,
        {null_status} AS null_check, {domain_status} AS domain_check,
        {_status(_count(_duplicate_keys(table, key_columns_sql(table))))} AS duplicate_check"""


DQ_SCORECARD_SQL = union_all(_scorecard_row_sql(spec.name) for spec in FILM_TABLES)

DQ_SUMMARY_SQL = f"""
SELECT replace(name, '_check', '') AS check_name,
    count(*) FILTER (mark = 'pass') AS passed, count(*) FILTER (mark = 'fail') AS failed
FROM ({DQ_SCORECARD_SQL})
UNPIVOT (mark FOR name IN (row_count_check, null_check, domain_check, duplicate_check))
GROUP BY ALL
"""


# These two lists duplicate the library's declarations, so that removing a declaration fails a test.
_COLUMN_TESTS = (
    ("films", "film_id", "unique"),
    ("films", "film_id", "not_null"),
    ("films", "title", "not_null"),
    ("films", "release_date", "not_null"),
    ("films", "price", "not_null"),
    ("films", "rating", "not_null"),
    ("films", "user_rating", "not_null"),
    ("actors", "actor_id", "unique"),
    ("actors", "actor_id", "not_null"),
    ("film_actors", "film_id", "not_null"),
    ("film_actors", "actor_id", "not_null"),
    ("film_ratings", "film_id", "unique"),
    ("film_ratings", "film_id", "not_null"),
    ("film_ratings", "title", "not_null"),
    ("film_ratings", "release_date", "not_null"),
    ("film_ratings", "price", "not_null"),
    ("film_ratings", "user_rating", "not_null"),
    ("film_ratings", "actor_count", "not_null"),
    ("film_ratings", "avg_actor_rating", "not_null"),
)
_FOREIGN_KEYS = (
    ForeignKey("film_category", "film_id", "films"),
    ForeignKey("film_actors", "film_id", "films"),
    ForeignKey("film_actors", "actor_id", "actors"),
    ForeignKey("showtimes", "cinema_id", "cinemas"),
    ForeignKey("ticket_orders", "customer_id", "customers"),
    ForeignKey("ticket_orders", "showtime_id", "showtimes"),
    ForeignKey("showtimes", "film_id", "films", declared=False),
)
_MISSING_COLUMNS = ("actor_count", "avg_actor_rating")


def _column_test_sql(model: str, column: str, kind: str) -> str:
    if column in _MISSING_COLUMNS:
        violations = "NULL"
    elif kind == "unique":
        violations = _count(
            _duplicate_keys(f"{model} WHERE {column} IS NOT NULL", column)
        )
    else:
        violations = _count(f"{model} WHERE {column} IS NULL")
    return f"SELECT '{model}', '{column}', '{kind}', {violations}"


COLUMN_TESTS_SQL = f"""
WITH film_ratings AS ({FILM_RATINGS_SQL})
SELECT *, {_status("violations")} AS status
FROM ({union_all(starmap(_column_test_sql, _COLUMN_TESTS))})
    AS tests(model, column_name, test, violations)
"""


def _audit_sql(mart: str, column: str, kind: str) -> str:
    select_prefix = f"SELECT '{mart}', '{column}', '{kind}'"
    if column in _MISSING_COLUMNS:
        return f"{select_prefix}, NULL, NULL"
    is_duplicate = (
        f"{column} IN (SELECT {column} FROM {mart} GROUP BY ALL HAVING count(*) > 1)"
    )
    return f"""{select_prefix}, row_id, coalesce(failing, 0)
    FROM (SELECT 1) LEFT JOIN (
        SELECT {"actor_id" if mart == "actors" else "film_id"} AS row_id, count(*) AS failing
        FROM {mart} WHERE {is_duplicate if kind == "unique" else f"{column} IS NULL"} GROUP BY ALL
    ) ON true"""


AUDIT_PUBLISHED_MARTS_SQL = f"""
WITH film_ratings AS ({FILM_RATINGS_SQL})
SELECT *, {_status("failing_rows")} AS status
FROM ({union_all(starmap(_audit_sql, _COLUMN_TESTS))})
    AS tests(mart, column_name, test, row_id, failing_rows)
"""

LOG_FRESHNESS_SQL = union_all(
    f"""SELECT '{name}' AS table_name, (SELECT max(extracted_at) FROM {name}) AS cutoff,
        (SELECT max(extracted_at) FROM change_feed WHERE table_name = '{name}') AS last_delivery,
        next_sync_at, next_sync_at IS NOT NULL AS caught_up, pending_changes, complete_at
    FROM (
        SELECT min(extracted_at) AS next_sync_at FROM change_feed
        WHERE source_db = '{spec.database}'
            AND extracted_at > (SELECT max(extracted_at) FROM {name})
    ), (
        SELECT count(*) AS pending_changes, max(delivered) AS complete_at
        FROM (
            SELECT min(extracted_at) AS delivered, arg_min(changed_at, extracted_at) AS committed
            FROM change_feed WHERE table_name = '{name}' GROUP BY lsn
        ), (SELECT max(extracted_at) AS copied FROM {name})
        WHERE committed <= copied AND delivered > copied)"""
    for name, spec in TABLES.items()
)

AS_OF_CUTOFF_SQL = union_all(
    f"SELECT * FROM {_log_rows_at_cutoff(table)}" for table in TABLES
)

RECONCILE_AT_CUTOFF_SQL = union_all(
    f"""SELECT '{table}' AS table_name, (SELECT max(extracted_at) FROM {table}) AS cutoff,
        {_count(table)} AS snapshot_rows, {_count(_log_rows_at_cutoff(table))} AS log_rows,
        {_count(f"change_feed WHERE table_name = '{table}'")}
            - {_count(_log_rows_at_cutoff(table))} AS later_rows,
        {_status(f"{_count(table)} - {_count(_log_rows_at_cutoff(table))}")} AS status"""
    for table in TABLES
)

_BOTH_COUNTS = union_all(
    f"SELECT '{t}', {_count(_live_at_source(t))}, {_count(t)}" for t in TABLES
)

RECONCILE_COUNTS_SQL = f"""
SELECT *, warehouse_rows - source_rows AS difference, {_status("difference")} AS status
FROM ({_BOTH_COUNTS}) AS counts(table_name, source_rows, warehouse_rows)
"""

DUPLICATE_KEYS_SQL = union_all(
    f"""SELECT '{table}' AS table_name, concat_ws(':', {key_columns_sql(table)}) AS row_key,
        count(*) AS copies, count(DISTINCT row({", ".join(spec.columns)})) AS versions,
        min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
    FROM {table} GROUP BY {key_columns_sql(table)} HAVING copies > 1"""
    for table, spec in TABLES.items()
)

NULL_CHECK_SQL = _rule_report_sql(
    [
        (table, "not_null", ",".join(columns), _rows_with_nulls(table))
        for table, columns in _REQUIRED_COLUMNS.items()
    ]
)

RANGE_CHECK_SQL = _rule_report_sql([("films", "range", "user_rating", _BAD_RATINGS)])

_FIELDS = [(table, field) for table, spec in TABLES.items() for field in spec.fields]

CONSTRAINT_CHECK_SQL = _rule_report_sql(
    [
        (t, "not_null", f.name, f"{t} WHERE {f.name} IS NULL")
        for t, f in _FIELDS
        if f.required
    ]
    + [
        (t, "max_length", f.name, f"{t} WHERE length({f.name}) > {f.max_length}")
        for t, f in _FIELDS
        if f.max_length
    ]
)


def _null_violations_sql(table: str) -> str:
    null_columns = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END"
        for name in _REQUIRED_COLUMNS[table]
    )
    return f"""SELECT '{table}', {key_columns_sql(table)}, extracted_at, 'not_null', concat_ws(',', {null_columns})
        FROM {_rows_with_nulls(table)}"""


DQ_FAILED_ROWS_SQL = f"""
SELECT 'films' AS table_name, film_id AS row_id, extracted_at, 'range' AS check_name,
    'user_rating' AS failed_columns
FROM {_BAD_RATINGS}
UNION ALL
SELECT 'ticket_orders', order_id, extracted_at, 'accepted_values', 'payment_status'
FROM ticket_orders WHERE payment_status NOT IN {STATUSES}
UNION ALL {union_all(map(_null_violations_sql, _REQUIRED_COLUMNS))}
"""

ACCEPTED_VALUES_SQL = f"""
SELECT layer, payment_status, count(*) AS row_count,
    coalesce(payment_status IN {STATUSES}, true) AS accepted
FROM (
    SELECT 'snapshot' AS layer, payment_status FROM ticket_orders
    UNION ALL SELECT 'log', payment_status FROM {decoded_feed_sql("ticket_orders")})
GROUP BY layer, payment_status
"""

FOREIGN_KEY_CHECK_SQL = union_all(
    f"""SELECT '{fk.child}' AS child_table, '{fk.column}' AS child_column,
        '{fk.parent}' AS parent_table, {fk.declared} AS declared, count(*) AS checked_rows,
        count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys,
        {_status("count(orphan)")} AS status
    FROM (
        SELECT CASE WHEN {fk.column} NOT IN (SELECT {fk.column} FROM {fk.parent})
            THEN {fk.column} END AS orphan
        FROM {fk.child} WHERE {fk.column} IS NOT NULL)""" for fk in _FOREIGN_KEYS
)

# CASE branches that return an order's first violation.
ORDER_VIOLATION_CASES = f"""
    WHEN payment_status NOT IN {STATUSES} THEN 'bad_status'
    WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
        THEN 'unknown_customer'
    WHEN showtime_id IS NOT NULL AND showtime_id NOT IN (SELECT showtime_id FROM showtimes)
        THEN 'unknown_showtime'"""

QUARANTINE_ORDERS_SQL = f"""
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) > 1 THEN 'duplicate'
    {ORDER_VIOLATION_CASES} ELSE 'clean' END AS outcome
FROM ticket_orders
"""

COLUMN_PROFILE_SQL = union_all(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
        coalesce(max(alike), 0) AS top_count,
        {"max(length(cell))" if field.dataType == TEXT else "NULL"}::INT AS max_length
    FROM (SELECT {field.name} AS cell, count(cell) OVER (PARTITION BY cell) AS alike
        FROM {table})"""
    for table, spec in TABLES.items()
    for field in spec.snapshot_schema
)


def _compare_contents_sql(table: str) -> str:
    columns = ", ".join(TABLES[table].columns)
    return f"""
    SELECT '{table}' AS table_name, count(*) FILTER (readable AND agree) AS matching,
        count(copied) FILTER (readable AND NOT agree) AS different,
        count(copied) FILTER (NOT readable) AS unverified,
        count(*) - count(readable) AS only_in_snapshot, count(*) - count(copied) AS only_in_log
    FROM (
        SELECT copied, readable, copied IS NOT DISTINCT FROM replayed AS agree
        FROM (
            SELECT concat_ws(':', {key_columns_sql(table)}) AS row_key, row({columns}) AS copied
            FROM {latest(table)})
        FULL JOIN (
            SELECT row_key, doc IS NOT NULL AS readable, row({columns}) AS replayed
            FROM {decoded_feed_sql(table)} WHERE {_by_cutoff("changed_at", table)}
            QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY lsn DESC, extracted_at) = 1
                AND op <> 'delete') USING (row_key))"""


RECONCILE_CONTENTS_SQL = f"""
SELECT *, {_status("different + only_in_snapshot + only_in_log")} AS status
FROM ({union_all(map(_compare_contents_sql, TABLES))})
"""

_ORDER_FEATURES = {
    "payment_status": "payment_status",
    "number_of_tickets": "number_of_tickets",
    "ticket_price": "floor(total_price / nullif(number_of_tickets, 0))::BIGINT",
    "order_hour": "hour(order_time)",
}
_ORDER_CELLS = union_all(
    f"""SELECT '{name}' AS feature, {month_start_sql("order_time")} AS month, ({expr})::VARCHAR AS value
    FROM {latest("ticket_orders")}"""
    for name, expr in _ORDER_FEATURES.items()
)

ORDER_DRIFT_SQL = f"""
WITH cells AS ({_ORDER_CELLS}),
counts AS (
    SELECT feature, months.month, value, count(*) FILTER (cells.month = months.month) AS seen,
        count(*) - seen AS seen_before
    FROM (SELECT DISTINCT month FROM cells) AS months
    JOIN cells ON cells.month BETWEEN months.month - INTERVAL 1 MONTH AND months.month
    GROUP BY feature, months.month, value
), moves AS (
    SELECT *, sum(seen) OVER own AS row_count, sum(seen_before) OVER own AS rows_before,
        abs(seen * rows_before - seen_before * row_count) AS moved
    FROM counts WINDOW own AS (PARTITION BY feature, month)
)
SELECT feature, month, row_count::BIGINT AS row_count, rows_before::BIGINT AS rows_before,
    sum(moved / row_count / rows_before) / 2 AS distance,
    first(value ORDER BY moved DESC, value DESC NULLS LAST) AS biggest_mover
FROM moves WHERE rows_before > 0 GROUP BY ALL
"""
