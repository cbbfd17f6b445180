"""DuckDB reference queries that define the expected output of change feed and run history reports."""

from reelhouse.schema import FOREIGN_KEYS, TABLES, TICKET_ORDERS
from reelhouse.sql_fragments import (
    LATEST_PAID_ORDERS,
    PARSED_FEED,
    TABLE_NAMES,
    changes,
    decoded_feed_sql,
    latest_changes_sql,
    latest,
    month_start_sql,
    seconds_between_sql,
    union_all,
)

_ORDER_COLUMNS = ", ".join(TICKET_ORDERS.columns)

CURRENT_ORDERS_FROM_LOG_SQL = f"""
SELECT {_ORDER_COLUMNS}, lsn FROM {latest_changes_sql("ticket_orders")} WHERE op <> 'delete'
"""

_UP_TO_SNAPSHOT = (
    "coalesce(changed_at <= (SELECT max(extracted_at) FROM ticket_orders), true)"
)
_MISMATCHED_COLUMNS = ", ".join(
    f"CASE WHEN copied.{name} IS DISTINCT FROM replayed.{name} THEN '{name}' END"
    for name in sorted(TICKET_ORDERS.columns[1:])
)

SNAPSHOT_LOG_DIFF_SQL = f"""
SELECT * FROM (
    SELECT order_id,
        CASE WHEN replayed.order_id IS NULL THEN 'only_in_snapshot'
             WHEN copied.order_id IS NULL THEN 'only_in_log' ELSE 'different' END AS kind,
        CASE WHEN kind = 'different' THEN concat_ws(',', {_MISMATCHED_COLUMNS}) END AS differing_columns
    FROM {latest("ticket_orders")} AS copied
    FULL JOIN (FROM {latest_changes_sql("ticket_orders", _UP_TO_SNAPSHOT)} WHERE op <> 'delete')
        AS replayed USING (order_id))
WHERE differing_columns IS DISTINCT FROM ''
"""

_AFTER_SNAPSHOT = (
    "coalesce(changed_at > (SELECT min(extracted_at) FROM ticket_orders), true)"
)

MERGE_CHANGES_INTO_SNAPSHOT_SQL = f"""
WITH deciding AS {latest_changes_sql("ticket_orders", _AFTER_SNAPSHOT)}
SELECT {_ORDER_COLUMNS}, 'snapshot' AS origin
FROM {latest("ticket_orders")} ANTI JOIN deciding USING (order_id)
UNION ALL
SELECT {_ORDER_COLUMNS},
    CASE WHEN order_id IN (SELECT order_id FROM ticket_orders) THEN 'updated' ELSE 'inserted' END
FROM deciding WHERE op <> 'delete'
"""

COMPACT_LOG_SQL = f"""
SELECT table_name, lsn, row_key, op, changed_at, extracted_at, payload
FROM (
    SELECT *, changed_at >= TIMESTAMP '2025-12-01' AS recent
    FROM change_feed WHERE table_name IN ({TABLE_NAMES})
    QUALIFY row_number() OVER (PARTITION BY table_name, lsn ORDER BY extracted_at) = 1)
QUALIFY recent OR lsn = max(lsn) OVER (PARTITION BY table_name, row_key, recent)
"""

CUSTOMER_HISTORY_SQL = f"""
WITH turning_points AS (
    SELECT * FROM {changes("customers")}
    WINDOW own AS (PARTITION BY customer_id ORDER BY lsn)
    QUALIFY op = 'delete' OR lag(op, 1, 'delete') OVER own = 'delete'
        OR full_name IS DISTINCT FROM lag(full_name) OVER own
        OR email IS DISTINCT FROM lag(email) OVER own
        OR phone_number IS DISTINCT FROM lag(phone_number) OVER own
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY lsn) AS valid_to
    FROM turning_points
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY lsn) AS version,
    full_name, email, phone_number, lsn AS from_lsn, changed_at AS valid_from, valid_to,
    valid_to IS NULL AS is_current
FROM periods WHERE op <> 'delete'
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH states AS (
    SELECT order_id, lsn, changed_at,
        CASE WHEN op = 'delete' THEN '(deleted)'
            ELSE coalesce(payment_status, '(none)') END AS to_state
    FROM {changes("ticket_orders")}
), moved AS (
    SELECT *, lag(to_state) OVER (PARTITION BY order_id ORDER BY lsn) AS earlier
    FROM states QUALIFY earlier IS DISTINCT FROM to_state
), timed AS (
    SELECT *, lag(changed_at) OVER (PARTITION BY order_id ORDER BY lsn) AS moved_at FROM moved
)
SELECT coalesce(earlier, '(new)') AS from_state, to_state, count(*) AS moves,
    avg({seconds_between_sql("moved_at", "changed_at")}) AS mean_seconds
FROM timed GROUP BY ALL
"""

PRICE_AUDIT_AS_OF_SQL = f"""
SELECT order_id, shown.film_id, CASE WHEN op <> 'delete' THEN price END AS price_then,
    (total_price - number_of_tickets::DECIMAL(19, 0) * price_then)::DECIMAL(18, 2) AS difference,
    CASE sign(difference) WHEN 0 THEN 'match' WHEN 1 THEN 'over' WHEN -1 THEN 'under'
        ELSE 'unknown' END AS verdict
FROM {LATEST_PAID_ORDERS}
LEFT JOIN {latest("showtimes")} AS shown USING (showtime_id)
LEFT JOIN {changes("films")} AS prices
    ON prices.film_id = shown.film_id AND changed_at <= order_time
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) = 1
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH edits AS {changes("ticket_orders")},
closes AS (SELECT DISTINCT {month_start_sql("extracted_at")} + INTERVAL 1 MONTH AS as_of FROM edits),
known AS (
    SELECT * FROM closes JOIN edits ON extracted_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY lsn DESC) = 1
)
SELECT as_of, {month_start_sql("order_time")} AS revenue_month, count(*) AS paid_orders,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue
FROM known WHERE op <> 'delete' AND payment_status = 'PAID' GROUP BY ALL
"""

REPLICATION_LAG_SQL = f"""
WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, lsn) AS deliveries,
        {seconds_between_sql("changed_at", "extracted_at")} AS delay
    FROM change_feed
    QUALIFY row_number() OVER (PARTITION BY table_name, lsn ORDER BY extracted_at) = 1
), compared AS (
    SELECT *, min(extracted_at) OVER (PARTITION BY table_name ORDER BY lsn
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS first_successor
    FROM firsts
)
SELECT table_name, changed_at::DATE AS change_date, count(*) AS changes,
    sum(deliveries - 1)::BIGINT AS redeliveries, count(*) FILTER (delay > 600) AS late_changes,
    count(*) FILTER (first_successor < extracted_at) AS overtaken_changes,
    avg(delay) AS mean_lag_seconds, max(delay) AS max_lag_seconds
FROM compared GROUP BY ALL
"""

_DECLARED = " OR ".join(
    f"(table_name = '{name}' AND list_contains({spec.columns}, field))"
    for name, spec in TABLES.items()
)

SCHEMA_DRIFT_SQL = f"""
SELECT table_name, field, {_DECLARED} AS declared, count(*) AS row_count,
    count(*) FILTER (json_type = 'NULL') AS null_count,
    min(changed_at) AS first_seen, max(changed_at) AS last_seen
FROM (
    SELECT table_name, changed_at, unnest(json_keys(doc)) AS field,
        unnest(json_type(doc, '$.*')) AS json_type
    FROM {PARSED_FEED} WHERE table_name IN ({TABLE_NAMES}) AND op <> 'delete')
GROUP BY table_name, field
"""

NEXT_RUN_ASOF_SQL = """
SELECT hourly.run_id, hourly.deployment_id, hourly.run_time, minutely.run_id AS next_run_id,
    minutely.run_time AS next_run_time, minutely.state AS next_state,
    minutely.state IS NOT DISTINCT FROM 'success' AS ready
FROM (FROM sync_runs WHERE job_id = 'hourly_refresh') AS hourly
ASOF LEFT JOIN (FROM sync_runs WHERE job_id = 'minutely_incremental') AS minutely
    ON hourly.deployment_id = minutely.deployment_id AND hourly.run_time < minutely.run_time
"""

SYNC_OUTAGES_SQL = """
SELECT deployment_id, job_id, min(run_time) AS started_at,
    count(*) FILTER (state IS DISTINCT FROM 'success') AS runs,
    count(*) FILTER (state = 'failed') AS failed_runs,
    max(run_time) FILTER (state = 'success') AS recovered_at
FROM (
    SELECT *, count(*) FILTER (state = 'success')
        OVER (PARTITION BY deployment_id, job_id ORDER BY run_time DESC) AS successes_to_come
    FROM sync_runs)
GROUP BY deployment_id, job_id, successes_to_come HAVING failed_runs > 0
"""

LOG_GAPS_SQL = f"""
SELECT table_name, row_key, lsn, op, changed_at, lag(lsn) OVER own AS after_lsn,
    CASE WHEN lag(op, 1, 'delete') OVER own = 'delete' AND op <> 'insert' THEN 'insert'
         WHEN lag(op) OVER own <> 'delete' AND op = 'insert' THEN 'delete' END AS missing_op
FROM (
    SELECT * FROM change_feed WHERE table_name IN ({TABLE_NAMES})
    QUALIFY row_number() OVER (PARTITION BY table_name, lsn ORDER BY extracted_at) = 1)
WINDOW own AS (PARTITION BY table_name, row_key ORDER BY lsn)
QUALIFY missing_op IS NOT NULL
"""

SYNC_JOB_HEALTH_SQL = f"""
WITH runs AS (
    SELECT *, {seconds_between_sql("run_time", "ended_at")} AS took, time_bucket(every, run_time) AS due_at
    FROM sync_runs
    JOIN (VALUES ('hourly_refresh', INTERVAL 1 HOUR, 3600),
                 ('minutely_incremental', INTERVAL 1 MINUTE, 600))
        AS schedule(job_id, every, time_limit) USING (job_id)
), due AS (
    SELECT deployment_id, job_id, unnest(generate_series(min(due_at), max(due_at), every)) AS due_at
    FROM runs GROUP BY deployment_id, job_id, every
)
SELECT deployment_id, job_id, due_at::DATE AS run_date, count(run_id) AS runs,
    count(*) FILTER (state = 'success') AS succeeded, count(*) FILTER (state = 'failed') AS failed,
    count(*) FILTER (took > time_limit) AS overran, count(*) FILTER (run_id IS NULL) AS missed,
    avg(took) AS mean_seconds, max(took) AS max_seconds
FROM due LEFT JOIN runs USING (deployment_id, job_id, due_at)
GROUP BY ALL
"""

LATE_PARENTS_SQL = union_all(
    f"""SELECT '{fk.child}' AS child_table, '{fk.column}' AS child_column,
        '{fk.parent}' AS parent_table, count(*) AS reference_count,
        count(*) FILTER (known_at > named_at) AS waited, count(*) - count(known_at) AS unresolved,
        avg({seconds_between_sql("named_at", "known_at")}) FILTER (known_at > named_at) AS mean_wait_seconds,
        max({seconds_between_sql("named_at", "known_at")}) FILTER (known_at > named_at) AS max_wait_seconds
    FROM (
        SELECT row_key, {fk.column}::VARCHAR AS parent_key, min(extracted_at) AS named_at
        FROM {decoded_feed_sql(fk.child)} WHERE op <> 'delete' AND parent_key IS NOT NULL GROUP BY ALL)
    LEFT JOIN (
        SELECT row_key AS parent_key, min(extracted_at) AS known_at
        FROM change_feed WHERE table_name = '{fk.parent}' AND op <> 'delete' GROUP BY ALL)
        USING (parent_key)
    HAVING count(*) > 0""" for fk in FOREIGN_KEYS
)


def _build_churn_sql(table: str) -> str:
    changed_columns_sql = ", ".join(
        f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER own THEN '{name}' END"
        for name in TABLES[table].columns
    )
    return f"""
    SELECT table_name, changed_columns, count(*) AS updates
    FROM (
        SELECT table_name, nullif(concat_ws(',', {changed_columns_sql}), '') AS changed_columns
        FROM (
            SELECT * FROM {decoded_feed_sql(table)} WHERE doc IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY lsn ORDER BY extracted_at) = 1)
        WINDOW own AS (PARTITION BY row_key ORDER BY lsn)
        QUALIFY op = 'update' AND lag(op) OVER own <> 'delete')
    GROUP BY ALL"""


UPDATE_CHURN_SQL = union_all(map(_build_churn_sql, TABLES))
