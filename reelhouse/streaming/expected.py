"""DuckDB SQL for the expected output of each streaming job after it processes the entire feed."""

from reelhouse.schema import CUSTOMERS, SHOWTIMES, TICKET_ORDERS
from reelhouse.sql_fragments import (
    PARSED_FEED,
    STATUSES,
    TABLE_NAMES,
    decoded_feed_sql,
    latest_changes_sql,
    latest,
    month_start_sql,
    seconds_between_sql,
)

_ORDERS = decoded_feed_sql("ticket_orders")
_BOOKINGS_SQL = f"""(SELECT * FROM {_ORDERS} WHERE op = 'insert'
    QUALIFY row_number() OVER (PARTITION BY lsn, changed_at, payload) = 1)"""

CDC_APPEND_ORDERS_SQL = f"""
SELECT {", ".join(TICKET_ORDERS.columns)}, op, lsn, changed_at, extracted_at FROM {_ORDERS}
"""

BOOTSTRAP_LOG_SQL = f"""
SELECT * EXCLUDE (extracted_at), 'read' AS op, NULL::BIGINT AS lsn, extracted_at FROM showtimes
UNION ALL
SELECT {", ".join(SHOWTIMES.columns)}, op, lsn, extracted_at FROM {decoded_feed_sql("showtimes")}
WHERE lsn > ALL (
    SELECT lsn FROM change_feed
    WHERE table_name = 'showtimes' AND changed_at <= (SELECT max(extracted_at) FROM showtimes))
"""

STREAM_DEDUP_CHANGES_SQL = f"""
SELECT DISTINCT source_db, table_name, lsn, op, row_key, changed_at, payload
FROM change_feed WHERE table_name IN ({TABLE_NAMES})
"""

STREAM_UPSERT_CUSTOMERS_SQL = f"""
SELECT {", ".join(CUSTOMERS.columns)}, lsn FROM {latest_changes_sql("customers")} WHERE op <> 'delete'
"""

STREAM_MONTHLY_REVENUE_SQL = f"""
SELECT {month_start_sql("order_time")} AS revenue_month, count(*) AS paid_orders,
    coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(sum(number_of_tickets), 0)::BIGINT AS total_tickets_sold
FROM {latest_changes_sql("ticket_orders")} WHERE op <> 'delete' AND payment_status = 'PAID' GROUP BY ALL
"""

STREAM_CHANGE_VOLUME_SQL = f"""
SELECT source_db, table_name, date_trunc('hour', changed_at) AS hour_start, count(*) AS row_count,
    count(*) FILTER (op = 'insert') AS inserts, count(*) FILTER (op = 'update') AS updates,
    count(*) FILTER (op = 'delete') AS deletes,
    count(*) FILTER ({seconds_between_sql("changed_at", "extracted_at")} > 600) AS late_rows,
    max(lsn) AS last_lsn
FROM change_feed GROUP BY ALL
"""

STREAM_DQ_MONITOR_SQL = f"""
SELECT table_name, extracted_at::DATE AS extract_date, count(*) AS row_count,
    count(*) - count(doc) AS unreadable_rows,
    count(doc) FILTER (list_bool_or([(doc ->> name) IS NULL FOR name IN required])) AS null_rows,
    count(*) FILTER (CASE table_name
        WHEN 'films' THEN try_cast((doc -> 'user_rating')::VARCHAR AS DOUBLE) NOT BETWEEN 1 AND 5
        WHEN 'ticket_orders' THEN (doc ->> 'payment_status') NOT IN {STATUSES} END) AS domain_rows
FROM {PARSED_FEED}
JOIN (VALUES
    ('users', ['email', 'first_name', 'last_name']), ('films', ['title', 'user_rating']),
    ('film_category', ['category_name']), ('actors', ['actor_name']),
    ('ticket_orders', ['number_of_tickets', 'total_price'])
) AS watched(table_name, required) USING (table_name)
WHERE op <> 'delete' GROUP BY table_name, extract_date
"""

STREAM_CINEMA_BOOKINGS_SQL = f"""
SELECT time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(back) AS window_start, cinema_id,
    count(*) AS bookings, coalesce(sum(number_of_tickets), 0)::BIGINT AS tickets,
    coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS amount
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {_BOOKINGS_SQL})
LEFT JOIN {latest("showtimes")} USING (showtime_id) GROUP BY ALL
"""

STREAM_BOOKING_SESSIONS_SQL = f"""
WITH spaced AS (
    SELECT *, lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS booked_before
    FROM {_BOOKINGS_SQL} WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed_at > booked_before + INTERVAL 30 MINUTE)
        OVER (PARTITION BY customer_id ORDER BY changed_at) AS session
    FROM spaced
)
SELECT customer_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
    count(*) AS bookings, coalesce(sum(number_of_tickets), 0)::BIGINT AS tickets
FROM numbered GROUP BY customer_id, session
"""

STREAM_UNPAID_ORDERS_SQL = f"""
WITH edits AS {_ORDERS},
opened AS (
    SELECT row_key, min(changed_at) AS opened_at, opened_at + INTERVAL 30 MINUTE AS deadline
    FROM edits WHERE op = 'insert' AND payment_status = 'PENDING' GROUP BY row_key
)
SELECT * FROM opened
WHERE deadline < (SELECT max(changed_at) FROM edits) AND NOT EXISTS (
    SELECT 1 FROM edits
    WHERE edits.row_key = opened.row_key AND changed_at BETWEEN opened_at AND deadline
        AND (op = 'delete' OR payment_status IN ('PAID', 'CANCELLED')))
"""

STREAM_EARLY_BOOKINGS_SQL = f"""
SELECT DISTINCT order_id, showtime_id, film_id, number_of_tickets,
    listed.changed_at AS listed_at, ordered.changed_at AS ordered_at
FROM {_ORDERS} AS ordered JOIN {decoded_feed_sql("showtimes")} AS listed USING (showtime_id, op)
WHERE op = 'insert' AND ordered_at BETWEEN listed_at AND listed_at + INTERVAL 24 HOUR
"""
