"""DuckDB reference queries for the expected result of each load."""

from reelhouse.quality.expected import ORDER_VIOLATION_CASES
from reelhouse.sql_fragments import decoded_feed_sql, latest

_CONFORMED = r"""(
    SELECT *,
        CASE WHEN regexp_full_match(number_of_tickets, ' *[+-]?\d+ *')
            THEN try_cast(number_of_tickets AS INT) END AS tickets,
        CASE WHEN regexp_full_match(total_price, ' *[+-]?\d+(\.\d+)? *')
            THEN try_cast(total_price AS DECIMAL(18, 2)) END AS any_amount,
        CASE WHEN abs(any_amount) < 100000 THEN any_amount::DECIMAL(7, 2) END AS amount,
        CASE WHEN regexp_full_match(
                order_time, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *')
            THEN try_cast(trim(order_time, ' ') AS TIMESTAMP) END AS placed_at,
        nullif(concat_ws(',',
            CASE WHEN length(email) > 100 THEN 'email' END,
            CASE WHEN length(full_name) > 100 THEN 'full_name' END,
            CASE WHEN tickets IS NULL THEN 'number_of_tickets' END,
            CASE WHEN placed_at IS NULL AND trim(order_time, ' ') <> 'NULL' THEN 'order_time' END,
            CASE WHEN length(payment_status) > 20 THEN 'payment_status' END,
            CASE WHEN amount IS NULL AND total_price IS NOT NULL THEN 'total_price' END
        ), '') AS faults
    FROM order_uploads)"""

_FILM_JOIN = f"""LEFT JOIN {latest("showtimes")} USING (showtime_id)
    LEFT JOIN {latest("films")} USING (film_id)"""

CONFORM_UPLOADS_SQL = f"""
SELECT line_id, tickets AS number_of_tickets, amount AS total_price, placed_at AS order_time,
    faults, faults IS NULL AS valid
FROM {_CONFORMED}
"""

LOAD_ORDER_UPLOADS_SQL = f"""
WITH judged AS (
    SELECT line_id, tickets, coalesce(amount, tickets::DECIMAL(19, 0) * price) AS charged,
        CASE WHEN order_time IS NULL THEN received_at ELSE placed_at END AS ordered_at,
        CASE WHEN faults IS NOT NULL THEN 'bad_value' {ORDER_VIOLATION_CASES}
            WHEN abs(charged) < 100000 THEN 'loaded' ELSE 'no_price' END AS outcome
    FROM {_CONFORMED} {_FILM_JOIN}
)
SELECT line_id, outcome,
    (SELECT coalesce(max(order_id), 0) FROM ticket_orders)
        + row_number() OVER (ORDER BY line_id) AS order_id,
    tickets AS number_of_tickets, charged::DECIMAL(7, 2) AS total_price, ordered_at AS order_time
FROM judged WHERE outcome = 'loaded'
UNION ALL SELECT line_id, outcome, NULL, NULL, NULL, NULL FROM judged WHERE outcome <> 'loaded'
"""

APPEND_WITH_DEFAULTS_SQL = """
SELECT * EXCLUDE (extracted_at), NULL::BIGINT AS line_id FROM customers
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY line_id),
    full_name, email, phone_number, TIMESTAMP '2026-01-01', line_id
FROM order_uploads WHERE customer_id IS NULL
"""

INSERT_IF_ABSENT_SQL = f"""
SELECT film_id, actor_id, created_at, false AS added FROM film_actors
UNION ALL
SELECT film_id, actor_id, created_at, true
FROM {decoded_feed_sql("film_actors")} ANTI JOIN film_actors USING (film_id, actor_id)
WHERE op = 'insert' AND film_id IS NOT NULL AND actor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY film_id, actor_id ORDER BY lsn, extracted_at) = 1
"""

PRICE_ORDERS_SQL = f"""
SELECT order_id, film_id, price AS unit_price,
    (number_of_tickets::DECIMAL(19, 0) * price)::DECIMAL(18, 2) AS list_total, total_price,
    (total_price - list_total)::DECIMAL(18, 2) AS difference
FROM {latest("ticket_orders")} {_FILM_JOIN}
"""

NORMALIZE_PHONE_SQL = r"""
SELECT line_id, phone_number, left(digits, 15) AS phone_digits,
    coalesce(length(digits) > 15, false) AS truncated
FROM (SELECT *, regexp_replace(phone_number, '\P{Nd}', '', 'g') AS digits FROM order_uploads)
"""
