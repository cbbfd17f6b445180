"""DuckDB reference queries for the rows each model must score and their ground-truth labels."""

from reelhouse.sql_fragments import LATEST_PAID_ORDERS, latest

RECENT_ORDERS_SQL = f"""
SELECT order_id, payment_status FROM {latest("ticket_orders")} WHERE order_time >= '2025-10-01'
"""

PAST_BUYERS_SQL = f"""
SELECT customer_id, count(*) FILTER (order_time < '2025-09-01') AS past_orders,
    count(*) FILTER (order_time >= '2025-09-01' AND order_time < '2025-12-01') = 0 AS lapsed
FROM {LATEST_PAID_ORDERS} WHERE customer_id IS NOT NULL GROUP BY ALL HAVING past_orders > 0
"""

ATTENDANCE_SQL = f"""
SELECT showtime_id, show_time, coalesce(sum(number_of_tickets), 0)::DOUBLE AS sold
FROM {latest("showtimes")} LEFT JOIN {LATEST_PAID_ORDERS} USING (showtime_id) GROUP BY ALL
"""

RATINGS_SQL = f"""
SELECT film_id, CASE WHEN user_rating BETWEEN 1 AND 5 THEN user_rating::DOUBLE END AS stars,
    coalesce(stars IS NOT NULL AND created_at < '2025-09-01', false) AS known
FROM {latest("films")}
"""

BUYER_MEASURES_SQL = f"""
SELECT customer_id, max(max(order_time)::DATE) OVER () - max(order_time)::DATE AS recency_days,
    count(*) AS paid_orders, sum(total_price) AS total_spent
FROM {LATEST_PAID_ORDERS} WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY customer_id
"""

VIEWINGS_SQL = f"""
SELECT customer_id, film_id, count(*) OVER own >= 3
    AND row_number() OVER (own ORDER BY min(order_time) DESC, film_id DESC) = 1 AS held_out
FROM {LATEST_PAID_ORDERS} JOIN {latest("showtimes")} USING (showtime_id)
WHERE customer_id IS NOT NULL AND film_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY customer_id, film_id WINDOW own AS (PARTITION BY customer_id)
"""
