"""DuckDB reference queries that define the expected output of each exact analytical report."""

from reelhouse.sql_fragments import (
    LATEST_PAID_ORDERS,
    PAID_ORDERS,
    ascii_lower_sql,
    latest,
    month_start_sql,
    ratio_sql,
    union_all,
)

_PAID_SALES = f"{LATEST_PAID_ORDERS} JOIN {latest('showtimes')} USING (showtime_id)"

REVENUE_CUBE_SQL = f"""
SELECT grouping(cinema_id, rating, revenue_month)::INT AS level, cinema_id, rating, revenue_month,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue,
    sum(number_of_tickets)::BIGINT AS total_tickets_sold, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, {month_start_sql("order_time")} AS revenue_month FROM {LATEST_PAID_ORDERS})
LEFT JOIN {latest("showtimes")} USING (showtime_id) LEFT JOIN {latest("films")} USING (film_id)
GROUP BY CUBE (cinema_id, rating, revenue_month) HAVING count(*) > 0
"""

TOP_FILMS_PER_CINEMA_SQL = f"""
SELECT cinema_id, show_month,
    (row_number() OVER (programme ORDER BY total_revenue DESC, film_id))::INT AS place,
    film_id, title, total_revenue,
    total_revenue / nullif(sum(total_revenue) OVER programme, 0) AS share
FROM (
    SELECT cinema_id, {month_start_sql("show_time")} AS show_month, film_id, title,
        sum(total_price)::DECIMAL(18, 2) AS total_revenue
    FROM {_PAID_SALES} JOIN {latest("films")} USING (film_id) WHERE cinema_id IS NOT NULL GROUP BY ALL)
WINDOW programme AS (PARTITION BY cinema_id, show_month)
QUALIFY place <= 3
"""

DAILY_REVENUE_TREND_SQL = f"""
WITH daily AS (
    SELECT cinema_id, order_time::DATE AS order_date, sum(total_price)::DECIMAL(18, 2) AS revenue
    FROM {_PAID_SALES} GROUP BY ALL
), looking_back AS (
    SELECT today.*, past.revenue AS earned, today.order_date - past.order_date AS days_ago
    FROM daily AS today JOIN daily AS past USING (cinema_id) WHERE days_ago >= 0
)
SELECT cinema_id, order_date, revenue,
    (sum(earned) FILTER (days_ago < 7))::DECIMAL(18, 2) AS revenue_7d,
    sum(earned)::DECIMAL(18, 2) AS revenue_to_date,
    (sum(earned) FILTER (days_ago = 7))::DECIMAL(18, 2) AS revenue_week_before
FROM looking_back GROUP BY ALL
"""

SHOWTIME_ATTENDANCE_SQL = f"""
WITH screenings AS (
    SELECT showtime_id, film_id, count(order_id) AS orders,
        coalesce(sum(number_of_tickets), 0) AS sold
    FROM {latest("showtimes")} LEFT JOIN {LATEST_PAID_ORDERS} USING (showtime_id) GROUP BY ALL
)
SELECT film_id, count(showtime_id) AS total_showtimes,
    count(*) FILTER (orders = 0) AS unsold_showtimes,
    coalesce(sum(sold), 0)::BIGINT AS total_tickets_sold,
    {ratio_sql("sum(sold)", "count(showtime_id)")} AS avg_tickets,
    median(sold::DOUBLE) AS median_tickets
FROM {latest("films")} LEFT JOIN screenings USING (film_id) GROUP BY film_id
"""

_SHOWTIME_FILTER = "WHERE showtime_id = paid.showtime_id"
_MART_JOINS = {
    "monthly_revenue": "(VALUES (1))",
    "film_revenues": f"showtimes JOIN films USING (film_id) {_SHOWTIME_FILTER}",
    "cinema_revenues": f"showtimes JOIN cinemas USING (cinema_id) {_SHOWTIME_FILTER}",
    "customer_summary": (
        f"showtimes JOIN customers ON customer_id = paid.customer_id {_SHOWTIME_FILTER}"
    ),
    "category_revenues": (
        f"showtimes JOIN films USING (film_id) JOIN film_category USING (film_id) {_SHOWTIME_FILTER}"
    ),
}

REVENUE_TIE_OUT_SQL = union_all(
    f"""SELECT '{mart}' AS mart, coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS paid_total,
        coalesce(sum(total_price) FILTER (weight = 0), 0)::DECIMAL(18, 2) AS lost,
        coalesce(sum(total_price * greatest(weight - 1, 0)), 0)::DECIMAL(18, 2) AS overcounted,
        coalesce(sum(total_price * weight), 0)::DECIMAL(18, 2) AS mart_total
    FROM (SELECT total_price, (SELECT count(*) FROM {join_sql}) AS weight FROM {PAID_ORDERS} AS paid)"""
    for mart, join_sql in _MART_JOINS.items()
)

CUSTOMER_COHORTS_SQL = f"""
WITH bought AS (
    SELECT *, min({month_start_sql("order_time")}) OVER (PARTITION BY customer_id) AS cohort_month
    FROM {LATEST_PAID_ORDERS} WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_time)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue
FROM bought JOIN sizes USING (cohort_month) GROUP BY ALL
"""

_NORMALIZED_EMAIL = ascii_lower_sql("trim(email, ' ')")

AUDIENCE_AGE_BY_CATEGORY_SQL = f"""
WITH accounts AS (
    SELECT {_NORMALIZED_EMAIL} AS address, date_of_birth FROM {latest("users")} WHERE contains(email, '@')
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY id) = 1
), aged AS (
    SELECT film_id, number_of_tickets, year(show_time) - year(date_of_birth)
        - (strftime(show_time, '%m-%d') < strftime(date_of_birth, '%m-%d'))::INT AS age
    FROM {_PAID_SALES}
    LEFT JOIN (SELECT customer_id, {_NORMALIZED_EMAIL} AS address FROM {latest("customers")})
        USING (customer_id)
    LEFT JOIN accounts USING (address)
)
SELECT category_name,
    CASE WHEN age < 0 THEN 'unknown' WHEN age < 18 THEN '0-17' WHEN age < 30 THEN '18-29'
         WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59' WHEN age <= 110 THEN '60-110'
         ELSE 'unknown' END AS age_band,
    count(*) AS paid_orders, sum(number_of_tickets)::BIGINT AS total_tickets_sold
FROM aged
JOIN (SELECT DISTINCT film_id, category_name FROM {latest("film_category")}) USING (film_id)
WHERE category_name IS NOT NULL GROUP BY ALL
"""

# The exact distinct counts that the audience sketches estimate.
_BUYERS = f"""(SELECT *, {month_start_sql("order_time")} AS order_month
    FROM {PAID_ORDERS} JOIN showtimes USING (showtime_id) WHERE customer_id IS NOT NULL)"""

FILM_AUDIENCE_SQL = f"""
SELECT film_id, count(DISTINCT customer_id) FROM {_BUYERS} WHERE film_id IS NOT NULL GROUP BY ALL
"""

CINEMA_AUDIENCE_SQL = f"""
SELECT cinema_id, order_month, count(DISTINCT customer_id) FROM {_BUYERS}
WHERE cinema_id IS NOT NULL AND order_month IS NOT NULL
GROUP BY CUBE (cinema_id, order_month) HAVING count(*) > 0
"""
