"""DuckDB reference queries that define the expected output of each model."""

from reelhouse.functions.ratings import LOWEST_CLASS, RATING_CLASSES
from reelhouse.marts.build import FEATURED_TITLE
from reelhouse.sql_fragments import PAID_ORDERS, latest, month_start_sql, ratio_sql

_TOTALS = """sum(total_price)::DECIMAL(18, 2) AS total_revenue,
    sum(number_of_tickets)::BIGINT AS total_tickets_sold"""
_SALES = f"{PAID_ORDERS} JOIN showtimes USING (showtime_id)"
_RATING_CASES = " ".join(
    f"WHEN user_rating >= {min_rating} THEN '{category}'"
    for category, min_rating in RATING_CLASSES.items()
)
_RATING_CLASS = f"CASE {_RATING_CASES} ELSE '{LOWEST_CLASS}' END"

STAGE_CATALOG_SQL = """
SELECT 'films' AS model, film_id, NULL::BIGINT AS actor_id, title AS label, created_at, extracted_at
FROM films
UNION ALL SELECT 'actors', NULL, actor_id, actor_name, created_at, extracted_at FROM actors
UNION ALL SELECT 'film_actors', film_id, actor_id, NULL, created_at, extracted_at FROM film_actors
"""

FILM_CLASSIFICATION_SQL = f"""
SELECT film_id, title, user_rating, {_RATING_CLASS} AS rating_category, release_date FROM films
"""

SPECIFIC_MOVIE_SQL = f"SELECT * FROM films WHERE title = '{FEATURED_TITLE}'"

FILM_CAST_ROWS_SQL = """
SELECT film_id, title, actor_id, actor_name
FROM films LEFT JOIN film_actors USING (film_id) LEFT JOIN actors USING (actor_id)
"""

FILM_CAST_SQL = f"""
SELECT film_id, title, string_agg(actor_name, ', ' ORDER BY actor_name) AS actors
FROM ({FILM_CAST_ROWS_SQL}) GROUP BY ALL
"""

FILM_RATINGS_SQL = f"""
SELECT films.* EXCLUDE (created_at, extracted_at), {_RATING_CLASS} AS rating_category, casts.actors
FROM films JOIN ({FILM_CAST_SQL}) AS casts USING (film_id)
"""

FILM_ACTOR_STATS_SQL = f"""
WITH catalogue AS {latest("films")}, credits AS {latest("film_actors")}
SELECT catalogue.film_id, count(DISTINCT own.actor_id) AS actor_count,
    avg(rated.user_rating)::DOUBLE AS avg_actor_rating
FROM catalogue
LEFT JOIN credits AS own USING (film_id)
LEFT JOIN credits AS career ON career.actor_id = own.actor_id
LEFT JOIN catalogue AS rated ON rated.film_id = career.film_id
GROUP BY ALL
"""

PAID_SALES_SQL = f"""
SELECT order_id, customer_id, showtime_id, film_id, cinema_id, show_time, order_time,
    number_of_tickets, total_price
FROM {_SALES}
"""

SHOWTIME_SALES_SQL = f"""
SELECT showtime_id, film_id, cinema_id, paid_orders, total_revenue, total_tickets_sold
FROM showtimes
LEFT JOIN (SELECT showtime_id, count(*) AS paid_orders, {_TOTALS} FROM {PAID_ORDERS} GROUP BY ALL)
USING (showtime_id)
"""

ATTRIBUTE_SALES_SQL = f"""
SELECT film_id, actor_id, {_TOTALS}
FROM {_SALES} JOIN films USING (film_id) JOIN film_actors USING (film_id) GROUP BY ALL
"""

FILM_REVENUES_SQL = f"""
SELECT film_id, title AS name, {_TOTALS} FROM {_SALES} JOIN films USING (film_id) GROUP BY ALL
"""

CINEMA_REVENUES_SQL = f"""
SELECT cinema_id, name, {_TOTALS} FROM {_SALES} JOIN cinemas USING (cinema_id) GROUP BY ALL
"""

CATEGORY_REVENUES_SQL = f"""
SELECT category_name, {_TOTALS}
FROM {_SALES} JOIN films USING (film_id) JOIN film_category USING (film_id) GROUP BY ALL
"""

MONTHLY_REVENUE_SQL = f"""
SELECT {month_start_sql("order_time")} AS revenue_month, {_TOTALS}
FROM {PAID_ORDERS} GROUP BY ALL ORDER BY 1 NULLS LAST
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, full_name, email, count(DISTINCT order_id) AS total_orders,
    sum(number_of_tickets)::BIGINT AS total_tickets,
    sum(total_price)::DECIMAL(18, 2) AS total_spent,
    count(DISTINCT film_id) AS distinct_films_watched
FROM {_SALES} JOIN customers USING (customer_id) GROUP BY ALL
"""

AVG_TICKETS_SQL = f"""
SELECT *, {ratio_sql("total_tickets_sold", "total_showtimes")} AS avg_tickets_per_showtime
FROM (
    SELECT film_id, title, count(showtime_id) AS total_showtimes,
        sum(number_of_tickets)::BIGINT AS total_tickets_sold
    FROM films LEFT JOIN showtimes USING (film_id) LEFT JOIN {PAID_ORDERS} USING (showtime_id)
    GROUP BY ALL)
"""

TOP_FILMS_SQL = f"""
SELECT * FROM ({FILM_REVENUES_SQL}) ORDER BY total_revenue DESC, film_id, name NULLS LAST LIMIT 10
"""

TOP_ACTORS_SQL = f"""
SELECT actor_id, actor_name, sum(total_revenue)::DECIMAL(18, 2) AS total_revenue
FROM ({ATTRIBUTE_SALES_SQL}) JOIN actors USING (actor_id)
GROUP BY ALL ORDER BY 3 DESC, 1, 2 NULLS LAST LIMIT 10
"""

MART_SQL = {
    "films": "SELECT * FROM films",
    "actors": "SELECT * FROM actors",
    "film_actors": "SELECT * FROM film_actors",
    "film_classification": FILM_CLASSIFICATION_SQL,
    "specific_movie": SPECIFIC_MOVIE_SQL,
    "film_ratings": FILM_RATINGS_SQL,
    "film_revenues": FILM_REVENUES_SQL,
    "cinema_revenues": CINEMA_REVENUES_SQL,
    "category_revenues": CATEGORY_REVENUES_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "avg_tickets": AVG_TICKETS_SQL,
    "top_films": TOP_FILMS_SQL,
    "top_actors": TOP_ACTORS_SQL,
}
