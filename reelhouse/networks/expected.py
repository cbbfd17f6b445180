"""Brute-force DuckDB reference queries that define the expected network report results."""

from reelhouse.sql_fragments import LATEST_PAID_ORDERS, ascii_lower_sql, latest

_CREDITS = "credits AS (SELECT DISTINCT film_id, actor_id FROM film_actors)"

ACTOR_SEPARATION_SQL = f"""
WITH RECURSIVE {_CREDITS},
centre AS (SELECT actor_id FROM credits GROUP BY ALL ORDER BY count(*) DESC, actor_id LIMIT 1),
reached(actor_id, distance) USING KEY (actor_id) AS (
    SELECT actor_id, 0 FROM centre
    UNION ALL
    SELECT DISTINCT other.actor_id, distance + 1
    FROM reached JOIN credits AS own USING (actor_id) JOIN credits AS other USING (film_id)
    WHERE other.actor_id NOT IN (SELECT actor_id FROM recurring.reached)
)
SELECT DISTINCT actor_id, (FROM centre) AS centre_id, distance
FROM credits LEFT JOIN reached USING (actor_id)
"""

SIMILAR_CASTS_SQL = f"""
WITH {_CREDITS},
casts AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS size FROM credits QUALIFY size >= 3)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS shared_actors,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts AS a JOIN casts AS b ON a.actor_id = b.actor_id AND a.film_id < b.film_id
GROUP BY film_a, film_b, a.size, b.size HAVING similarity >= 0.5
"""

FILMS_WATCHED_TOGETHER_SQL = f"""
WITH viewings AS (
    SELECT customer_id, film_id, count(*) OVER (PARTITION BY film_id) AS viewers
    FROM {LATEST_PAID_ORDERS} JOIN {latest("showtimes")} USING (showtime_id)
    WHERE customer_id IS NOT NULL AND film_id IS NOT NULL GROUP BY customer_id, film_id
)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS shared_customers,
    a.viewers AS viewers_a, b.viewers AS viewers_b,
    count(*) * (SELECT count(DISTINCT customer_id) FROM viewings) / (a.viewers * b.viewers) AS lift
FROM viewings AS a JOIN viewings AS b ON a.customer_id = b.customer_id AND a.film_id < b.film_id
GROUP BY film_a, film_b, a.viewers, b.viewers HAVING shared_customers >= 5
"""

CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE accounts AS (
    SELECT customer_id, string_split({ascii_lower_sql("trim(email, ' ')")}, '@') AS parts,
        split_part(parts[1], '+', 1) AS box,
        regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone
    FROM {latest("customers")}
), contacts AS (
    SELECT customer_id, box || '@' || parts[2] AS contact
    FROM accounts WHERE len(parts) = 2 AND box <> '' AND parts[2] <> ''
    UNION ALL
    SELECT customer_id, phone FROM accounts WHERE length(phone) >= 7 AND trim(phone, phone[1]) <> ''
), linked(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT linked.customer_id, theirs.customer_id
    FROM linked JOIN contacts AS own ON own.customer_id = other_id
    JOIN contacts AS theirs USING (contact)
)
SELECT customer_id, min(other_id) AS person_id, count(*) AS accounts FROM linked GROUP BY ALL
"""
