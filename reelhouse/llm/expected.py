"""Reference DuckDB SQL that computes exact expected results for the training-data query tests."""

from reelhouse.sql_fragments import ascii_lower_sql

_NON_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split_words_sql(table: str, pattern: str) -> str:
    text = ascii_lower_sql("coalesce(text, '')")
    return f"(SELECT *, regexp_extract_all({text}, '{pattern}') AS words FROM {table})"


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM {_split_words_sql("documents", _NON_SPACE)} WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS {_split_words_sql("documents", _ALPHANUMERIC)}, phrases AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 13) AS width, unnest(
        [array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]
    ) AS phrase
    FROM {_split_words_sql("benchmark", _ALPHANUMERIC)} WHERE len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS phrase
    FROM docs, (SELECT DISTINCT width FROM phrases)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM passages JOIN phrases USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
