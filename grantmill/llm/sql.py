"""Brute-force reference queries in DuckDB SQL, used to validate results independently."""

import string

from grantmill.llm.queries import URL_RULES


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


URL_VERDICTS = f"""
WITH address AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS part
    FROM pages),
page AS (SELECT page_id, {_ascii_lower("part.h")} AS host, part.p AS path FROM address)
SELECT page_id, host, path, domain || start AS rule, coalesce(action, 'allow') AS verdict
FROM page LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS listed(action, domain, start)
  ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
held AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM worded)
    WHERE len(words) > 0),
sized AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN held USING (doc_id) GROUP BY doc_id),
overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM held AS x JOIN held AS y USING (shingle) GROUP BY a, b),
link AS (
    SELECT a, b FROM overlap JOIN sized AS x ON x.doc_id = a JOIN sized AS y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN link ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sized JOIN reach USING (doc_id) GROUP BY doc_id, size"""
