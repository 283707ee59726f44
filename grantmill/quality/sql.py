"""Reference SQL (DuckDB dialect) for independently verifying the checks and audits."""

from grantmill.plans.sql import (
    DATABASE,
    FACTS,
    is_utility_number_sql,
    parse_date_sql,
    normalize_number_sql,
)
from grantmill.quality.checks import PRIMARY_KEYS, FOREIGN_KEYS


def _column_values_sql(qualified_name: str) -> str:
    table, column = qualified_name.split(".")
    value = (
        normalize_number_sql(column)
        if column in ("number", "patent_id", "citation_id")
        else column
    )
    source = f"cpc_lookup WHERE cpc_level = {table[3]}" if column == "class" else table
    return f"(SELECT {value} AS v FROM {source})"


KEY_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_name, count(*) AS row_count,
           count(*) FILTER (coalesce(v, '') = '') AS missing_rows,
           count(DISTINCT v) FILTER (v <> '' AND copies > 1) AS repeated_keys,
           count(nullif(v, '')) - count(DISTINCT nullif(v, '')) AS surplus_rows
    FROM (SELECT v, count(*) OVER (PARTITION BY v) AS copies FROM {_column_values_sql(key)})"""
    for key in PRIMARY_KEYS
)

LINK_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS reference, count(*) AS row_count, count(*) - count(v) AS null_rows,
           count(v) FILTER (orphan) AS orphan_rows, count(DISTINCT v) FILTER (orphan) AS orphan_keys
    FROM (
        SELECT v, NOT EXISTS (SELECT 1 FROM {_column_values_sql(parent)} p WHERE p.v = c.v) AS orphan
        FROM {_column_values_sql(child)} c)""" for child, parent in FOREIGN_KEYS.items()
)

DATE_SUMMARY = """
SELECT table_name,
       CASE WHEN coalesce(date, '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'malformed'
            WHEN TRY_CAST(date AS DATE) IS NULL OR date LIKE '0000%' THEN 'impossible'
            WHEN date NOT BETWEEN '1790-01-01' AND '2020-06-30' THEN 'out_of_range'
            ELSE 'valid' END AS status,
       count(*) AS row_count
FROM (SELECT 'patent' AS table_name, date FROM patent
      UNION ALL SELECT 'application', date FROM application)
GROUP BY ALL"""

UTILITY_DISAGREEMENTS = f"""
SELECT src_row AS pid, number, type, if(type = 'utility', 'type', 'letters') AS passes
FROM patent WHERE coalesce(type = 'utility', false) <> coalesce({is_utility_number_sql("number")}, false)"""

PATENT_ATTRITION = f"""{FACTS}
SELECT src_row AS pid, {normalize_number_sql("number")} AS patent_no,
       CASE WHEN type IS DISTINCT FROM 'utility' THEN 'not_utility'
            WHEN src_row NOT IN (SELECT pid FROM master) THEN 'no_application'
            WHEN {normalize_number_sql("number")} NOT IN (SELECT patent_no FROM in_subsection) THEN 'no_class'
            WHEN src_row IN (SELECT pid FROM patent_class WHERE cpc_level = 3) THEN 'kept'
            ELSE 'class_not_listed' END AS outcome
FROM patent"""

CLASS_COUNT_INFLATION = f"""{DATABASE}
SELECT class_id, class, patent_first_inv_country AS country, count(*) AS cnts,
       count(DISTINCT patent_number) AS patents,
       count(*) / count(DISTINCT patent_number) AS inflation
FROM member JOIN patent_address USING (pid)
WHERE cpc_level = 3 AND class_id IS NOT NULL GROUP BY ALL"""

CITATION_COUNT_INFLATION = f"""{FACTS},
marked AS (
    SELECT cited,
           CASE WHEN row_number() OVER (PARTITION BY citing, cited) > 1 THEN 'repeat'
                WHEN citing = cited THEN 'self'
                WHEN {parse_date_sql("x.grant_date")} < {parse_date_sql("y.grant_date")} THEN 'premature'
                ELSE 'sound' END AS kind
    FROM citation
    LEFT JOIN one_patent x ON x.patent_no = citing LEFT JOIN one_patent y ON y.patent_no = cited)
SELECT cited AS patent_no, count(*) AS counts, count(*) FILTER (kind = 'repeat') AS repeats,
       count(*) FILTER (kind = 'self') AS self_citations,
       count(*) FILTER (kind = 'premature') AS premature, count(*) FILTER (kind = 'sound') AS sound
FROM marked GROUP BY cited"""

ASSIGNEE_ALIASES = rf"""{DATABASE},
keyed AS (SELECT *, regexp_replace(lower(assignee), '[^\pL\pN]', '', 'g') AS name FROM organization)
SELECT asg_str, assignee, asg_id, min(asg_id) OVER (PARTITION BY name) AS main_asg_id,
       count(*) OVER (PARTITION BY name) AS aliases
FROM keyed WHERE name <> '' QUALIFY aliases > 1"""
