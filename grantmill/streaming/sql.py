"""Reference SQL (DuckDB dialect) for each live table's contents once all input is processed."""

from grantmill.plans.sql import (
    CPC3_ASSIGNEE_CNTS,
    DATABASE,
    LATEST_INVENTOR_LINKS,
    PATN_CITATION,
)


def _subsection_lists(columns: str, order_by: str) -> str:
    return f"""{DATABASE}
SELECT class_id,
       CAST(row_number() OVER (PARTITION BY class_id ORDER BY {order_by}, class) AS INTEGER)
           AS position,
       class, pid, patent_number, {columns}
FROM member WHERE cpc_level = 3 AND class_id IS NOT NULL QUALIFY position <= 5"""


CITATION_COUNTS = PATN_CITATION

NEWEST_PATENTS = _subsection_lists(
    "grant_date, app_date", "grant_date DESC, pid, app_date"
)

MOST_CITED_PATENTS = _subsection_lists(
    "patent_forward_citations", "patent_forward_citations DESC, pid"
)

OWNER_COUNTS = CPC3_ASSIGNEE_CNTS

INVENTOR_LOCATIONS = LATEST_INVENTOR_LINKS
