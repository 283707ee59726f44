"""Reference queries (DuckDB dialect) for the expected contents of the catalogue exports."""

PATENT_TEXTS = """
SELECT src_row, nullif(number, '') AS number, nullif(date, '') AS date,
       nullif(title, '') AS title, nullif(abstract, '') AS abstract
FROM patent"""

NEWEST_FIRST = """
SELECT row_number() OVER (ORDER BY patent.date DESC NULLS LAST, src_row) - 1 AS position,
       src_row, number, date
FROM patent"""
