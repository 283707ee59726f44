"""Reference SQL (DuckDB dialect) for independently verifying the research database.

The queries use row-level joins and counts, without the optimizations of the Spark plans.
They expect the source tables as views, with both class lookups in ``cpc_lookup``.
"""


def normalize_number_sql(column: str) -> str:
    """Return SQL that strips the float suffix (such as ``.0``) from a patent number."""
    return rf"regexp_replace({column}, '^([0-9]+)\.0*$', '\1')"


def is_utility_number_sql(column: str) -> str:
    """Return a SQL predicate matching patent numbers that contain no non-utility type letters."""
    return f"NOT regexp_matches({column}, '[DPTH]')"


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a date string, yielding null if it is invalid."""
    matches_format = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {matches_format} AND {column} >= '1790' THEN TRY_CAST({column} AS DATE) END"


DATABASE = f"""
WITH RECURSIVE
record AS (
    SELECT src_row AS pid, {normalize_number_sql("number")} AS patent_no, date AS grant_date,
           title, abstract, num_claims
    FROM patent WHERE type = 'utility'),
filing AS (SELECT {normalize_number_sql("patent_id")} AS patent_no, date AS app_date FROM application),
citation AS (
    SELECT {normalize_number_sql("patent_id")} AS citing, {normalize_number_sql("citation_id")} AS cited
    FROM uspatentcitation WHERE {is_utility_number_sql("patent_id")} AND citation_id IS NOT NULL),
citation_count AS (SELECT cited AS patent_no, count(*) AS counts FROM citation GROUP BY cited),
master AS (
    SELECT pid, patent_no, coalesce(grant_date, '0') AS grant_date, coalesce(title, '0') AS title,
           coalesce(app_date, '0') AS app_date, coalesce(counts, 0) AS patent_forward_citations
    FROM record JOIN filing USING (patent_no) LEFT JOIN citation_count USING (patent_no)),
organization AS (
    SELECT id AS asg_str, organization AS assignee, src_row AS asg_id
    FROM assignee WHERE organization <> ''),
person AS (SELECT id AS inv_str, name_first, name_last, src_row AS inv_id FROM inventor),
owner_link AS (
    SELECT {normalize_number_sql("patent_id")} AS patent_no, assignee_id AS asg_str
    FROM patent_assignee WHERE {is_utility_number_sql("patent_id")}),
inventor_link AS (
    SELECT {normalize_number_sql("patent_id")} AS patent_no, inventor_id AS inv_str, location_id
    FROM patent_inventor WHERE {is_utility_number_sql("patent_id")}),
patent_address AS (
    SELECT patent_no, coalesce(city, '') AS patent_first_inv_city,
           coalesce(state, '') AS patent_first_inv_state,
           coalesce(country, '') AS patent_first_inv_country, pid
    FROM rawinventor
    JOIN rawlocation ON rawlocation.id = rawlocation_id
    JOIN master ON patent_no = {normalize_number_sql("patent_id")}
    WHERE sequence = 0 AND {is_utility_number_sql("patent_id")}),
triple AS (
    SELECT DISTINCT {normalize_number_sql("patent_id")} AS patent_no, subsection_id, group_id FROM cpc_current),
code AS (
    SELECT patent_no, 3 AS cpc_level, subsection_id AS class FROM triple
    UNION SELECT patent_no, 4, group_id FROM triple),
patent_class AS (
    SELECT cpc_level, pid, patent_no AS patent_number, class, id AS class_id
    FROM (SELECT DISTINCT pid, patent_no FROM master)
    JOIN code USING (patent_no) JOIN cpc_lookup USING (cpc_level, class)),
member AS (SELECT * FROM master JOIN patent_class USING (pid))
"""

FACTS = f"""{DATABASE},
one_patent AS (
    SELECT record.*, coalesce(counts, 0) AS citations,
           CASE WHEN regexp_matches(grant_date, '^[0-9]{{4}}')
                THEN CAST(left(grant_date, 4) AS INTEGER) END AS grant_year
    FROM record LEFT JOIN citation_count USING (patent_no)
    WHERE patent_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patent_no ORDER BY pid) = 1),
known_code AS (SELECT * FROM code WHERE patent_no IS NOT NULL AND class IS NOT NULL),
in_subsection AS (SELECT patent_no, class FROM known_code WHERE cpc_level = 3),
in_group AS (SELECT patent_no, class FROM known_code WHERE cpc_level = 4),
owned AS (
    SELECT DISTINCT {normalize_number_sql("patent_id")} AS patent_no, assignee_id
    FROM patent_assignee WHERE patent_id IS NOT NULL AND assignee_id IS NOT NULL),
authored AS (
    SELECT DISTINCT {normalize_number_sql("patent_id")} AS patent_no, inventor_id
    FROM patent_inventor WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL),
team AS (SELECT * FROM authored WHERE {is_utility_number_sql("patent_no")}),
edge AS (SELECT DISTINCT * FROM citation WHERE citing <> '' AND cited <> '' AND citing <> cited)
"""


def _patent_classes(level: int) -> str:
    return f"{DATABASE} SELECT * EXCLUDE cpc_level FROM patent_class WHERE cpc_level = {level}"


def _class_patents(
    level: int, trailing_columns: str = "class, title, patent_number"
) -> str:
    return f"""{DATABASE}
SELECT pid, app_date, grant_date, patent_forward_citations, class_id, {trailing_columns}
FROM member WHERE cpc_level = {level}"""


def _class_counts(level: int, labels: str, joins: str) -> str:
    return f"""{DATABASE}
SELECT class_id, class, {labels}, count(*) AS cnts FROM member {joins}
WHERE cpc_level = {level} AND class_id IS NOT NULL GROUP BY ALL"""


def _owner_counts(level: int) -> str:
    joins = "JOIN owner_link USING (patent_no) JOIN organization USING (asg_str)"
    return _class_counts(level, "asg_id, assignee", joins)


def _inventor_counts(level: int) -> str:
    joins = "JOIN inventor_link USING (patent_no) JOIN person USING (inv_str)"
    return _class_counts(level, "inv_id, name_first, name_last", joins)


def _country_counts(level: int) -> str:
    return _class_counts(
        level, "patent_first_inv_country", "JOIN patent_address USING (pid)"
    )


def _top_five(rows: str, order: str) -> str:
    rank_expr = f"row_number() OVER (PARTITION BY class_id ORDER BY {order}, class)"
    return f"SELECT * FROM ({rows}) WHERE class_id IS NOT NULL QUALIFY {rank_expr} <= 5"


ASSIGNEE = f"{DATABASE} SELECT * FROM organization"

INVENTOR = f"{DATABASE} SELECT * FROM person"

PATENT_ABSTRACT = (
    f"{DATABASE} SELECT pid, patent_no AS patent_number, abstract FROM record"
)

PATENT_UTILITY_TEMP = f"{DATABASE} SELECT pid, patent_no, grant_date, title FROM record"

APPLICATION = f"{DATABASE} SELECT * FROM filing"

PATN_CITATION = f"{DATABASE} SELECT * FROM citation_count"

PATENT_UTILITY = f"{DATABASE} SELECT * FROM master"

PATENT_ASSIGNEE = f"""{DATABASE}
SELECT pid, patent_no AS patent_number, asg_id, asg_str
FROM owner_link JOIN record USING (patent_no) JOIN organization USING (asg_str)"""

PATENT_INVENTOR = f"""{DATABASE}
SELECT pid, patent_no AS patent_number, inv_id, inv_str
FROM inventor_link JOIN record USING (patent_no) JOIN person USING (inv_str)"""

PATENT_EXTRA_INFO = f"{DATABASE} SELECT * FROM patent_address"

INVENTOR_LASTKNOWN_LOCATION = f"""{DATABASE}
SELECT inv_id, inv_str, name_first, name_last, city, state, country
FROM (
    SELECT * FROM inventor_link JOIN master USING (patent_no) JOIN person USING (inv_str)
    QUALIFY row_number() OVER (
        PARTITION BY inv_str ORDER BY grant_date DESC, pid, location_id NULLS LAST, inv_id) = 1)
LEFT JOIN place ON place.id = location_id"""

PATENT_CPC = (
    f"{DATABASE} SELECT triple.*, pid FROM triple JOIN master USING (patent_no)"
)

_NEWEST = "grant_date DESC, pid, app_date"
_MOST_CITED = "patent_forward_citations DESC, pid, app_date"

PATENT_CPC3 = _patent_classes(3)
CPC3_PATENT_INFO = _class_patents(3, "title")
CPC3_PATENT_INFO_GRANT_DATE_TOP5 = _top_five(_class_patents(3), _NEWEST)
CPC3_PATENT_INFO_CITATION_TOP5 = _top_five(_class_patents(3), _MOST_CITED)
CPC3_ASSIGNEE_CNTS = _owner_counts(3)
CPC3_ASSIGNEE_CNTS_TOP5 = _top_five(CPC3_ASSIGNEE_CNTS, "cnts DESC, asg_id")
CPC3_INVENTOR_CNTS = _inventor_counts(3)
CPC3_INVENTOR_CNTS_TOP5 = _top_five(CPC3_INVENTOR_CNTS, "cnts DESC, inv_id")
CPC3_COUNTRY_CNTS = _country_counts(3)
CPC3_COUNTRY_CNTS_TOP5 = _top_five(
    CPC3_COUNTRY_CNTS, "cnts DESC, patent_first_inv_country"
)

PATENT_CPC4 = _patent_classes(4)
CPC4_PATENT_INFO = _class_patents(4, "title")
CPC4_PATENT_INFO_GRANT_DATE_TOP5 = _top_five(_class_patents(4), _NEWEST)
CPC4_PATENT_INFO_CITATION_TOP5 = _top_five(_class_patents(4), _MOST_CITED)
CPC4_ASSIGNEE_CNTS = _owner_counts(4)
CPC4_ASSIGNEE_CNTS_TOP5 = _top_five(CPC4_ASSIGNEE_CNTS, "cnts DESC, asg_id")
CPC4_INVENTOR_CNTS = _inventor_counts(4)
CPC4_INVENTOR_CNTS_TOP5 = _top_five(CPC4_INVENTOR_CNTS, "cnts DESC, inv_id")
CPC4_COUNTRY_CNTS = _country_counts(4)
CPC4_COUNTRY_CNTS_TOP5 = _top_five(
    CPC4_COUNTRY_CNTS, "cnts DESC, patent_first_inv_country"
)

CITATION_COLUMNS = "SELECT patent_id, citation_id FROM uspatentcitation"

UTILITY_CITATIONS = f"{DATABASE} SELECT * FROM citation"

REPAIRED_NUMBERS = (
    f"SELECT src_row, number, {normalize_number_sql('number')} AS patent_no FROM patent"
)

CLAIM_COUNTS = f"""{DATABASE}
SELECT pid, patent_no, coalesce(CAST(trunc(num_claims) AS BIGINT), 0) AS claims FROM record"""

NAMED_ASSIGNEES = "SELECT * FROM assignee WHERE organization <> ''"

UNRESOLVED_OWNER_LINKS = f"{DATABASE} SELECT * FROM owner_link"

FIRST_INVENTOR_MENTIONS = "SELECT * FROM rawinventor WHERE sequence = 0"

FILLED_ADDRESSES = """
SELECT id AS rawlocation_id, coalesce(city, '') AS city, coalesce(state, '') AS state,
       coalesce(country, '') AS country
FROM rawlocation WHERE id IS NOT NULL"""

FILED_PATENTS = f"{DATABASE} SELECT pid, patent_no, grant_date, app_date FROM master"

PATENTS_BESIDE_CITATIONS = f"""{DATABASE}
SELECT patent_no, pid, counts FROM record LEFT JOIN citation_count USING (patent_no)"""

DISTINCT_CLASS_TRIPLES = f"{DATABASE} SELECT * FROM triple"

CLASSES_BESIDE_LOOKUP = f"""{DATABASE}
SELECT triple.*, id, class FROM triple JOIN cpc_lookup ON group_id = class AND cpc_level = 4"""

ASSIGNMENTS_PER_GROUP = """
SELECT subsection_id, group_id, count(*) AS assignments FROM cpc_current
WHERE subsection_id IS NOT NULL AND group_id IS NOT NULL GROUP BY ALL"""

UNLABELLED_OWNER_COUNTS = f"""{DATABASE}
SELECT class_id, class, asg_str, count(*) AS cnts FROM member JOIN owner_link USING (patent_no)
WHERE cpc_level = 3 AND class_id IS NOT NULL AND asg_str IS NOT NULL GROUP BY ALL"""

LARGEST_GROUPS = f"""
SELECT *, CAST(row_number() OVER (
    PARTITION BY subsection_id ORDER BY assignments DESC, group_id) AS INTEGER) AS position
FROM ({ASSIGNMENTS_PER_GROUP}) QUALIFY position <= 5"""

LINKS_BESIDE_PLACES = f"""{DATABASE}
SELECT inventor_link.*, id, city, state, country
FROM inventor_link LEFT JOIN place ON id = location_id"""

LATEST_INVENTOR_LINKS = f"""{DATABASE}
SELECT inv_str, pid, grant_date, location_id FROM inventor_link JOIN master USING (patent_no)
WHERE inv_str IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY inv_str ORDER BY grant_date DESC, pid, location_id NULLS LAST) = 1"""

ADDRESSES_BESIDE_PLACES = """
SELECT r.id AS rawlocation_id, location_id, r.city AS city_x, r.state AS state_x,
       r.country AS country_x, p.city AS city_y, p.state AS state_y, p.country AS country_y,
       latitude, longitude
FROM rawlocation r JOIN place p ON p.id = location_id"""
