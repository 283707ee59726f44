"""Brute-force reference queries (DuckDB dialect) used to validate the reports independently."""

from grantmill.plans.sql import FACTS, parse_date_sql, normalize_number_sql

CLASS_OVERVIEW = f"""{FACTS},
placed AS (SELECT * FROM known_code JOIN one_patent USING (patent_no)),
owners AS (
    SELECT cpc_level, class, count(DISTINCT assignee_id) AS assignees
    FROM placed LEFT JOIN owned USING (patent_no) GROUP BY ALL),
people AS (
    SELECT cpc_level, class, count(DISTINCT inventor_id) AS inventors
    FROM placed LEFT JOIN authored USING (patent_no) GROUP BY ALL)
SELECT cpc_level, class, count(*) AS patents, assignees, inventors,
       CAST(sum(citations) AS BIGINT) AS citations
FROM placed JOIN owners USING (cpc_level, class) JOIN people USING (cpc_level, class)
GROUP BY ALL"""

CLASS_YEARLY_TREND = f"""{FACTS},
yearly AS (
    SELECT class, grant_year, count(*) AS patents
    FROM one_patent JOIN in_subsection USING (patent_no) GROUP BY ALL),
years AS (SELECT grant_year, count(*) AS patents FROM one_patent GROUP BY ALL)
SELECT y.class, y.grant_year, y.patents, y.patents / years.patents AS share,
       y.patents / earlier.patents - 1 AS growth
FROM yearly y JOIN years USING (grant_year)
LEFT JOIN yearly earlier ON earlier.class = y.class AND earlier.grant_year = y.grant_year - 1"""

CLASS_YEARLY_TOP_ASSIGNEES = f"""{FACTS},
names AS (
    SELECT asg_str AS assignee_id, arg_min(assignee, asg_id) AS assignee
    FROM organization GROUP BY ALL)
SELECT class, grant_year,
       CAST(row_number() OVER (
           PARTITION BY class, grant_year ORDER BY count(*) DESC, assignee_id) AS INTEGER
       ) AS position,
       assignee_id, assignee, count(*) AS patents
FROM one_patent JOIN in_subsection USING (patent_no) JOIN owned USING (patent_no)
JOIN names USING (assignee_id)
WHERE grant_year IS NOT NULL
GROUP BY class, grant_year, assignee_id, assignee QUALIFY position <= 5"""

COUNTRY_SPECIALIZATION = f"""{FACTS},
origin AS (
    SELECT DISTINCT {normalize_number_sql("patent_id")} AS patent_no, country
    FROM rawinventor JOIN rawlocation ON id = rawlocation_id WHERE sequence = 0 AND country <> ''),
cell AS (
    SELECT class, country, count(*) AS patents
    FROM one_patent JOIN in_subsection USING (patent_no) JOIN origin USING (patent_no) GROUP BY ALL)
SELECT *, (patents / sum(patents) OVER (PARTITION BY country))
          / (sum(patents) OVER (PARTITION BY class) / sum(patents) OVER ()) AS advantage
FROM cell"""

GRANT_LAG_BY_CLASS = f"""{FACTS},
wait AS (
    SELECT patent_no, grant_year,
           max({parse_date_sql("grant_date")} - {parse_date_sql("app_date")}) AS days
    FROM one_patent JOIN filing USING (patent_no) GROUP BY ALL)
SELECT class, grant_year, count(*) AS patents, avg(days) AS mean_days,
       CAST(median(days) AS DOUBLE) AS median_days
FROM wait JOIN in_subsection USING (patent_no) WHERE days >= 0 GROUP BY ALL"""


def _list_agg_sql(column: str, source: str) -> str:
    list_expr = f"list(DISTINCT {column} ORDER BY {column})"
    return f"coalesce((SELECT {list_expr} FROM {source} WHERE patent_no = p.patent_no), [])"


PATENT_PROFILE = f"""{FACTS}
SELECT patent_no, pid, grant_date, title,
       {_list_agg_sql("assignee", "owned JOIN organization ON asg_str = assignee_id")} AS assignees,
       {_list_agg_sql("inventor_id", "authored")} AS inventor_ids,
       {_list_agg_sql("class", "in_group")} AS cpc_groups,
       citations
FROM one_patent p"""

CITATION_IMPACT = f"""{FACTS},
main AS (
    SELECT {normalize_number_sql("patent_id")} AS patent_no, min(subsection_id) AS class
    FROM cpc_current WHERE sequence = 0 GROUP BY ALL)
SELECT patent_no, class, grant_year, citations,
       citations / nullif(avg(citations) OVER cohort, 0) AS impact,
       (rank() OVER (cohort ORDER BY citations) - 1) / count(*) OVER cohort AS share_below
FROM one_patent JOIN main USING (patent_no)
WHERE class IS NOT NULL AND grant_year IS NOT NULL
WINDOW cohort AS (PARTITION BY class, grant_year)"""


def _citation_diversity_sql(focal_col: str, related_col: str, name: str) -> str:
    return f"""{FACTS},
vote AS (
    SELECT *, count(*) OVER (PARTITION BY {focal_col}, class) / count(*) OVER (PARTITION BY {focal_col}) AS part
    FROM edge JOIN in_subsection ON patent_no = {related_col})
SELECT {focal_col} AS patent_no, count(DISTINCT {related_col}) AS {related_col}_patents,
       count(DISTINCT class) AS classes, 1 - avg(part) AS {name}
FROM vote GROUP BY {focal_col}"""


PATENT_GENERALITY = _citation_diversity_sql("cited", "citing", "generality")

PATENT_ORIGINALITY = _citation_diversity_sql("citing", "cited", "originality")

COCITED_PATENTS = f"""{FACTS}
SELECT x.cited AS patent_no,
       CAST(row_number() OVER (PARTITION BY x.cited ORDER BY count(*) DESC, y.cited) AS INTEGER)
           AS position,
       y.cited AS related_no, count(*) AS cocitations
FROM edge x JOIN edge y ON x.citing = y.citing AND x.cited <> y.cited
GROUP BY x.cited, y.cited QUALIFY position <= 5"""

SIMILAR_PATENTS = f"""{FACTS},
sized AS (SELECT *, count(*) OVER (PARTITION BY citing) AS size FROM edge QUALIFY size >= 5)
SELECT x.citing AS patent_a, y.citing AS patent_b, count(*) AS shared,
       count(*) / (x.size + y.size - count(*)) AS jaccard
FROM sized x JOIN sized y ON x.cited = y.cited AND x.citing < y.citing
GROUP BY x.citing, y.citing, x.size, y.size
HAVING 5 * count(*) >= 3 * (x.size + y.size - count(*))"""

ASSIGNEE_PORTFOLIO = f"""{FACTS},
held AS (
    SELECT *, row_number() OVER (PARTITION BY assignee_id ORDER BY citations DESC) AS place
    FROM owned JOIN one_patent USING (patent_no)),
main AS (
    SELECT assignee_id, class AS main_class FROM held JOIN in_subsection USING (patent_no)
    GROUP BY assignee_id, class
    QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY count(*) DESC, class) = 1)
SELECT assignee_id, count(*) AS patents, CAST(sum(citations) AS BIGINT) AS citations,
       count(*) FILTER (held.citations >= place) AS h_index, main_class
FROM held LEFT JOIN main USING (assignee_id) GROUP BY ALL"""

ASSIGNEE_NEXT_CLASSES = f"""{FACTS},
holding AS (SELECT DISTINCT assignee_id, class FROM owned JOIN in_group USING (patent_no)),
link AS (
    SELECT x.class AS held, y.class, count(*) AS patents
    FROM in_group x JOIN in_group y USING (patent_no) GROUP BY ALL),
scored AS (
    SELECT assignee_id, link.class, CAST(sum(patents) AS BIGINT) AS score
    FROM holding JOIN link ON held = holding.class GROUP BY ALL)
SELECT assignee_id,
       CAST(row_number() OVER (PARTITION BY assignee_id ORDER BY score DESC, class) AS INTEGER)
           AS position,
       class, score
FROM scored ANTI JOIN holding USING (assignee_id, class) QUALIFY position <= 5"""

INVENTOR_MOVES = f"""{FACTS},
stop AS (
    SELECT inventor_id, grant_date, pid, min(country) AS to_country
    FROM patent_inventor JOIN one_patent ON patent_no = {normalize_number_sql("patent_id")}
    JOIN place ON id = location_id
    WHERE inventor_id IS NOT NULL AND grant_date IS NOT NULL AND country <> '' GROUP BY ALL),
leg AS (
    SELECT *,
           lag(to_country) OVER (PARTITION BY inventor_id ORDER BY grant_date, pid) AS from_country
    FROM stop)
SELECT from_country, to_country, count(*) AS moves, count(DISTINCT inventor_id) AS inventors
FROM leg WHERE from_country <> to_country GROUP BY ALL"""

EXACT_CLASS_INVENTORS = f"""{FACTS}
SELECT cpc_level, class, count(DISTINCT inventor_id) AS inventors
FROM known_code JOIN authored USING (patent_no) GROUP BY ALL"""

CITATIONS_PER_SUBSECTION = f"""{FACTS}
SELECT class, list(citations) AS citations
FROM one_patent JOIN in_subsection USING (patent_no) GROUP BY ALL"""

PATENT_DISRUPTION = f"""{FACTS},
dated AS (
    SELECT patent_no, grant_year FROM one_patent
    WHERE grant_year IS NOT NULL AND NOT regexp_matches(patent_no, '[DPTH]')),
cites AS (SELECT dated.*, cited FROM dated JOIN edge ON citing = patent_no),
follower AS (
    SELECT own.patent_no, bool_or(own.cited = own.patent_no) AS it,
           bool_or(own.cited <> own.patent_no) AS art
    FROM (SELECT * FROM cites UNION SELECT *, patent_no FROM dated) AS own
    JOIN cites AS later
      ON later.cited = own.cited AND later.grant_year - own.grant_year BETWEEN 1 AND 5
    GROUP BY own.patent_no, later.patent_no)
SELECT patent_no, count(*) FILTER (it AND NOT art) AS cite_patent_only,
       count(*) FILTER (it AND art) AS cite_both, count(*) FILTER (NOT it) AS cite_references_only,
       (cite_patent_only - cite_both) / nullif(count(it), 0) AS disruption
FROM dated LEFT JOIN follower USING (patent_no) GROUP BY patent_no"""

INVENTION_HOTSPOTS = f"""{FACTS},
site AS (
    SELECT id AS site, radians(latitude) AS north, radians(longitude) AS east FROM place
    WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) = 1),
near AS MATERIALIZED (
    SELECT x.site, y.site AS other FROM site x, site y
    WHERE 2 * 6371 * asin(sqrt(least(1, sin((x.north - y.north) / 2) ** 2
        + cos(x.north) * cos(y.north) * sin((x.east - y.east) / 2) ** 2))) <= 50),
held AS MATERIALIZED (
    SELECT DISTINCT class, patent_no, site FROM patent_inventor
    JOIN site ON site = location_id JOIN in_subsection ON patent_no = {normalize_number_sql("patent_id")}),
located AS (SELECT class, count(DISTINCT patent_no) AS located FROM held GROUP BY class),
dense AS MATERIALIZED (
    SELECT spot.class, spot.site FROM (SELECT DISTINCT class, site FROM held) spot
    JOIN located USING (class) JOIN near USING (site)
    JOIN held ON held.class = spot.class AND held.site = other
    GROUP BY spot.class, spot.site, located
    HAVING count(DISTINCT patent_no) >= 5 AND 100 * count(DISTINCT patent_no) >= located),
chained AS (
    SELECT class, site, site AS start FROM dense
    UNION SELECT dense.class, dense.site, start FROM chained JOIN near USING (site)
    JOIN dense ON dense.class = chained.class AND dense.site = other)
SELECT class, hotspot, count(DISTINCT site) AS sites, count(DISTINCT patent_no) AS patents
FROM (SELECT class, site, min(start) AS hotspot FROM chained GROUP BY ALL)
JOIN held USING (class, site) GROUP BY ALL"""

WORDING_MATCHES = f"""{FACTS},
worded AS (
    SELECT patent_no, grant_date, count(*) OVER () AS n,
           regexp_extract_all(concat_ws(' ', title, abstract), '[A-Za-z0-9]+') AS words
    FROM one_patent WHERE grant_date <> ''),
weighted AS (
    SELECT patent_no, grant_date, word,
           count(*) * ln(n / count(*) OVER (PARTITION BY word)) AS weight
    FROM (SELECT * EXCLUDE words, lower(unnest(words)) AS word FROM worded)
    GROUP BY patent_no, grant_date, word, n),
unit AS (
    SELECT *, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY patent_no)) AS part
    FROM weighted WHERE weight > 0),
cosine AS (
    SELECT x.patent_no, y.patent_no AS prior_no, sum(x.part * y.part) AS similarity
    FROM unit x JOIN unit y USING (word) WHERE y.grant_date < x.grant_date GROUP BY ALL)
SELECT patent_no,
       row_number() OVER (PARTITION BY patent_no ORDER BY similarity DESC, prior_no) AS position,
       prior_no, similarity
FROM cosine"""
