"""Brute-force reference queries (DuckDB dialect) for independently checking the graph outputs."""

from grantmill.plans.sql import FACTS, normalize_number_sql

CITATION_NODE_IDS = f"""
SELECT patent_no, row_number() OVER (ORDER BY patent_no) - 1 AS node_id
FROM (SELECT {normalize_number_sql("patent_id")} AS patent_no FROM uspatentcitation
      UNION SELECT {normalize_number_sql("citation_id")} FROM uspatentcitation)
WHERE patent_no IS NOT NULL"""

CLASS_CITATION_FLOWS = f"""{FACTS}
SELECT x.class AS citing_class, y.class AS cited_class, count(*) AS citations,
       count(*) / sum(count(*)) OVER (PARTITION BY x.class) AS share
FROM edge JOIN in_group x ON x.patent_no = citing JOIN in_group y ON y.patent_no = cited
GROUP BY x.class, y.class"""

ASSIGNEE_CITATION_FLOWS = f"""{FACTS}
SELECT x.assignee_id AS citing_assignee, y.assignee_id AS cited_assignee, count(*) AS citations,
       count(*) / sum(count(*)) OVER (PARTITION BY x.assignee_id) AS share,
       x.assignee_id = y.assignee_id AS is_self
FROM edge JOIN owned x ON x.patent_no = citing JOIN owned y ON y.patent_no = cited
GROUP BY x.assignee_id, y.assignee_id"""

_PAGERANK_UPDATES = "".join(
    f""",
rank{i + 1} AS MATERIALIZED (
    SELECT patent_no, degree, n, 0.15 / n + 0.85 * (
        coalesce(received, 0) + (SELECT coalesce(sum(score), 0) FROM rank{i} WHERE degree = 0) / n
    ) AS score
    FROM rank0 LEFT JOIN (
        SELECT cited AS patent_no, sum(score / degree) AS received
        FROM edge JOIN rank{i} ON patent_no = citing GROUP BY cited) USING (patent_no))"""
    for i in range(20)
)

CITATION_PAGERANK = f"""{FACTS},
rank0 AS MATERIALIZED (
    SELECT patent_no, sum(cites) AS degree, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM (SELECT citing AS patent_no, 1 AS cites FROM edge UNION ALL SELECT cited, 0 FROM edge)
    GROUP BY patent_no){_PAGERANK_UPDATES}
SELECT patent_no, score FROM rank20"""

PRIOR_ART_GENERATIONS = f"""{FACTS},
reached(patent_no, generation) USING KEY (patent_no) AS (
    SELECT patent_no, 0 FROM owned WHERE assignee_id = (
        SELECT assignee_id FROM owned GROUP BY ALL ORDER BY count(*) DESC, assignee_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT cited, generation + 1 FROM reached JOIN edge ON citing = patent_no
    WHERE cited NOT IN (SELECT patent_no FROM recurring.reached))
SELECT * FROM reached"""


def _class_overlap_sql(members_sql: str, count_alias: str, ratio_alias: str) -> str:
    return f"""{FACTS},
sized AS (SELECT *, count(*) OVER (PARTITION BY class) AS size FROM ({members_sql}))
SELECT x.class AS class_a, y.class AS class_b, count(*) AS {count_alias},
       count(*) / (x.size + y.size - count(*)) AS {ratio_alias}
FROM sized x JOIN sized y ON x.patent_no = y.patent_no AND x.class < y.class
GROUP BY x.class, y.class, x.size, y.size"""


CLASS_COOCCURRENCE = _class_overlap_sql("SELECT * FROM in_group", "patents", "jaccard")

CLASS_PROXIMITY = _class_overlap_sql(
    "SELECT DISTINCT cited AS patent_no, class FROM edge JOIN in_group ON patent_no = citing",
    "shared",
    "proximity",
)

COINVENTOR_NETWORK = f"""{FACTS},
sized AS (SELECT *, count(*) OVER (PARTITION BY patent_no) AS size FROM team)
SELECT x.inventor_id AS inventor_a, y.inventor_id AS inventor_b, count(*) AS patents,
       sum(1 / (x.size - 1)) AS strength
FROM sized x JOIN sized y ON x.patent_no = y.patent_no AND x.inventor_id < y.inventor_id
GROUP BY ALL"""

GRAPH_NODES = f"""{FACTS},
node AS (
    SELECT * FROM (
        SELECT 'patent' AS kind, patent_no AS node_key FROM record
        UNION SELECT 'assignee', asg_str FROM organization
        UNION SELECT 'inventor', inv_str FROM person
        UNION SELECT 'cpc' || cpc_level, class FROM cpc_lookup WHERE cpc_level IN (3, 4))
    WHERE node_key IS NOT NULL),
link AS (
    SELECT * FROM (
        SELECT citing AS source, 'patent' AS kind, cited AS node_key
        FROM citation WHERE citing <> cited
        UNION SELECT patent_no, 'assignee', asg_str FROM owner_link
        UNION SELECT patent_no, 'inventor', inv_str FROM inventor_link
        UNION SELECT patent_no, 'cpc' || cpc_level, class FROM code)
    JOIN node USING (kind, node_key) WHERE source IN (SELECT patent_no FROM record))
SELECT kind, node_key, row_number() OVER (ORDER BY kind, node_key) - 1 AS node_id,
       (SELECT count(*) FROM link WHERE node.kind = 'patent' AND source = node.node_key)
           AS out_edges,
       (SELECT count(*) FROM link WHERE link.kind = node.kind AND link.node_key = node.node_key)
           AS in_edges
FROM node"""


def _path_counts_cte(name: str, start: str, end: str) -> str:
    """Build CTEs that count the backward-citation paths to each patent from the ``start`` side."""
    return f"""
{name}_by_length(patent_no, chains) AS (
    SELECT DISTINCT {start}, 1::DOUBLE FROM backward
    WHERE {start} NOT IN (SELECT {end} FROM backward)
    UNION ALL
    SELECT {end}, sum(chains) FROM {name}_by_length JOIN backward ON {start} = patent_no
    GROUP BY ALL),
{name} AS (SELECT patent_no AS {start}, sum(chains) AS {name} FROM {name}_by_length GROUP BY ALL)"""


def _heaviest_edge_cte(start: str, end: str) -> str:
    return f"""
best_from_{start} AS MATERIALIZED (
    SELECT {start}, min({end}) AS {end}
    FROM (FROM weighed QUALIFY chains >= max(chains) OVER (PARTITION BY {start}) * (1 - 1e-9))
    GROUP BY ALL),
path_from_{start} AS (
    FROM heaviest
    UNION ALL SELECT step.citing, step.cited
    FROM path_from_{start} so_far JOIN best_from_{start} step ON step.{start} = so_far.{end})"""


CITATION_MAIN_PATH = f"""{FACTS},
backward AS MATERIALIZED (
    SELECT citing, cited
    FROM edge JOIN one_patent x ON x.patent_no = citing JOIN one_patent y ON y.patent_no = cited
    WHERE y.grant_date <> '' AND y.grant_date < x.grant_date),
{_path_counts_cte("above", "citing", "cited")},
{_path_counts_cte("below", "cited", "citing")},
weighed AS MATERIALIZED (
    SELECT citing, cited, above * below AS chains
    FROM backward JOIN above USING (citing) JOIN below USING (cited)),
heaviest AS (
    SELECT citing, cited FROM weighed QUALIFY chains >= max(chains) OVER () * (1 - 1e-9)
    ORDER BY citing, cited LIMIT 1),
{_heaviest_edge_cte("citing", "cited")},
{_heaviest_edge_cte("cited", "citing")}
SELECT citing AS citing_no, cited AS cited_no,
       chains / (SELECT sum(chains) FROM weighed WHERE citing NOT IN (SELECT cited FROM backward))
           AS share,
       (citing, cited) IN (FROM path_from_citing UNION FROM path_from_cited) AS on_main_path
FROM weighed"""

PATENT_THICKETS = f"""{FACTS},
held AS (SELECT * FROM owned JOIN in_subsection USING (patent_no)),
cites AS (
    SELECT x.class, x.assignee_id AS a, y.assignee_id AS b
    FROM edge JOIN held x ON x.patent_no = citing JOIN held y ON y.patent_no = cited
    WHERE x.class = y.class AND a <> b),
rival AS (SELECT class, a, b FROM cites INTERSECT SELECT class, b, a FROM cites),
triples AS (
    SELECT x.class, x.a, count(*) AS triples
    FROM rival x JOIN rival y ON y.class = x.class AND y.a = x.a AND x.b < y.b
    JOIN rival z ON z.class = x.class AND z.a = x.b AND z.b = y.b GROUP BY ALL)
SELECT class, a AS assignee_id, count(*) AS rivals, coalesce(min(triples), 0) AS triples
FROM rival LEFT JOIN triples USING (class, a) GROUP BY class, a"""
