import random
from collections import Counter
from itertools import combinations

import pytest

from grantmill.graph import class_networks, inventors, sql
from grantmill.graph.components import connected_components
from grantmill.graph.export import export_graph
from grantmill.graph.pagerank import pagerank
from grantmill.graph.spanning import maximum_spanning_forest
from grantmill.graph.traversal import compute_shortest_distances
from grantmill.operators.rows import create_local_df
from grantmill.plans.sql import FACTS
from tests.support import assert_same_rows, collect_rows, sql_rows

REFERENCE_SQL = {
    class_networks.class_cooccurrence: sql.CLASS_COOCCURRENCE,
    class_networks.class_proximity: sql.CLASS_PROXIMITY,
    inventors.coinventor_network: sql.COINVENTOR_NETWORK,
}


def union_groups(groups, a, b):
    """Merge the groups containing ``a`` and ``b``; return True if they were disjoint."""
    group_a = groups.setdefault(a, {a})
    group_b = groups.setdefault(b, {b})
    if group_a is group_b:
        return False
    group_a |= group_b
    groups.update(dict.fromkeys(group_b, group_a))
    return True


def reference_components(edges):
    groups = {}
    for a, b in edges:
        union_groups(groups, a, b)
    return [(node, min(group), len(group)) for node, group in groups.items()]


def reference_spanning_forest(edges):
    groups = {}
    sorted_edges = sorted(edges, key=lambda edge: (-edge[2], edge[0], edge[1]))
    return [edge[:3] for edge in sorted_edges if union_groups(groups, *edge[:2])]


def modularity(edges, community):
    num_internal_edges = sum(community[a] == community[b] for a, b in edges)
    volumes = Counter(community[node] for edge in edges for node in edge)
    return num_internal_edges / len(edges) - sum(
        (v / 2 / len(edges)) ** 2 for v in volumes.values()
    )


@pytest.mark.parametrize("network", REFERENCE_SQL)
def test_network_matches_sql(agrees_with_sql, network):
    agrees_with_sql(network, REFERENCE_SQL[network])


def test_pagerank_when_iterations_exceed_graph_depth(spark):
    edges = [(1, 2), (1, 3), (2, 3), (4, 3)]
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(range(1, 5), 0.25)
    for _ in range(6):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contribs = {
            n: sum(scores[a] / out_degree[a] for a, b in edges if b == n)
            for n in scores
        }
        scores = {
            node: 0.4 / 4 + 0.6 * (dangling_mass / 4 + contribs[node])
            for node in scores
        }
    ranks_df = pagerank(
        create_local_df(spark, edges, "a int, b int"), iterations=6, damping=0.6
    )
    assert_same_rows(collect_rows(ranks_df), scores.items())


def test_shortest_distances_on_long_cycle_with_shortcut(spark):
    edges = [(i, (i + 1) % 14) for i in range(14)] + [(0, 5), (20, 0)]
    sources_df = create_local_df(spark, [(0,), (0,), (30,)], "node int")
    distances_df = compute_shortest_distances(
        sources_df, create_local_df(spark, edges, "a int, b int")
    )
    assert_same_rows(
        collect_rows(distances_df),
        [(30, 0)] + [(i, i if i < 5 else i - 4) for i in range(14)],
    )


def test_coinventor_components(spark, on_every_release):
    edges_sql = (
        "SELECT x.inventor_id, y.inventor_id FROM team x JOIN team y USING (patent_no)"
    )

    def check(tables_dir):
        expected = reference_components(sql_rows(FACTS + edges_sql, tables_dir))
        assert_same_rows(
            collect_rows(inventors.coinventor_components(spark, tables_dir)), expected
        )

    on_every_release(check)


def test_connected_components_with_graph_split_across_tasks(
    spark, as_on_a_cluster, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    chain = random.Random(4).sample(range(200), 200)
    star = [(500, leaf) for leaf in range(300, 400)]
    edges = [*zip(chain, chain[1:]), *star, (600, 600), (701, 700), (700, 701)]
    expected = reference_components(edges)
    nodes_df = create_local_df(spark, [row[:1] for row in expected], "node int")
    components_df = connected_components(
        nodes_df, create_local_df(spark, edges, "a int, b int"), 1
    )
    assert_same_rows(collect_rows(components_df), expected)


def test_class_backbone(spark, on_every_release):
    def check(tables_dir):
        expected = reference_spanning_forest(
            sql_rows(sql.CLASS_COOCCURRENCE, tables_dir)
        )
        assert_same_rows(
            collect_rows(class_networks.class_backbone(spark, tables_dir)), expected
        )

    on_every_release(check)


def test_spanning_forest_with_multilevel_merge(spark, configure):
    configure({"spark.sql.shuffle.partitions": "40"})
    rng = random.Random(5)
    edges = [
        (a, b, rng.randrange(4))
        for a, b in combinations(range(60), 2)
        if a % 3 == b % 3
    ]
    forest_df = maximum_spanning_forest(
        create_local_df(spark, edges, "a int, b int, n int"), "n"
    )
    assert_same_rows(collect_rows(forest_df), reference_spanning_forest(edges))


def test_graph_export(spark, agrees_with_sql, hand_made_dir, messy_dir, tmp_path):
    agrees_with_sql(export_graph, sql.GRAPH_NODES)
    export_graph(spark, messy_dir, str(tmp_path))
    nodes = {
        row[2]: row
        for row in collect_rows(export_graph(spark, hand_made_dir, str(tmp_path)))
    }
    edges = collect_rows(spark.read.parquet(f"{tmp_path}/edges.parquet"))
    assert len(edges) == sum(row[3] for row in nodes.values()) > 0
    assert all(
        (nodes[a][0], nodes[b][0]) == ("patent", edge_type) for a, b, edge_type in edges
    )
