"""Tests for main paths, patent thickets, hotspots and text similarity search on synthetic data."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from grantmill.analytics import sql as analytics_sql
from grantmill.analytics.hotspots import invention_hotspots
from grantmill.graph import sql as graph_sql
from grantmill.graph.main_path import compute_search_path_weights
from grantmill.graph.thickets import patent_thickets
from grantmill.operators.nearby import find_pairs_within_distance
from grantmill.operators.rows import create_local_df
from grantmill.sources.staging import Scratch
from tests.releases import records, write_tables
from tests.support import assert_same_rows, collect_rows, sql_rows


def test_search_path_weights_when_path_count_overflows_double(spark):
    # 1100 layers of two nodes, each layer fully connected to the previous one.
    endpoints = [
        (later, later - later % 2 - step) for later in range(2, 2200) for step in (1, 2)
    ]
    edges = [(*pair, -sum(pair)) for pair in endpoints]
    edges_df = create_local_df(spark, edges, "later long, earlier long, name long")
    weighted_df = compute_search_path_weights(edges_df, 1101).select(
        *edges_df.columns, "share", "on_main_path"
    )
    expected = [(*edge, 0.25, edge[0] % 2 == edge[1] % 2 == 1) for edge in edges]
    assert_same_rows(collect_rows(weighted_df), expected)


def test_edges_are_not_restaged_for_every_block(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "grantmill.sources.staging.run_folder", lambda spark: str(tmp_path)
    )
    monkeypatch.setattr(Scratch, "__exit__", lambda *args: None)
    edges = [
        (node, node - step, 3 * node + step)
        for node in range(3, 320)
        for step in (1, 2, 3)
    ]
    compute_search_path_weights(
        create_local_df(spark, edges, "later long, earlier long, name long"), 40
    )
    num_staged_rows = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*.parquet")
    )
    assert len(edges) < num_staged_rows < 7 * len(edges)


def test_main_path_continues_as_edge_weights_decrease(spark, monkeypatch):
    monkeypatch.setattr("grantmill.graph.main_path._FIRST_LOG_BAND", 0.5)
    # A binary tree in which each edge has half the weight of its parent edge.
    edges = [(node, node // 2, node) for node in range(1, 64)]
    weighted_df = compute_search_path_weights(
        create_local_df(spark, edges, "later long, earlier long, name long")
    )
    main_path_df = weighted_df.filter("on_main_path").select("later", "share")
    assert_same_rows(
        collect_rows(main_path_df), [(2**depth, 0.5**depth) for depth in range(6)]
    )


def test_thickets(agrees_with_sql):
    agrees_with_sql(patent_thickets, graph_sql.PATENT_THICKETS)


def test_hotspots(agrees_with_sql):
    agrees_with_sql(invention_hotspots, analytics_sql.INVENTION_HOTSPOTS)


def test_finds_nearby_pairs_across_antimeridian_and_pole(spark):
    rng = random.Random(0)
    coords = [(rng.uniform(89.2, 90), rng.uniform(-180, 180)) for _ in range(60)]
    coords += [
        (rng.uniform(-1, 1), rng.uniform(179.5, 180) * (-1) ** n) for n in range(60)
    ]

    def haversine_km(p1, p2):
        lat1, lat2, dlon = map(math.radians, (p1[0], p2[0], p1[1] - p2[1]))
        hav = (
            math.sin((lat1 - lat2) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin(dlon / 2) ** 2
        )
        return 2 * 6371 * math.asin(math.sqrt(hav))

    points = list(enumerate(coords))
    points_df = create_local_df(
        spark, [(n, *coord) for n, coord in points], "n long, y double, x double"
    )
    expected = [
        (a, b) for a, p1 in points for b, p2 in points if haversine_km(p1, p2) <= 50
    ]
    assert_same_rows(collect_rows(find_pairs_within_distance(points_df, 50)), expected)


def assert_approximates_top_k(actual, tables_dir, min_score_ratio):
    exact = sql_rows(
        f"FROM ({analytics_sql.WORDING_MATCHES}) WHERE position <= 40", tables_dir
    )
    cosines = {(patent, prior): cosine for patent, _, prior, cosine in exact}
    assert {row[0] for row in actual} == {row[0] for row in exact}
    assert sum(row[3] for row in actual) >= min_score_ratio * sum(
        row[3] for row in exact if row[1] <= 5
    )
    cutoff_scores = {patent: cosine for patent, rank, _, cosine in exact if rank == 40}
    match_counts = Counter()
    for patent, rank, prior, cosine in sorted(
        actual, key=lambda row: (-row[3], row[2])
    ):
        match_counts[patent] += 1
        assert rank == match_counts[patent] <= 5
        if (patent, prior) in cosines:
            assert cosine == pytest.approx(cosines.pop((patent, prior)), abs=1e-12)
        else:
            assert 0 < cosine <= cutoff_scores[patent] + 1e-12
