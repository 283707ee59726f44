"""Tests for the conversation prefix trie. All chat turns in this file are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from grantmill.llm import conversation_trie, queries
from grantmill.llm.conversation_trie import build_prefix_trie
from grantmill.llm.trie_forest import grow_forest
from grantmill.operators.rows import create_local_df
from tests.llm.corpora import random_text, read_sample_rows
from tests.support import assert_same_rows, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_trie(conversations):
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        conv_ids, child_rows = members[node], children[node]
        terminal_ids = ",".join(
            str(n) for n in conv_ids if len(conversations[n]) == len(node)
        )
        saved_bytes = (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
        rows[node] = (
            *(
                conv_ids[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(conv_ids),
                len(child_rows),
            ),
            max(sum(child[5] for child in child_rows), 1),
            saved_bytes + sum(child[6] for child in child_rows),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        children[node[:-1]].append(rows[node])
    return list(rows.values())


def run_prefix_trie(spark, conversations, **options):
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids = create_local_df(spark, [(n,) for n in conversations], "conv_id long")
    return build_prefix_trie(
        create_local_df(spark, rows[::-1], TURNS_SCHEMA), ids, **options
    )


@pytest.mark.parametrize("block_rows", [5, 8192])
def test_shared_prefixes_across_blocks(spark, as_on_a_cluster, block_rows):
    rng = random.Random(block_rows)
    turns = [
        ("user", "hi"),
        ("user", "hi"),
        ("user", "hi"),
        ("bot", "hi"),
        ("bot", "héllo"),
    ]
    ids = rng.sample(range(-50, 2000), 400)
    conversations = {n: rng.choices(turns, k=rng.randint(0, 7)) for n in ids}
    trie = run_prefix_trie(spark, conversations, block_rows=block_rows)
    assert_same_rows(
        collect_rows(queries.describe_prefixes(trie)), brute_force_trie(conversations)
    )

    traversal = [
        conversations[n]
        for _, n in sorted(collect_rows(trie.ends.select("position", "conv_id")))
    ]
    new_prefix_count = sum(
        previous[:depth] != current[:depth]
        for previous, current in zip([[], *traversal], traversal)
        for depth in range(len(current) + 1)
    )
    assert new_prefix_count == trie.nodes.count() - 1


def test_skewed_node_is_split_across_tasks(spark, monkeypatch):
    def grow_forest_with_row_limit(block):
        if len(block) > 100:
            raise MemoryError
        return grow_forest(block)

    monkeypatch.setattr(conversation_trie, "grow_forest", grow_forest_with_row_limit)
    monkeypatch.setattr(conversation_trie, "_IDS_PER_PIECE", 64)
    shared_prefix = [("system", "Be brief."), ("user", "Hello")]
    conversations = {
        n: [*shared_prefix, ("bot", f"{n * (n % 3 > 0)}")] for n in range(3000)
    }
    nodes = queries.describe_prefixes(
        run_prefix_trie(spark, conversations, block_rows=48)
    )
    assert_same_rows(collect_rows(nodes), brute_force_trie(conversations))


def test_long_conversations_are_split_into_depth_bands(spark, monkeypatch):
    def grow_forest_with_depth_limit(block):
        if max(map(len, block["sizes"].to_pylist())) > 3 + 1:
            raise MemoryError
        return grow_forest(block)

    monkeypatch.setattr(conversation_trie, "grow_forest", grow_forest_with_depth_limit)
    rng = random.Random(8)
    turns = [("user", "hi"), ("bot", "héllo")]
    paths = [[], turns[:1] * 40, turns * 20]
    # Fork earlier conversations at random depths to cover every way bands start, end and branch.
    for _ in range(300):
        paths.append(rng.choice(paths)[: rng.randint(0, 40)])
        paths[-1] += rng.choices(turns, k=rng.choice([0, 0, 1, 3, 8]))
    conversations = dict(zip(rng.sample(range(-50, 2000), len(paths)), paths))
    nodes = queries.describe_prefixes(
        run_prefix_trie(spark, conversations, band_turns=3)
    )
    assert_same_rows(collect_rows(nodes), brute_force_trie(conversations))


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    long_text = random_text("long", 30_000)
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "user", long_text),
            (2, 7, "user", long_text),
            (2, 5, "", ""),
        ],
        *[(3, 0, "a", "b:c"), (4, 0, "a:b", "c"), (None, 0, "user", "lost")],
        *[(5, 0, "user", "twice"), (5, 0, "user", "twice")],
        *[
            (6, 0, "user", "x"),
            (6, 0, "user", "y"),
            (7, 3, "user", "y"),
            (7, 3, "user", "x"),
        ],
        *((8, turn, "bot", "on") for turn in range(1200)),
        *[(9, None, "bot", "on")] * 512,
    ]
    conversations = {
        **dict.fromkeys([1, 2], [("", ""), ("user", long_text)]),
        **{3: [("a", "b:c")], 4: [("a:b", "c")], 5: [("user", "twice")] * 2},
        **dict.fromkeys([6, 7], [("user", "x"), ("user", "y")]),
        8: [("bot", "on")] * 1200,
        9: [("bot", "on")] * 512,
    }
    conflicting_cols = dict.fromkeys(
        ["path", "rank", "step", "depth", "block"], F.lit("other")
    )
    trie = build_prefix_trie(
        create_local_df(spark, rows, TURNS_SCHEMA).withColumns(conflicting_cols)
    )
    assert_same_rows(
        collect_rows(queries.describe_prefixes(trie)), brute_force_trie(conversations)
    )


@pytest.mark.parametrize("conversations", [{}, {4: []}])
def test_no_turns(spark, conversations):
    nodes = queries.describe_prefixes(run_prefix_trie(spark, conversations))
    assert_same_rows(collect_rows(nodes), brute_force_trie(conversations))


def test_query_matches_brute_force(spark, sample_dir):
    conversations = defaultdict(list)
    for n, _, *turn in sorted(
        read_sample_rows(sample_dir, "conversations", *TURNS_SCHEMA.split()[::2])
    ):
        conversations[n].append(tuple(turn))
    nodes = queries.conversation_prefixes(spark, sample_dir)
    assert_same_rows(collect_rows(nodes), brute_force_trie(conversations))
    assert {dtype for _, dtype in nodes.dtypes[:-1]} == {"bigint"}
