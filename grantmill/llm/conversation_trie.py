"""Build a prefix trie of conversation turns and compute the bytes saved by sharing prefixes.

1. Each conversation is reduced to a ``path`` of turn digests, so no text is shuffled.
2. The paths are sorted and split into blocks. Each task builds the forest for one block; see
   ``trie_forest``. Nodes that cross a block boundary stay open and are collapsed to one row each.
3. Open nodes from many blocks are merged into a wider block, until one block covers all paths.

Only a node's aggregates are passed up, so no task loads all members or all children of a hot node.
No task loads all turns of a very long conversation either; see ``trie_bands``.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.llm.batches import CHUNK_ROWS
from grantmill.llm.corpus import workspace
from grantmill.llm.trie_bands import (
    split_into_bands,
    aggregate_paths,
    to_global_nodes,
    get_continuation_bands,
    short_digest,
    with_descendant_counts,
)
from grantmill.llm.trie_forest import FOREST_SCHEMA, grow_forest
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.ordering import with_global_index
from grantmill.operators.rows import distinct_non_null, union_all, drop_nulls
from grantmill.session import task_count
from grantmill.sources.staging import Scratch, Store, stage

# Maximum number of blocks whose open nodes are merged into one block at the next level.
_FAN_IN = 256
_IDS_PER_PIECE = 4096

_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"]


class PrefixTrie(NamedTuple):
    """The nodes of the trie and the terminal branch of each conversation.

    ``nodes`` has one row per distinct prefix of turns, including the empty one at ``depth`` 0:

    - ``conv_id``: the lowest id among its ``n_convs`` members, the conversations with this prefix.
      ``parent_conv_id`` is the parent's, or null for the root. Id and depth identify a node.
    - ``n_children`` and ``n_leaves``: its child count and its subtree's leaf count (1 for a leaf).
    - ``saved_bytes``: the UTF-8 bytes of text saved by storing each node of its subtree only once.
    - ``n_ends``: the number of members that end at this node.
    - ``branch``: the key of its non-branching chain. Members end only at a chain's deepest node.

    ``ends`` has each ``conv_id``, its terminal ``branch``, and its ``position`` in a traversal of
    the trie. Processing conversations in that order reuses every shared prefix of up to
    ``band_turns`` turns; those that share a longer prefix are ordered by ``conv_id``.
    """

    nodes: DataFrame
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """Compute ``ends_sha256`` of the sorted, comma-separated ids that end on each ``branch``.

        The id list is built in parallel chunks. Hashing is sequential, so the chunks of a branch
        are then streamed through a single task, which keeps one batch in memory at a time.
        """
        chunk_id = F.expr(f"position div {_IDS_PER_PIECE}").alias("piece")
        ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
        chunks = self.ends.groupBy("branch", chunk_id).agg(
            F.array_join(ids, ",").alias("ids")
        )
        sorted_chunks = chunks.repartition("branch").sortWithinPartitions(
            "branch", "piece"
        )
        return sorted_chunks.mapInArrow(
            _digest_chunks, "branch binary, ends_sha256 string"
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_rows: int = 8192,
    band_turns: int = 256,
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are compared by a 128-bit digest of role and full text, with null treated as empty. They
    are ordered by ``turn``, nulls first, and then by digest. Duplicate rows count as separate
    turns. Rows with a null ``conv_id`` and extra columns are ignored. A ``conv_id`` found only in
    ``conversations`` has no turns and ends at the root. Without conversations there is no root.

    Conversations may have any length. A row holds up to ``band_turns`` turns of 20 bytes each, and
    a task up to ``block_rows`` rows. Neither setting affects the resulting nodes.
    """
    if block_rows < 2 or band_turns < 1:
        raise ValueError("block_rows must be at least 2, and band_turns at least 1")
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    steps = drop_nulls(turns, "conv_id").select(conv_id, _turn_struct().alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            distinct_non_null(conversations, conv_id), allowMissingColumns=True
        )

    with workspace(turns.sparkSession, "trie") as scratch:
        steps = scratch.stage(steps, "steps")
        non_null_steps = drop_nulls(steps, "step")
        long_convs = count_by_key(non_null_steps, ["conv_id"], "turns").filter(
            F.col("turns") >= band_turns
        )
        long_convs, long_count = scratch.stage_measured(
            long_convs.drop("turns"), "long", F.count("*")
        )
        if not long_count:
            return _build_trie_from_paths(
                aggregate_paths(steps, "conv_id"), block_rows, scratch, stage
            )

        def build_band_nodes(bands: DataFrame) -> DataFrame:
            return _build_trie_from_paths(
                get_continuation_bands(bands), block_rows, scratch, scratch.stage
            ).nodes

        bands = split_into_bands(
            skew_join(non_null_steps, long_convs, "conv_id"), band_turns, scratch
        )
        bands = scratch.stage(
            with_descendant_counts(bands, build_band_nodes(bands)), "bands"
        )
        deep_nodes = stage(to_global_nodes(build_band_nodes(bands), bands), "nodes")

        short_paths = aggregate_paths(
            skew_join(steps, long_convs, "conv_id", "left_anti"), "conv_id"
        )
        paths = short_paths.unionByName(
            bands.filter("above = 0"), allowMissingColumns=True
        )
        nodes, ends = _build_trie_from_paths(
            paths.drop("above", "entry"), block_rows, scratch, stage
        )
        return PrefixTrie(nodes.unionByName(deep_nodes), ends)


def _turn_struct() -> Column:
    """Build a struct of ``turn``, the ``digest`` of role and text, and the text's byte ``size``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = short_digest(F.concat_ws(":", F.octet_length(role), role, text))
    return F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size"))


def _build_trie_from_paths(
    paths: DataFrame, block_rows: int, scratch: Scratch, store: Store
) -> PrefixTrie:
    ranked = with_global_index(paths, ["path", "conv_id"], "rank", store)
    branches = store(
        _resolve_parents(
            _close_branches_by_level(ranked.drop("end"), block_rows, scratch)
        ),
        "branches",
    )
    ends = ranked.select("conv_id", "end", "rank").toDF("conv_id", "branch", "position")
    return PrefixTrie(_expand_branches(branches), ends)


def _close_branches_by_level(
    ranked: DataFrame, block_rows: int, scratch: Scratch
) -> list[DataFrame]:
    """Return the branches closed at each merge level, starting with the narrowest blocks."""
    path_count = ranked.count()
    width = min(block_rows, max(2, path_count // task_count(ranked.sparkSession)))
    open_entries, closed_branches = ranked, []
    while True:
        blocks = open_entries.withColumn("block", F.expr(f"rank div {width}"))
        if width < path_count:
            blocks = blocks.unionByName(
                _get_block_boundaries(ranked, width), allowMissingColumns=True
            )
        forests = blocks.groupBy("block").applyInArrow(grow_forest, FOREST_SCHEMA)
        forests = scratch.stage(forests, "forests")
        closed_branches.append(forests.filter(F.isnotnull("branch")))
        if width >= path_count:
            return closed_branches
        open_entries = forests.filter(F.isnull("branch"))
        width = width * min(block_rows, _FAN_IN)


def _get_block_boundaries(ranked: DataFrame, width: int) -> DataFrame:
    """Return the paths just before and after each ``block``, to detect nodes that span blocks."""
    block_offset = F.when(F.col("rank") % width == 0, -1).when(
        F.col("rank") % width == width - 1, 1
    )
    adjacent_block = F.expr(f"rank div {width}") + block_offset
    return drop_nulls(
        ranked.select(adjacent_block.alias("block"), "rank", "path", "sizes"), "block"
    )


def _resolve_parents(levels: list[DataFrame]) -> DataFrame:
    """Union all branches, looking up ``parent_conv_id`` where the parent closed at a later level."""
    columns = [*_NODE, "n_ends", "branch", "savings"]
    branches = union_all(levels)
    if len(levels) == 1:
        return branches.select(*columns)
    parents = (
        union_all(levels[1:])
        .select("branch", "conv_id")
        .toDF("parent", "parent_conv_id")
    )
    resolved = skew_join(branches.drop("parent_conv_id"), parents, "parent")
    return branches.filter(F.isnull("parent")).unionByName(resolved).select(*columns)


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Explode each branch into one row per node, from its deepest node upwards."""
    nodes = branches.select("*", F.posexplode("savings").alias("height", "saved_bytes"))
    at_bottom = F.col("height") == 0
    at_top = F.col("height") == F.size("savings") - 1
    node_columns = {
        "depth": F.col("depth") - F.col("height"),
        "parent_conv_id": F.when(at_top, F.col("parent_conv_id")).otherwise(
            F.col("conv_id")
        ),
        "n_children": F.when(at_bottom, F.col("n_children")).otherwise(1),
        "n_ends": F.when(at_bottom, F.col("n_ends")).otherwise(0),
    }
    return nodes.withColumns(node_columns).select(
        *_NODE, "saved_bytes", "n_ends", "branch"
    )


def _digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_branch(branch: bytes, chunks: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            hasher.update(f",{chunk['ids']}".encode())
        return {"branch": branch, "ends_sha256": hasher.hexdigest()}

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        hash_branch(*group) for group in groupby(rows, lambda row: row["branch"])
    )
    while output_rows := list(islice(digests, CHUNK_ROWS)):
        yield pa.RecordBatch.from_pylist(output_rows)
