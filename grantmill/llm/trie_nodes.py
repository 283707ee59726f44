"""Assign collision-free trie node ids for a vocabulary too large for a single task.

In sorted order, the words under a node are contiguous, so each block of consecutive words can
assign ids locally. A node shared by two blocks lies on the first or last word of each. These
boundary words form a much smaller vocabulary, which is processed first, recursively, and passes its
ids down to the blocks. The work is linear in the number of characters, regardless of word length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.llm.batches import to_list_array, concat_ranges
from grantmill.operators.ordering import with_global_index
from grantmill.session import task_count
from grantmill.sources.staging import Scratch

# Node id of the empty prefix.
ROOT = 0

_NUMBERED_WORDS_SCHEMA = "rank long, id long, spelling string, nodes array<long>"


def shared_prefix_nodes(
    words: DataFrame, n_words: int, max_length: int, block_words: int, scratch: Scratch
) -> DataFrame:
    """Return each word's ``id`` and the ``nodes`` of the prefixes it shares with another word.

    ``words`` must have ``n_words`` rows, each with an ``id`` and a distinct ``spelling`` of at most
    ``max_length`` code points. ``nodes[n]`` identifies the prefix of length n, and two prefixes get
    the same id if and only if they are equal. A task holds up to ``block_words`` words at a time.
    """
    if block_words < 4 or n_words * (max_length + 1) >= 2**63:
        raise ValueError(
            "block_words must be at least 4, and node numbers must fit into 63 bits"
        )

    def assign_ids(ranked: DataFrame, block_width: int) -> DataFrame:
        if block_width < n_words:
            is_boundary = (F.col("rank") % block_width).isin(0, block_width - 1)
            boundary_words = assign_ids(
                ranked.filter(is_boundary), block_width * (block_words // 2)
            )
            ranked = ranked.filter(~is_boundary).unionByName(boundary_words)
        blocks = ranked.withColumn("block", F.expr(f"rank div {block_width}")).groupBy(
            "block"
        )
        return blocks.applyInArrow(
            lambda block: _assign_block_node_ids(block, max_length),
            _NUMBERED_WORDS_SCHEMA,
        )

    ranked = with_global_index(
        words.select("id", "spelling"), ["spelling"], "rank", scratch.stage
    )
    unassigned = ranked.withColumn("nodes", F.array().cast("array<long>"))
    block_width = min(block_words, max(4, n_words // task_count(words.sparkSession)))
    return assign_ids(unassigned, block_width).select(
        "id", F.array_prepend("nodes", ROOT).alias("nodes")
    )


def _assign_block_node_ids(block: pa.Table, max_length: int) -> pa.Table:
    """Fill ``nodes`` with the ids of shared non-root nodes, preserving any already assigned.

    A new id is derived from the node's depth and the rank of its first word.
    """
    block = block.sort_by("rank").combine_chunks()
    lengths = pc.utf8_length(block["spelling"]).to_numpy().astype(np.int64)
    code_points = np.frombuffer(
        "".join(block["spelling"].to_pylist()).encode("utf-32-le"), np.uint32
    )
    starts = np.cumsum(lengths) - lengths
    word_idx = np.repeat(np.arange(len(block)), lengths)
    depth = concat_ranges(np.zeros_like(starts), lengths)

    # Once a word diverges from the previous word, each of its characters creates a new node.
    prev_length = np.append(0, lengths[:-1])[word_idx]
    differs = (depth >= prev_length) | (
        code_points != code_points[np.arange(len(word_idx)) - prev_length]
    )
    cumulative_diffs = np.append(0, np.cumsum(differs))
    is_new_node = cumulative_diffs[1:] > cumulative_diffs[starts[word_idx]]

    by_depth = np.argsort(depth, kind="stable")
    node_idx = np.empty(len(word_idx), np.int64)
    node_idx[by_depth] = np.cumsum(is_new_node[by_depth]) - 1
    first_idx = by_depth[is_new_node[by_depth]]
    node_ids = (
        block["rank"].to_numpy()[word_idx[first_idx]] * (max_length + 1)
        + depth[first_idx]
        + 1
    )
    is_shared = np.bincount(node_idx) > 1

    preassigned = node_idx[
        concat_ranges(starts, pc.list_value_length(block["nodes"]).to_numpy())
    ]
    node_ids[preassigned] = pc.list_flatten(block["nodes"]).to_numpy()
    is_shared[preassigned] = True

    shared_mask = is_shared[node_idx]
    nodes = to_list_array(
        node_ids[node_idx[shared_mask]],
        np.bincount(word_idx[shared_mask], minlength=len(block)),
    )
    return block.select(["rank", "id", "spelling"]).append_column("nodes", nodes)
