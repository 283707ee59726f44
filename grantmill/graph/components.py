"""Connected components by iterative graph contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.graph.labels import (
    apply_merges,
    label_groups_by_min_node,
    relabel_endpoints,
)
from grantmill.sources.staging import Scratch, stage


def connected_components(
    nodes: DataFrame, edges: DataFrame, batches_per_chunk: int = 100
) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node in it) and ``component_size``.

    ``nodes`` has one column of unique nodes; ``edges`` has two columns and is undirected.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        node_labels = apply_merges(
            nodes.toDF("node"), contract_graph(edges, scratch, batches_per_chunk)
        )
        return stage(label_groups_by_min_node(node_labels, "component"), "components")


def contract_graph(
    edges: DataFrame,
    scratch: Scratch,
    batches_per_chunk: int = 100,
    count: int | None = None,
) -> list[DataFrame]:
    """Contract each component to a single label and return the merges for ``apply_merges``.

    Each iteration ranks the nodes in a new pseudo-random order and merges every node into the
    lowest-ranked of itself and its neighbours. This removes a constant fraction of the nodes
    regardless of topology, so even a long chain takes a logarithmic number of iterations, each on
    a smaller graph.

    To reduce iterations, each task first applies path compression to its own partition, processing
    at most ``batches_per_chunk`` Arrow batches at a time. When the edge ``count`` is known, as it
    is after the first iteration, partitions are coalesced to about that many batches each.
    """
    rows_per_batch = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    current_edges, merges = edges.toDF("a", "b"), []
    while True:
        non_loop_edges = current_edges.filter(F.col("a") != F.col("b"))
        unique_edges = (
            non_loop_edges.select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )
        if count and rows_per_batch > 0:
            unique_edges = unique_edges.coalesce(
                math.ceil(count / (batches_per_chunk * rows_per_batch))
            )
        stars = _build_local_stars(unique_edges, len(merges), batches_per_chunk)
        stars, count = scratch.stage_measured(stars, "stars", F.count("*"))
        if not count:
            return merges
        representatives = stars.groupBy("a").agg(F.min(F.struct("rank", "b"))["b"])
        merges.append(scratch.stage(representatives.toDF("node", "label"), "merge"))
        current_edges = relabel_endpoints(stars.select("a", "b"), merges[-1])


def _build_local_stars(
    edges: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    """Link each node ``a`` directly to ``b``, the lowest-ranked node reachable within its chunk."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[codes] = np.concatenate([table["rank_a"], table["rank_b"]])
            rank_order = np.argsort(ranks)
            a, b = np.split(np.argsort(rank_order)[codes], 2)

            root = np.arange(len(ranks))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(rank_order)
            yield pa.record_batch(
                {"a": nodes, "b": nodes.take(root), "rank": ranks[rank_order][root]}
            )

    ranked_edges = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    schema = ranked_edges.select("a", "b", F.col("rank_b").alias("rank")).schema
    return ranked_edges.mapInArrow(to_stars, schema)
