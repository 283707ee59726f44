"""Main path analysis of a directed acyclic graph (DAG).

See Hummon and Doreian, "Connectivity in a citation network" (1989), and Batagelj, "Efficient
algorithms for citation network analysis" (2003).

Nodes are numbered from 0 so that every edge points from a ``later`` node to an ``earlier`` one.
Paths are traversed in both directions at once: node n is encoded as n going forward (earlier to
later) and as ~n going backward, so every arc points to a higher ID.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantmill.operators.joins import skew_join
from grantmill.operators.rows import create_empty_df, union_all
from grantmill.session import run_concurrently
from grantmill.sources.files import exists, escape_glob
from grantmill.sources.parquet import write_table
from grantmill.sources.staging import Scratch, stage_measured

BLOCK_NODES = 8192

# Blocks run sequentially, so large graphs use larger blocks (up to a cap) to limit their number.
_FEW_BLOCKS, _MOST_WIDENING = 16, 64

# Tolerance for treating two shares as tied, relative to the larger one.
TIE_TOLERANCE = 1e-9

# Counts are stored in log space. Those within this range of each other can be summed as doubles.
_LOG_RANGE = 500

# The main path search initially considers only edges within this log range of its next edge.
_FIRST_LOG_BAND = 8

_ARC_SCHEMA = "source long, target long, chains double"
_PATH_COUNT_SCHEMA = "node long, chains double"


def compute_search_path_weights(
    edges: DataFrame, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Add ``share`` (the normalized search path count) and ``on_main_path`` to each distinct edge.

    ``share`` is the fraction of all source-to-sink paths that use the edge. The main path starts
    at the edge with the highest share and is extended greedily at both ends by the adjacent edge
    with the highest share. Ties are broken by the lowest value in the ``name`` column.

    Each task processes a block of ``block_nodes`` consecutive nodes, or up to 64 times as many in
    a large graph. The block size does not affect the result.
    """
    with Scratch(edges.sparkSession, "chains") as scratch:
        edges, max_node = scratch.stage_measured(
            edges, "edges", F.zeroifnull(F.max("later"))
        )
        log_counts = _compute_log_path_counts(
            _build_bidirectional_arcs(edges), max_node + 1, block_nodes, scratch
        )
        backward_counts = log_counts.filter("node < 0").select(
            F.bitwise_not("node"), "chains"
        )
        forward_counts = log_counts.filter("node >= 0")
        weighted_edges = skew_join(
            edges, backward_counts.toDF("later", "above"), "later", "left"
        )
        weighted_edges = skew_join(
            weighted_edges, forward_counts.toDF("earlier", "below"), "earlier", "left"
        ).select(
            *edges.columns,
            (F.zeroifnull("above") + F.zeroifnull("below")).alias("chains"),
            F.isnull("above").alias("opens"),
        )
        weighted_edges, max_log_count = stage_measured(
            weighted_edges, "chains", F.zeroifnull(F.max("chains"))
        )
        path = _find_main_path(weighted_edges, max_log_count, block_nodes, scratch)

    relative_count = F.exp(F.col("chains") - max_log_count)
    (total,) = weighted_edges.filter("opens").agg(F.sum(relative_count)).first()
    position = F.array_position(F.lit(path).cast("array<long>"), F.col("earlier")).cast(
        "int"
    )
    on_path = (position > 0) & F.get(
        F.lit(path).cast("array<long>"), position
    ).eqNullSafe(F.col("later"))
    result = weighted_edges.withColumns(
        {"share": relative_count / total, "on_main_path": on_path}
    )
    return result.drop("chains", "opens")


def _build_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge into a forward and a backward arc, each from ``source`` to ``target``."""
    directions = [("earlier", "later"), ("~later", "~earlier")]
    arcs = [
        F.struct(F.expr(a).alias("source"), F.expr(b).alias("target"))
        for a, b in directions
    ]
    return edges.select("*", F.inline(F.array(*arcs)))


def _compute_log_path_counts(
    arcs: DataFrame, num_nodes: int, block_nodes: int, scratch: Scratch
) -> DataFrame:
    """Return the log count of paths from any root (``chains``) to each non-root ``node``.

    Each iteration computes one block per direction and propagates its counts along outgoing arcs
    to the partitions of later iterations. Each arc is therefore processed only once, regardless of
    the number of iterations. Cross-block arcs are pre-aggregated, so no task receives all the arcs
    of a high-degree node.
    """
    block_size = min(
        max(math.ceil(num_nodes / _FEW_BLOCKS), block_nodes),
        _MOST_WIDENING * block_nodes,
    )
    num_blocks = math.ceil(num_nodes / block_size)
    spark = arcs.sparkSession
    arcs_dir = scratch.new_path("arcs")

    def get_block_id(node_col: str) -> Column:
        return F.pmod(F.floor(F.col(node_col) / block_size), num_blocks)

    def append_arcs(df: DataFrame, node_col: str, kind: Column) -> None:
        tagged_df = df.withColumns({"turn": get_block_id(node_col), "kind": kind})
        tagged_df.write.mode("append").partitionBy("turn", "kind").parquet(arcs_dir)

    def read_arcs(block_id: int, kind: str) -> list[DataFrame]:
        path = f"{arcs_dir}/turn={block_id}/kind={kind}"
        return (
            [spark.read.schema(_ARC_SCHEMA).parquet(escape_glob(path))]
            if exists(spark, path)
            else []
        )

    def count_block_paths(table: pa.Table) -> pa.Table:
        log_counts = {}
        for batch in table.sort_by("target").to_batches(block_nodes):
            columns = batch.select(["source", "target", "chains"]).to_pydict()
            for source, target, log_paths in zip(*columns.values()):
                incoming = (
                    log_counts.get(source, 0.0) if log_paths is None else log_paths
                )
                current = log_counts.get(target)
                log_counts[target] = (
                    incoming if current is None else np.logaddexp(current, incoming)
                )
        log_paths = pa.array(log_counts.values(), pa.float64())
        return pa.table(
            {"node": pa.array(log_counts.keys(), pa.int64()), "chains": log_paths}
        )

    arc_kind = F.when(
        get_block_id("source") == get_block_id("target"), "inner"
    ).otherwise("leaving")
    append_arcs(arcs.select("source", "target"), "source", arc_kind)
    counts_dir = scratch.new_path("counts")
    for block_id in range(num_blocks):
        incoming_dfs = [
            *read_arcs(block_id, "inner"),
            *map(_sum_paths_by_target, read_arcs(block_id, "arriving")),
        ]
        block_arcs = union_all(
            [create_empty_df(spark, StructType.fromDDL(_ARC_SCHEMA)), *incoming_dfs]
        )
        arcs_by_direction = block_arcs.withColumn(
            "way", (F.col("target") < 0).cast("int")
        ).repartitionById(2, "way")
        block_counts = arcs_by_direction.groupBy("way").applyInArrow(
            count_block_paths, _PATH_COUNT_SCHEMA
        )
        block_counts = write_table(block_counts, f"{counts_dir}/{block_id}")
        for outgoing_arcs in read_arcs(block_id, "leaving"):
            contributions = outgoing_arcs.drop("chains").join(
                F.broadcast(block_counts.withColumnRenamed("node", "source")),
                "source",
                "left",
            )
            append_arcs(
                _sum_paths_by_target(contributions.fillna(0.0, ["chains"])),
                "target",
                F.lit("arriving"),
            )
    return spark.read.schema(_PATH_COUNT_SCHEMA).parquet(f"{escape_glob(counts_dir)}/*")


def _sum_paths_by_target(arcs: DataFrame) -> DataFrame:
    """Pre-aggregate ``chains`` by ``target`` using log-sum-exp; return arcs with a null source."""
    base = F.floor(F.col("chains") / _LOG_RANGE) * _LOG_RANGE
    sums = arcs.groupBy("target", base.alias("base")).agg(
        F.log(F.sum(F.exp(F.col("chains") - base))).alias("above_base")
    )
    source = F.lit(None).cast("long").alias("source")
    return sums.select(
        source, "target", (F.col("base") + F.col("above_base")).alias("chains")
    )


def _find_main_path(
    weighted_edges: DataFrame, max_log_count: float, block_nodes: int, scratch: Scratch
) -> list[int]:
    """Return the main path's nodes in ascending order, collecting successors one block at a time.

    Few edges have a high weight, so successors are computed only for those. If the path continues
    along a lower-weight edge, the search resumes there with twice the log-weight range.
    """
    tie_margin = math.log1p(-TIE_TOLERANCE)
    seed_edge = (
        weighted_edges.filter(F.col("chains") >= max_log_count + tie_margin)
        .orderBy("name")
        .first()
    )
    if seed_edge is None:
        return []

    def find_best_successors(arcs: DataFrame, min_log_count: float) -> DataFrame:
        candidates = arcs.filter(F.col("chains") >= min_log_count + tie_margin)
        max_weights = candidates.groupBy("source").agg(F.max("chains").alias("top"))
        best_arcs = skew_join(
            candidates, max_weights.filter(F.col("top") >= min_log_count), "source"
        )
        best_arcs = best_arcs.filter(F.col("chains") >= F.col("top") + tie_margin)
        successors = best_arcs.groupBy("source").agg(
            F.min_by("target", "name").alias("target")
        )
        return scratch.stage(successors.orderBy("source"), "steps")

    def traverse(successors: DataFrame, node: int) -> list[int]:
        nodes = []
        block_end = -math.inf
        successor_cache = {}
        while node is not None:
            if node > block_end:
                block_end = node + block_nodes - 1
                successor_cache = dict(
                    successors.filter(
                        F.col("source").between(node, block_end)
                    ).collect()
                )
            nodes.append(node)
            node = successor_cache.get(node)
        return nodes

    def extend_path(node: int) -> list[int]:
        nodes = [node]
        log_band = _FIRST_LOG_BAND
        arcs = _build_bidirectional_arcs(weighted_edges)
        source = F.col("source")
        while (
            max_weight := arcs.filter(source == nodes[-1])
            .agg(F.max("chains"))
            .first()[0]
        ) is not None:
            remaining_arcs = arcs.filter(
                (source >= nodes[-1]) & ((source < 0) == (node < 0))
            )
            nodes += traverse(
                find_best_successors(remaining_arcs, max_weight - log_band), nodes[-1]
            )[1:]
            log_band *= 2
        return nodes

    backward_path, forward_path = run_concurrently(
        weighted_edges.sparkSession, extend_path, [~seed_edge.earlier, seed_edge.later]
    )
    return [~node for node in reversed(backward_path)] + forward_path
