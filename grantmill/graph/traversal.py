"""Breadth-first search."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.joins import skew_join
from grantmill.operators.rows import union_all
from grantmill.sources.buckets import BucketedLookup
from grantmill.sources.staging import Scratch, stage

# Compact this many levels into one table to keep query plans small in a deep search.
_LEVELS_PER_COMPACTION = 32


def compute_shortest_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes`` and its shortest ``distance`` in hops.

    ``start_nodes`` has one column and ``edges`` has two: source and target. The search has no depth
    limit and terminates on cyclic graphs. Edges are deduplicated and bucketed by source once, and
    each level reads only the buckets containing its nodes. Spark knows the size of each level, so
    it avoids shuffling the edges when the frontier is small.
    """
    frontier = start_nodes.toDF("node").distinct()
    levels = []
    with Scratch(edges.sparkSession, "search") as scratch:
        edge_lookup = BucketedLookup(
            edges.toDF("node", "target").distinct(), "node", scratch.new_path("links")
        )
        for distance in count():
            level = frontier.withColumn("distance", F.lit(distance))
            level, buckets = scratch.stage_measured(
                level, "level", F.collect_set(edge_lookup.bucket)
            )
            levels.append(level)
            if not buckets:
                return stage(union_all(levels), "distances")
            if len(levels) == _LEVELS_PER_COMPACTION:
                levels = [scratch.stage(union_all(levels), "visited")]
            neighbours = skew_join(
                edge_lookup.within(buckets), level, "node", "left_semi"
            ).select("target")
            frontier = (
                neighbours.distinct()
                .toDF("node")
                .join(union_all(levels), "node", "left_anti")
            )
