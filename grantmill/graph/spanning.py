"""Maximum spanning forests of dense graphs, computed by edge filtering.

See Lattanzi, Moseley, Suri and Vassilvitskii, "Filtering: a method for solving graph problems in
MapReduce" (2011).
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.session import task_count

_FORESTS_PER_TASK = 16


def maximum_spanning_forest(edges: DataFrame, weight_col: str) -> DataFrame:
    """Return the maximum spanning forest, breaking ties by the lowest endpoints ``a`` and ``b``.

    An edge that closes a cycle in a subgraph also closes one in the full graph, so each task runs
    Kruskal's algorithm on its partition and the forests are merged by tree reduction. After the
    first round a task receives at most 16 edges per node, which suits graphs with few nodes, such
    as class networks.
    """

    def run_kruskal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict = {}

        def find_root(node: object) -> object:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        def try_union(a: object, b: object) -> bool:
            root_a, root_b = find_root(a), find_root(b)
            parents[root_a] = root_b
            return root_a != root_b

        for batch in batches:
            mask = map(try_union, batch["a"].to_pylist(), batch["b"].to_pylist())
            yield batch.filter(pa.array(mask, pa.bool_()))

    num_partitions = task_count(edges.sparkSession)
    while True:
        sorted_edges = edges.repartition(num_partitions, "a", "b").sortWithinPartitions(
            F.desc(weight_col), "a", "b"
        )
        edges = sorted_edges.mapInArrow(run_kruskal, edges.schema)
        if num_partitions == 1:
            return edges
        num_partitions = math.ceil(num_partitions / _FORESTS_PER_TASK)
