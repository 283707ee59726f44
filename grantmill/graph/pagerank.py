"""PageRank with a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.graph.labels import assign_node_ids, relabel_endpoints
from grantmill.operators.joins import skew_join
from grantmill.operators.rows import union_all, drop_nulls
from grantmill.sources.staging import Scratch, stage

# Number of propagation steps batched into one query so they reuse a single shuffle of the edges.
_PUSHES_PER_QUERY = 4


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after ``iterations`` synchronous updates.

    ``edges`` has two columns, source and target; duplicate rows count once. Initial scores are
    uniform. The score of dangling nodes is redistributed evenly, so the scores sum to 1.

    Each update propagates scores along the edges and then adds a constant to every node. The result
    is therefore a weighted sum of terms: the all-ones vector propagated 0, 1, 2, ... times. Term k
    contains only nodes at the end of a k-hop path, so in a citation graph the terms keep shrinking.
    The weights can be computed from the terms' totals alone.
    """
    with Scratch(edges.sparkSession, "pagerank") as scratch:
        edges = scratch.stage(edges.toDF("a", "b").distinct(), "edges")
        node_ids = assign_node_ids(edges, scratch.stage)
        indexed_edges = relabel_endpoints(edges, node_ids).toDF("label", "target")
        out_degrees = indexed_edges.groupBy("label").agg(F.count("*").alias("degree"))
        links = drop_nulls(
            scratch.stage(skew_join(indexed_edges, out_degrees, "label"), "links")
        )
        term_dfs = [
            node_ids.select(
                "label", F.lit(1.0).alias("amount"), F.lit(0).alias("pushes")
            )
        ]
        for start_step in range(0, iterations, _PUSHES_PER_QUERY):
            batch_terms = [term_dfs[-1].filter(F.col("pushes") == start_step)]
            for step in range(
                start_step + 1, min(start_step + _PUSHES_PER_QUERY, iterations) + 1
            ):
                batch_terms.append(
                    _propagate_scores(batch_terms[-1], links).withColumn(
                        "pushes", F.lit(step)
                    )
                )
            term_dfs.append(scratch.stage(union_all(batch_terms[1:]), "waves"))

        terms = union_all(term_dfs)
        totals_by_step = dict(terms.groupBy("pushes").sum("amount").collect())
        weights = F.lit(_compute_iteration_weights(totals_by_step, iterations, damping))
        score = F.sum(F.col("amount") * weights[F.col("pushes")]).alias("score")
        scores = node_ids.join(terms.groupBy("label").agg(score), "label")
        return stage(scores.select("node", "score"), "pagerank")


def _propagate_scores(scores: DataFrame, links: DataFrame) -> DataFrame:
    contributions = skew_join(links, scores, "label").groupBy(
        F.col("target").alias("label")
    )
    return contributions.agg(F.sum(F.col("amount") / F.col("degree")).alias("amount"))


def _compute_iteration_weights(
    totals_by_step: dict[int, float], iterations: int, damping: float
) -> list[float]:
    """Return each term's weight in the final scores. The total at step 0 is the node count."""
    num_nodes = totals_by_step.get(0, 1.0)
    weights = [1 / num_nodes]
    for _ in range(iterations):
        damped_weights = [damping * weight for weight in weights]
        propagated_mass = sum(
            weight * totals_by_step.get(step, 0.0)
            for step, weight in enumerate(damped_weights, 1)
        )
        weights = [(1 - propagated_mass) / num_nodes, *damped_weights]
    return weights
