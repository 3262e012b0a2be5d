"""Iterative graph algorithms implemented as joins and aggregations over edge tables."""

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from tapehouse.sources.workspace import materialize

# Query planning slows down as joins accumulate, so truncate the lineage after about this many.
JOINS_PER_CHECKPOINT = 8


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``child`` to the root of its connected component, returned as ``parent``.

    Input edges must point from ``child`` to a smaller ``parent``. The root is the component's
    minimum node. Uses the large-star and small-star operations of Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014. They never increase the edge count, and each iteration
    halves the length of long paths.
    """
    child = col("child")
    parent = col("parent")
    min_parent = col("least")
    edges = materialize(edges.filter(child != parent).distinct())
    while not _is_star_forest(edges):
        grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
        large_star_edges = edges.join(grandparents, "parent", "left").select(
            child, coalesce(min_parent, parent).alias("parent")
        )
        small_star_edges = large_star_edges.join(
            _get_min_parents(large_star_edges), "child"
        ).select(
            when(parent == min_parent, child).otherwise(parent).alias("child"),
            min_parent.alias("parent"),
        )
        edges = materialize(small_star_edges.distinct())
    return edges


def page_rank(
    nodes: DataFrame,
    transitions: Sequence[DataFrame],
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in an undirected graph.

    Each iteration propagates scores through all ``transitions`` in order. Each transition table gives
    the ``share`` of a ``node``'s score sent to a ``target``. It must contain a self-loop for every
    node in ``nodes``, even if its share is 0.

    The graph is undirected, so the eigenvalues are real, and second-order Richardson iteration (Golub
    and Varga, 1961) needs a third as many steps as power iteration. That count is known in advance.
    """
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))
    convergence_factor = math.sqrt(relaxation_factor - 1)
    num_iterations = next(
        n for n in itertools.count(1) if (n + 1) * convergence_factor**n <= tolerance
    )
    checkpoint_interval = max(JOINS_PER_CHECKPOINT // len(transitions), 1)

    uniform_score = 1 / max(nodes.count(), 1)
    damped_score = (1 - damping) * uniform_score + damping * col("amount")
    next_score = relaxation_factor * damped_score + (1 - relaxation_factor) * col(
        "previous"
    )
    scores = nodes.select(
        "node", lit(uniform_score).alias("score"), lit(uniform_score).alias("previous")
    )
    for iteration in range(1, num_iterations + 1):
        contributions = reduce(
            _spread, transitions, scores.withColumn("amount", col("score"))
        )
        scores = contributions.select(
            "node", next_score.alias("score"), col("score").alias("previous")
        )
        if iteration % checkpoint_interval == 0:
            scores = materialize(scores)
    return scores.drop("previous")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("child", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()


def _spread(holdings: DataFrame, hop: DataFrame) -> DataFrame:
    """Propagate each node's ``amount`` one hop, preserving its scores via its self-loop to avoid a join."""
    is_self_loop = col("node") == col("target")
    return (
        holdings.join(hop, "node")
        .groupBy(col("target").alias("node"))
        .agg(
            F.sum(col("share") * col("amount")).alias("amount"),
            *[
                F.max(when(is_self_loop, col(name))).alias(name)
                for name in ("score", "previous")
            ],
        )
    )
