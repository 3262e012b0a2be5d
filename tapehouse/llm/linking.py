"""Compute link counts and connected components from groups of candidate duplicates.

Exact duplicates are first collapsed into one ``node``, identified by their minimum id, with the row
count in ``copies``. The full edge list is never materialized. For each linked node, a task emits
its ``n_links`` count and one ``parent`` that the node is connected to. This output is linear in the
number of rows and keeps both the counts and the components exact.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tapehouse.operators.graphs import find_component_roots
from tapehouse.sources.workspace import broadcast_if_small, materialize, ship_library

LINK_SCHEMA = "node long, parent long, n_links long"
EDGES_PER_TASK = 500_000

# Takes rows and a square mask of the pairs to compare, and returns a mask of the linked pairs.
LinkFinder = Callable[[pa.Table, np.ndarray], np.ndarray]


def link_groups(rows: DataFrame, find_links: LinkFinder, capacity: int) -> DataFrame:
    """Compare the nodes within each ``group``, skipping pairs that share a non-null ``core``.

    A group whose ``load`` exceeds the capacity is hash-partitioned into blocks, and each pair of
    blocks forms an independent tile. The group's largest core gets its own blocks, which are not
    compared with each other, so a skewed group of near-identical rows has only linear cost.
    """
    load, core = col("load"), col("core")
    core_loads = rows.groupBy("group", "core").agg(F.sum(load).alias("load"))
    large_core = when(core.isNotNull() & (load > capacity), struct(load, core))
    groups = core_loads.groupBy("group").agg(
        F.sum(load).alias("load"), F.max(large_core).alias("main")
    )
    main_core_load = coalesce("main.load", lit(0))
    block_layouts = groups.filter(load > capacity).select(
        "group",
        col("main.core").alias("main_core"),
        ceil(main_core_load / capacity).alias("core_blocks"),
        ceil((load - main_core_load) / capacity).alias("other_blocks"),
    )

    in_main_core = core == col("main_core")
    node_hash = xxhash64("node")
    n_core = coalesce("core_blocks", lit(0))
    n_other = coalesce("other_blocks", lit(1))
    block = when(in_main_core, n_other + pmod(node_hash, n_core)).otherwise(
        pmod(node_hash, n_other)
    )
    n_partners = when(in_main_core, n_other).otherwise(n_other + n_core)
    tiled = (
        rows.join(broadcast_if_small(materialize(block_layouts)), "group", "left")
        .filter(n_other > 0)
        .select(*rows.columns, block.alias("block"), n_partners.alias("n_partners"))
        .withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile.sort_by("node"), find_links)

    ship_library(rows.sparkSession)
    return tiled.groupBy("group", "low", "high").applyInArrow(link_tile, LINK_SCHEMA)


def link_within_cores(nodes: DataFrame) -> DataFrame:
    """Return the links within each ``core``, a set of nodes known to form a clique."""
    members = nodes.filter(col("core").isNotNull()).select("node", "copies", "core")
    cores = members.groupBy("core").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("all")
    )
    return members.join(broadcast_if_small(materialize(cores)), "core").select(
        "node", "parent", (col("all") - col("copies")).alias("n_links")
    )


def summarize_node_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links``, including exact duplicates, and ``component_id`` per node ``digest``.

    Only rows with links are returned, so the result is usually small enough to broadcast.
    """
    links = materialize(links.filter(col("n_links") > 0))
    roots = find_connected_components(
        links.select(col("node").alias("child"), "parent")
    )
    duplicate_links = nodes.select(
        "node", "digest", (col("copies") - 1).alias("n_links")
    )
    combined = duplicate_links.unionByName(
        links.drop("parent"), allowMissingColumns=True
    ).unionByName(roots.withColumnRenamed("child", "node"), allowMissingColumns=True)
    summaries = combined.groupBy("node").agg(
        collect_list("digest").alias("digests"),
        F.sum("n_links").alias("n_links"),
        coalesce(F.min("parent"), "node").alias("component_id"),
    )
    linked = summaries.filter(col("n_links") > 0)
    return broadcast_if_small(
        materialize(
            linked.select(explode("digests").alias("digest"), "n_links", "component_id")
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``child`` in the materialized edges to its component's minimum node, as ``parent``.

    Each task first contracts a bounded subset of the edges, which avoids most passes over the data.
    """
    ship_library(edges.sparkSession)
    coalesced = edges.coalesce(edges.count() // EDGES_PER_TASK + 1)
    return find_component_roots(
        coalesced.mapInArrow(_contract_edges, "child long, parent long")
    )


def find_min_reachable_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node reachable over these edges from each node in ``range(n_nodes)``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _link_tile(tile: pa.Table, find_links: LinkFinder) -> pa.Table:
    nodes, copies, blocks, partners = (
        tile[name].to_numpy() for name in ("node", "copies", "block", "partner")
    )
    cores = tile["core"].fill_null(0).to_numpy()
    has_core = tile["core"].is_valid().to_numpy()
    in_same_core = (cores[:, None] == cores) & has_core[:, None] & has_core
    pair_mask = np.triu((partners[:, None] == blocks) & ~in_same_core, 1)
    left, right = np.nonzero(find_links(tile, pair_mask))
    n_nodes = len(nodes)
    n_links = np.bincount(left, copies[right], n_nodes) + np.bincount(
        right, copies[left], n_nodes
    )
    parents = nodes[find_min_reachable_nodes(n_nodes, left, right)]
    links = pa.table(
        {"node": nodes, "parent": parents, "n_links": n_links.astype(np.int64)}
    )
    return links.filter(n_links > 0)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffer, n_edges = [first_batch], len(first_batch)
        while n_edges < EDGES_PER_TASK and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            n_edges += len(batch)
        endpoints = np.concatenate(
            [batch[name] for name in ("child", "parent") for batch in buffer]
        )
        nodes, inverse = np.unique(endpoints, return_inverse=True)
        roots = find_min_reachable_nodes(
            len(nodes), inverse[:n_edges], inverse[n_edges:]
        )
        yield pa.record_batch({"child": nodes, "parent": nodes[roots]})
