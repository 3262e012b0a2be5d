"""An exact set similarity join using Voronoi partitioning under the Jaccard distance.

Pivots partition a group of sets into Voronoi regions, and each set's home region is that of its
nearest pivot. If two sets are within distance r, the triangle inequality puts each at most 2r
farther from the other's pivot than from its own. Sets within that margin are replicated to the
other region, so no pair is missed at a boundary. Regions are partitioned recursively, by Spark
while they are too large for one task and locally after that (Jacox and Samet, "Metric Space
Similarity Joins", 2008; Das Sarma et al., "ClusterJoin", 2014).

Replicas (flagged in ``guest``) only go to higher-numbered regions, and two replicas are never
compared, so every candidate pair is evaluated exactly once.

Pivots cannot separate equidistant sets, such as pages generated from one template. Such a group is
split by its rare shingles instead, and its subgroups are then partitioned like any other region.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tapehouse.llm.arrays import from_list_array, segment_sums
from tapehouse.llm.linking import link_within_cores, link_groups
from tapehouse.llm.neighbourhoods import assign_subgroups
from tapehouse.sources.workspace import broadcast_if_small, materialize, ship_library

# Maximum region load per task. A set's load is its shingle count plus a fixed overhead.
REGION_LOAD = 1_000_000
LOAD_PER_SET = 2_000

N_PIVOTS = 8
LEAF_SETS = 8
# Sets far from all pivots form an extra region, whose virtual pivot is this far from every set.
REMOTE_DISTANCE = 0.7
# Accept a split only if less than this fraction of the pairs remains. Dense regions fail this test.
MAX_REMAINING_PAIR_RATIO = 0.8
# The ``guest`` bitmask uses one bit per level to record where a row is a replica.
MAX_LEVELS = 63
SHINGLE_BATCH_SIZE = 4_096
FLOAT_TOLERANCE = 1e-9

REGION_SCHEMA = "group long, node long, copies long, shingles array<long>, load long, guest long, core long"


def link_sets(
    sets: DataFrame, threshold: Fraction, capacity: int = REGION_LOAD
) -> DataFrame:
    """Link nodes in each ``group`` whose ``shingles`` have Jaccard similarity >= ``threshold``."""
    ship_library(sets.sparkSession)
    rows = sets.select(
        "group",
        "node",
        "copies",
        "shingles",
        (size("shingles").cast("long") + LOAD_PER_SET).alias("load"),
        lit(0).cast("long").alias("guest"),
        lit(None).cast("long").alias("core"),
    )
    finished = []
    for level in range(MAX_LEVELS):
        group_loads = rows.groupBy("group").agg(F.sum("load").alias("total"))
        oversized = materialize(group_loads.filter(col("total") > capacity))
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        finished.append(rows.join(oversized, "group", "left_anti"))
        rows, dense = _divide(rows.join(oversized, "group"), threshold, level, capacity)
        finished.append(dense)
    regions = reduce(DataFrame.unionByName, finished, rows)
    links = link_groups(regions, partial(_link_tile, threshold=threshold), capacity)
    return (
        links.union(link_within_cores(regions.filter(col("guest") == 0)))
        if finished
        else links
    )


@dataclass(frozen=True)
class Regions:
    """Each set's ``home`` region, ``distance`` to its pivot and membership mask (``present``)."""

    home: np.ndarray
    distance: np.ndarray
    present: np.ndarray

    @classmethod
    def of(
        cls, sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray], radius: float
    ) -> "Regions":
        merged_pivots = _merge_nearby_pivots(pivots, radius)
        distances = np.column_stack(
            [
                _compute_jaccard_distances(sets, merged_pivots),
                np.full(len(sets), REMOTE_DISTANCE),
            ]
        )
        margins = (
            np.append(np.full(len(merged_pivots), 2 * radius), radius) + FLOAT_TOLERANCE
        )
        home = distances.argmin(axis=1)
        distance = distances.min(axis=1)
        is_eligible = np.arange(len(margins)) >= home[:, None]
        return cls(
            home, distance, is_eligible & (distances <= distance[:, None] + margins)
        )


def find_similar_pairs(
    sets: Sequence[np.ndarray], due: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Filter the square candidate mask ``due`` to pairs that meet the similarity threshold."""
    if not due.any():
        return due
    if len(sets) > LEAF_SETS:
        regions = Regions.of(
            sets, sets[:: -(-len(sets) // N_PIVOTS)], float(1 - threshold)
        )
        if (regions.present.mean(axis=0) ** 2).sum() < MAX_REMAINING_PAIR_RATIO:
            matches = np.zeros_like(due)
            for region, members in enumerate(map(np.flatnonzero, regions.present.T)):
                is_home = regions.home[members] == region
                pairs = np.ix_(members, members)
                candidates = due[pairs] & (is_home[:, None] | is_home)
                matches[pairs] |= find_similar_pairs(
                    [sets[i] for i in members], candidates, threshold
                )
            return matches
    sizes = np.array([len(s) for s in sets])
    intersections = _count_shared_shingles(sets)
    unions = sizes[:, None] + sizes - intersections
    return due & (intersections * threshold.denominator >= unions * threshold.numerator)


def _divide(
    rows: DataFrame, threshold: Fraction, level: int, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows reassigned to new regions and the rows of groups too dense to split.

    Sets within half the radius of a pivot all match each other and are marked as its core. A group
    is flagged ``is_crowd`` if the load outside every pivot's radius exceeds ``capacity``.
    """
    columns = [name for name in rows.columns if name != "total"]
    radius = float(1 - threshold)
    n_blocks = ceil(col("total") / capacity)
    sampling_window = Window.partitionBy("group").orderBy(xxhash64("group", "node"))
    pivots = (
        rows.withColumn("rank", row_number().over(sampling_window))
        .filter(col("rank") <= N_PIVOTS)
        .select(
            "group", "rank", "shingles", sequence(lit(0), n_blocks - 1).alias("blocks")
        )
    )
    pivots = materialize(pivots).withColumn("block", explode("blocks")).drop("blocks")
    blocks = rows.withColumn("block", pmod(xxhash64("node"), n_blocks))

    def assign_regions(block: pa.Table, block_pivots: pa.Table) -> pa.Table:
        pivot_sets = from_list_array(block_pivots.sort_by("rank")["shingles"])
        regions = Regions.of(from_list_array(block["shingles"]), pivot_sets, radius)
        members, region_ids = np.nonzero(regions.present)
        assigned = (
            block.select([*columns, "total"])
            .take(members)
            .append_column("region", [region_ids])
        )
        assigned = assigned.append_column(
            "at_home", [regions.home[members] == region_ids]
        )
        return assigned.append_column("distance", [regions.distance[members]])

    schema = (
        f"{REGION_SCHEMA}, total long, region long, at_home boolean, distance double"
    )
    cogrouped = blocks.groupBy("group", "block").cogroup(
        pivots.groupBy("group", "block")
    )
    assigned = materialize(cogrouped.applyInArrow(assign_regions, schema))
    load_share = F.sum(col("load") / col("total")).alias("share")
    new_group = xxhash64("group", "region")
    is_home = col("at_home")
    replica_bits = col("guest")
    far_load = when(is_home & (col("distance") > radius), col("load")).otherwise(0)
    split_stats = materialize(
        assigned.groupBy("group", "region")
        .agg(load_share, F.sum(far_load).alias("far_load"))
        .groupBy("group")
        .agg(
            (F.sum(col("share") ** 2) < MAX_REMAINING_PAIR_RATIO).alias("helps"),
            (F.sum("far_load") > capacity).alias("is_crowd"),
        )
    )

    in_core = (
        is_home
        & (replica_bits == 0)
        & (col("distance") <= radius / 2 - FLOAT_TOLERANCE)
    )
    annotated = assigned.join(broadcast_if_small(split_stats), "group").withColumn(
        "core", coalesce("core", when(in_core, new_group))
    )
    partitioned = annotated.filter("helps").withColumns(
        {
            "group": new_group,
            "guest": when(is_home, replica_bits).otherwise(replica_bits + (1 << level)),
        }
    )
    dense = annotated.filter(~col("helps") & is_home)
    if split_stats.filter(col("is_crowd") & ~col("helps")).isEmpty():
        return partitioned.select(columns), dense.select(columns)
    subgroups, unsplittable = _split_oversized_groups(
        dense.filter("is_crowd").select(*columns, "total"), threshold
    )
    dense = dense.filter(~col("is_crowd"))
    return partitioned.select(columns).unionByName(subgroups), dense.select(
        columns
    ).unionByName(unsplittable)


def _split_oversized_groups(
    oversized: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Regroup by rare shingles. Return the rows in substantially smaller subgroups, then the rest.

    A set without a subgroup is kept only if it is in a core, as core links are counted from rows.
    """
    regrouped = materialize(
        assign_subgroups(oversized, threshold)
        .filter(col("subgroup").isNotNull() | col("core").isNotNull())
        .withColumn("group", xxhash64("group", coalesce("subgroup", "node")))
        .drop("subgroup")
    )
    load_shares = regrouped.groupBy("group").agg(
        F.sum(col("load") / col("total")).alias("share")
    )
    unsplittable = broadcast_if_small(
        materialize(load_shares.filter(col("share") ** 2 >= MAX_REMAINING_PAIR_RATIO))
    )
    rows = regrouped.drop("total")
    return rows.join(unsplittable, "group", "left_anti"), rows.join(
        unsplittable, "group", "left_semi"
    )


def _link_tile(tile: pa.Table, due: np.ndarray, threshold: Fraction) -> np.ndarray:
    replica_bits = tile["guest"].to_numpy()
    are_both_replicas = (replica_bits[:, None] & replica_bits) != 0
    return find_similar_pairs(
        from_list_array(tile["shingles"]), due & ~are_both_replicas, threshold
    )


def _merge_nearby_pivots(
    pivots: Sequence[np.ndarray], radius: float
) -> list[np.ndarray]:
    """Merge pivots within each other's replication margin by majority vote on their shingles.

    For near-duplicates this recovers the original, which is closer to all of them than any copy is.
    """
    clusters = []
    for pivot in pivots:
        is_near = (
            _compute_jaccard_distances([cluster[0] for cluster in clusters], [pivot])
            <= 2 * radius
        )
        if is_near.any():
            clusters[is_near.argmax()].append(pivot)
        else:
            clusters.append([pivot])

    def get_majority_shingles(cluster: list[np.ndarray]) -> np.ndarray:
        shingles, counts = np.unique(np.concatenate(cluster), return_counts=True)
        return shingles[counts >= min(len(cluster) // 2 + 1, counts.max())]

    return [get_majority_shingles(cluster) for cluster in clusters]


def _compute_jaccard_distances(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the Jaccard distance matrix between sorted sets (rows) and pivots (columns)."""
    shingles = np.concatenate([np.zeros(0, np.int64), *sets])
    sizes = np.array([len(s) for s in sets], np.int64)
    columns = []
    for pivot in pivots:
        is_shared = (
            pivot.take(np.searchsorted(pivot, shingles), mode="clip") == shingles
        )
        intersections = segment_sums(is_shared.astype(np.int64), sizes)
        columns.append(1 - intersections / (sizes + len(pivot) - intersections))
    return np.column_stack(columns)


def _count_shared_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Shingles that occur only once are skipped, so only off-diagonal entries are valid.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    is_repeat = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
