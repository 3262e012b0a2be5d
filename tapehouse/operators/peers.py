"""Find correlated tickers using approximate nearest neighbour search.

Each ticker's returns are projected into a fixed-size count sketch, regardless of history length.
The n sketches are clustered into about sqrt(n) cells, as in an inverted file (IVF) index, and each
ticker probes only its nearest cells. The candidates are then reranked by exact cosine similarity.

The probe depth and candidate count are tuned on a sample whose ground truth is computed from the
full histories. If the sketches are too lossy to save work, the search falls back to brute force.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    xxhash64,
)

from tapehouse.feeds import WINDOW_DURATION
from tapehouse.functions.times import to_micros
from tapehouse.operators.picking import get_top_n_per_key
from tapehouse.operators.prices import compute_window_returns
from tapehouse.sources.workspace import materialize

TARGET_RECALL = 0.9
RECALL_SAMPLE_SIZE = 128
SKETCH_DIMENSIONS = 2048
CANDIDATES_PER_PEER = 2
ROUNDING_TOLERANCE = 1e-12

# Approximate maximum number of tickers on each side of a matrix multiplication.
TICKERS_PER_SHARD = 512


def find_correlated_peers(
    bars: DataFrame, k: int = 5, recall: float = TARGET_RECALL, min_returns: int = 10
) -> DataFrame:
    """Return each ticker's top ``k`` peers by cosine similarity of their window returns."""
    axis = floor(unix_micros("window_start") / to_micros(WINDOW_DURATION)).alias("axis")
    returns = compute_window_returns(bars).select(
        "ticker", axis, col("window_return").alias("weight")
    )
    entries = _normalize_entries(
        materialize(returns.where(col("weight") != 0)), min_returns
    )
    return find_nearest_neighbours(materialize(entries), k, recall)


def find_nearest_neighbours(
    entries: DataFrame, k: int, recall: float, shard_tickers: int = TICKERS_PER_SHARD
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each unit vector, with their exact ``similarity``.

    ``entries`` has one row per ``ticker`` and ``axis`` with a non-zero ``weight``. Self-matches
    are excluded.
    """
    segments = materialize(_split_into_segments(entries))
    vectors = materialize(build_count_sketches(entries))
    sample_tickers = materialize(
        _sample_vectors(vectors.select("ticker"), RECALL_SAMPLE_SIZE, "audit")
    )
    ground_truth = materialize(
        _find_exact_neighbours(
            segments.join(sample_tickers, "ticker"), segments, k, shard_tickers
        )
    )
    search = CellSearch.plan(vectors, k, recall, shard_tickers, ground_truth)
    sample_search = replace(search, visits=search.visits.join(sample_tickers, "ticker"))

    # Above this many candidates per ticker, reranking produces more rows than brute force.
    break_even = vectors.count() * segments.count() / max(entries.count(), 1)
    candidate_count = k * CANDIDATES_PER_PEER
    while _measure_recall(
        _rerank_candidates(sample_search.nearest(candidate_count), entries, k),
        ground_truth,
    ) < _add_recall_margin(recall):
        candidate_count *= 2
        if candidate_count >= break_even:
            return _find_exact_neighbours(segments, segments, k, shard_tickers)
    return _rerank_candidates(search.nearest(candidate_count), entries, k)


def build_count_sketches(entries: DataFrame) -> DataFrame:
    """Project vectors into count sketches of size ``SKETCH_DIMENSIONS``.

    Random signs preserve cosine similarity in expectation.
    """
    sign = 1 - 2 * pmod(F.hash("axis"), lit(2))
    buckets = entries.groupBy(
        "ticker", pmod("axis", lit(SKETCH_DIMENSIONS)).alias("axis")
    )
    return _to_sparse_vectors(buckets.agg(F.sum(sign * col("weight")).alias("weight")))


@dataclass(frozen=True)
class CellSearch:
    """An IVF-style nearest neighbour search over ``vectors``.

    ``homes`` assigns each vector to one cell, and ``visits`` lists the cells each query probes.
    """

    vectors: DataFrame
    homes: DataFrame
    visits: DataFrame
    shard_tickers: int

    @classmethod
    def plan(
        cls,
        vectors: DataFrame,
        k: int,
        recall: float,
        shard_tickers: int = TICKERS_PER_SHARD,
        ground_truth: DataFrame | None = None,
    ) -> "CellSearch":
        """Plan a search that probes the fewest cells needed to reach the target ``recall``.

        ``ground_truth`` defaults to a sample's exact neighbours among the given ``vectors``.
        """
        rankings = materialize(_rank_cells(vectors, shard_tickers))
        assignments = rankings.where(col("depth") == 1).select("ticker", "cell")
        if ground_truth is None:
            single_cell = vectors.select("ticker", lit("").alias("cell"))
            exact_search = cls(
                vectors,
                single_cell,
                _sample_vectors(single_cell, RECALL_SAMPLE_SIZE, "audit"),
                shard_tickers,
            )
            ground_truth = exact_search.nearest(k)
        probe_depth = _estimate_probe_depth(ground_truth, rankings, assignments, recall)
        return cls(
            vectors,
            assignments,
            _select_probe_cells(rankings, assignments, probe_depth, k),
            shard_tickers,
        )

    def nearest(self, k: int) -> DataFrame:
        queries, members = (
            self.vectors.join(cells, "ticker") for cells in (self.visits, self.homes)
        )
        candidates = _search_cells(queries, members, k + 1, self.shard_tickers)
        return _select_top_candidates(candidates.where(col("ticker") != col("peer")), k)


def _split_into_segments(entries: DataFrame) -> DataFrame:
    """Split full histories into segments of size ``SKETCH_DIMENSIONS``, one ``cell`` per segment.

    Every ticker also gets a zero vector in a shared cell, so pairs with no overlapping segment
    are still compared.
    """
    cell = floor(col("axis") / SKETCH_DIMENSIONS).cast("string")
    segmented = entries.withColumns(
        {"cell": cell, "axis": pmod("axis", lit(SKETCH_DIMENSIONS))}
    )
    zero_columns = {"cell": lit(""), "axis": lit(0), "weight": lit(0.0)}
    zero_entries = entries.select("ticker").distinct().withColumns(zero_columns)
    return _to_sparse_vectors(
        segmented.select(zero_entries.columns).union(zero_entries), "cell"
    )


def _find_exact_neighbours(
    queries: DataFrame, segments: DataFrame, k: int, shard_tickers: int
) -> DataFrame:
    """Find each query's exact neighbours by brute force, summing dot products across segments."""
    products = _search_cells(queries, segments, None, shard_tickers)
    return _rank_by_summed_products(products.where(col("ticker") != col("peer")), k)


def _rerank_candidates(candidates: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Rerank each ticker's candidates by exact cosine similarity and keep the top ``k``."""
    pairs = materialize(candidates.select("ticker", "peer"))
    peer_entries = entries.withColumnsRenamed(
        {"ticker": "peer", "weight": "peer_weight"}
    )
    product = coalesce(col("weight") * col("peer_weight"), lit(0.0))
    joined = pairs.join(entries, "ticker").join(peer_entries, ["peer", "axis"], "left")
    return _rank_by_summed_products(joined.withColumn("similarity", product), k)


def _rank_by_summed_products(products: DataFrame, k: int) -> DataFrame:
    similarities = products.groupBy("ticker", "peer").agg(
        F.sum("similarity").alias("similarity")
    )
    return _select_top_candidates(similarities, k).select(
        "ticker", "position", "peer", "similarity"
    )


def _measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall against the ground truth. Ties with the last true neighbour count as hits."""
    thresholds = ground_truth.groupBy("ticker").agg(
        (F.min("similarity") - ROUNDING_TOLERANCE).alias("least")
    )
    hits = results.join(thresholds, "ticker").where(col("similarity") >= col("least"))
    total = ground_truth.count()
    return hits.count() / total if total else 1.0


def _add_recall_margin(recall: float) -> float:
    """Raise the target recall by one standard error, since recall is measured on a sample."""
    return min(recall + math.sqrt(recall * (1 - recall) / RECALL_SAMPLE_SIZE), 1.0)


def _normalize_entries(entries: DataFrame, min_entries: int = 1) -> DataFrame:
    norms = entries.groupBy("ticker").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm"), count("*").alias("size")
    )
    return entries.join(norms.where(col("size") >= min_entries), "ticker").select(
        "ticker",
        "axis",
        coalesce(try_divide("weight", "norm"), lit(0.0)).alias("weight"),
    )


def _to_sparse_vectors(entries: DataFrame, *keys: str) -> DataFrame:
    pairs = collect_list(struct("axis", "weight")).alias("all")
    grouped = entries.groupBy("ticker", *keys).agg(pairs)
    axes = col("all.axis").alias("axes")
    weights = col("all.weight").alias("weights")
    return grouped.select("ticker", *keys, axes, weights)


def _select_top_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    return get_top_n_per_key(
        candidates, ["ticker"], [desc("similarity"), "peer"], limit
    )


def _sample_vectors(vectors: DataFrame, size: int, salt: str) -> DataFrame:
    hash_ordered = vectors.select("ticker").orderBy(
        xxhash64(lit(salt), "ticker"), "ticker"
    )
    return vectors.join(hash_ordered.limit(size), "ticker", "left_semi")


def _rank_cells(vectors: DataFrame, shard_tickers: int) -> DataFrame:
    """Rank cells for each ticker by centroid similarity, where ``depth`` 1 is the nearest.

    Centroids are initialized from random tickers, then updated with one k-means iteration to
    balance cell sizes.
    """
    cell_count = math.isqrt(vectors.count()) + 1

    def find_nearest_centroids(centroids: DataFrame, limit: int) -> DataFrame:
        inputs = (
            df.withColumn("cell", lit("")) for df in (vectors, materialize(centroids))
        )
        return _select_top_candidates(
            _search_cells(*inputs, limit, shard_tickers), limit
        )

    cell_sums = (
        vectors.join(
            find_nearest_centroids(_sample_vectors(vectors, cell_count, "centre"), 1),
            "ticker",
        )
        .select("peer", inline(arrays_zip("axes", "weights")))
        .groupBy(col("peer").alias("ticker"), col("axes").alias("axis"))
        .agg(F.sum("weights").alias("weight"))
    )
    ranked = find_nearest_centroids(
        _to_sparse_vectors(_normalize_entries(materialize(cell_sums))), cell_count
    )
    return ranked.select(
        "ticker", col("peer").alias("cell"), col("position").alias("depth")
    )


def _estimate_probe_depth(
    ground_truth: DataFrame, rankings: DataFrame, assignments: DataFrame, recall: float
) -> int:
    """Estimate how many cells each ticker must probe to reach the target ``recall``."""
    peer_cells = ground_truth.join(
        assignments.withColumnRenamed("ticker", "peer"), "peer"
    )
    depths = peer_cells.join(rankings, ["ticker", "cell"])
    return (
        depths.agg(percentile_approx("depth", _add_recall_margin(recall))).first()[0]
        or 1
    )


def _select_probe_cells(
    rankings: DataFrame, assignments: DataFrame, probe_depth: int, k: int
) -> DataFrame:
    """Select each ticker's nearest ``probe_depth`` cells, or more to cover ``k`` other tickers."""
    rankings_with_size = rankings.join(
        assignments.groupBy("cell").agg(count("*").alias("size")), "cell"
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("ticker").orderBy("depth")
    ) - col("size")
    should_probe = (col("depth") <= probe_depth) | (col("seen") <= k)
    return (
        rankings_with_size.withColumn("seen", preceding_count)
        .where(should_probe)
        .select("ticker", "cell")
    )


def _search_cells(
    queries: DataFrame, members: DataFrame, limit: int | None, shard_tickers: int
) -> DataFrame:
    """Return candidates that include each query's top ``limit`` matches in its probed cells.

    Large cells are split into a grid of bounded-size tiles, with query shards as rows and member
    shards as columns. Each tile emits only its top matches, or all pairs if ``limit`` is None.
    """

    def count_shards(vectors: DataFrame, name: str) -> DataFrame:
        return vectors.groupBy("cell").agg(ceil(count("*") / shard_tickers).alias(name))

    grid = count_shards(queries, "row_count").join(
        count_shards(members, "column_count"), "cell"
    )

    def assign_tiles(
        vectors: DataFrame, shard_dim: str, replicate_dim: str
    ) -> DataFrame:
        return (
            vectors.join(grid, "cell")
            .withColumn(shard_dim, pmod(xxhash64("ticker"), f"{shard_dim}_count"))
            .withColumn(
                replicate_dim,
                explode(sequence(lit(0), col(f"{replicate_dim}_count") - 1)),
            )
        )

    tiles = assign_tiles(
        queries.withColumn("is_seeker", lit(True)), "row", "column"
    ).unionByName(
        assign_tiles(members.withColumn("is_seeker", lit(False)), "column", "row")
    )
    return tiles.groupBy("cell", "row", "column").applyInPandas(
        _make_tile_search_fn(limit), "ticker string, peer string, similarity double"
    )


def _make_tile_search_fn(limit: int | None) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a self-contained tile search function, so executors do not need this package."""

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tickers = tile["ticker"].to_numpy()
        is_query = tile["is_seeker"].to_numpy()
        row_indices = np.repeat(np.arange(len(tile)), tile["axes"].map(len))
        axes, weights = (
            np.concatenate(tile[name].to_numpy()) for name in ("axes", "weights")
        )
        dense = np.zeros((len(tile), axes.max() + 1))
        dense[row_indices, axes] = weights
        similarities = dense[is_query] @ dense[~is_query].T
        top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :limit]
        return pd.DataFrame(
            {
                "ticker": np.repeat(tickers[is_query], top_indices.shape[1]),
                "peer": tickers[~is_query][top_indices].ravel(),
                "similarity": np.take_along_axis(
                    similarities, top_indices, axis=1
                ).ravel(),
            }
        )

    return search_tile
