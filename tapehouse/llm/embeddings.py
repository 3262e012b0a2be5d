"""Near-duplicate vector detection using a pivot-permutation index.

Similar vectors tend to have the same nearest pivots (Amato and Savino, 2008; Tellez et al., 2011).
Each vector's signature is its nearest pivots in order, and the vector is added to the inverted
lists of the first few. Vectors in the same list are candidates if their signatures share enough
pivots, and are linked if their cosine similarity, in double precision, meets the threshold.

There are no false positives, but some links are missed, especially in dense regions. Recall is
therefore audited: a sample of vectors is compared with all others, and the search is widened until
it finds 95% of their links, falling back to all pairs if necessary. ``measure_recall`` measures
recall on any fraction of a table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tapehouse.functions.columns import is_finite
from tapehouse.llm.arrays import to_list_array
from tapehouse.llm.linking import summarize_node_links, link_within_cores, link_groups
from tapehouse.llm.tasks import Fields, with_computed_columns
from tapehouse.sources.workspace import eager_shuffle_cleanup, materialize

BLOCK_VECTORS = 1_000
MAX_COSINES_PER_BATCH = 4_000_000
FLOAT_TOLERANCE = 1e-9
FIRST_LISTED = 8
AUDIT_SAMPLE_SIZE = 2_000


@dataclass(frozen=True)
class PermutationSearch:
    """Search settings. Increasing ``listed`` or decreasing ``min_shared`` improves recall.

    If ``listed`` is not set, it starts at ``FIRST_LISTED`` and the search widens until the audit
    reaches the target ``recall``. A ``recall`` of 1 compares all pairs.

    Pivots are sampled from the n distinct vectors. The sample size is the initial ``listed`` times
    sqrt(n), so inverted lists grow only with sqrt(n). ``max_pivot_values`` caps the number of vector
    elements in the pivot and audit samples, which bounds the data collected and broadcast.
    """

    threshold: float = 0.9
    described: int = 24
    listed: int | None = None
    min_shared: int = 4
    max_pivot_values: int = 1 << 23
    recall: float = 0.95

    def widened(self) -> "PermutationSearch":
        """Return a search that uses twice as many lists and verifies every pair sharing a list."""
        return replace(
            self, listed=2 * self.listed, described=2 * self.listed, min_shared=1
        )

    def links(self, tile: pa.Table, pair_mask: np.ndarray) -> np.ndarray:
        """Find links in one inverted list. Each pair is checked only in its first shared list."""
        pivots = pc.list_flatten(tile["pivots"]).to_numpy().reshape(len(tile), -1)
        listed_pivots = pivots[:, : self.listed]
        is_earlier = listed_pivots < tile["group"][0].as_py()
        candidates = pair_mask & (_count_shared_pivots(listed_pivots, is_earlier) == 0)
        if self.min_shared > 1:
            candidates &= _count_shared_pivots(pivots, True) >= min(
                self.min_shared, pivots.shape[1]
            )
        return self.verified(tile, candidates)

    def verified(self, tile: pa.Table, candidates: np.ndarray) -> np.ndarray:
        """Filter a candidate mask to the pairs whose cosine similarity meets the threshold."""
        row_indices = np.flatnonzero(candidates.any(axis=0) | candidates.any(axis=1))
        unit_vectors, dims = _normalize_vectors(tile["vector"].take(row_indices))
        is_similar = (unit_vectors @ unit_vectors.T >= self.threshold) & (
            dims[:, None] == dims
        )
        candidates[np.ix_(row_indices, row_indices)] &= is_similar
        return candidates


def deduplicate_vectors(
    df: DataFrame,
    search: PermutationSearch = PermutationSearch(),
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_links``, ``component_id`` and ``kept`` flag.

    ``n_links`` counts the other rows linked directly, including exact duplicates. The component id
    is the component's minimum key, and that row is kept. Vectors of different dimensions are never
    linked. Null, empty and zero vectors have no links, nor do vectors with a null or non-finite
    element. A row with a null key has no links and no component, and is kept.
    """
    prepared = _prepare_vectors(df, key, vector_col)
    nodes = materialize(
        prepared.filter(col("digest").isNotNull())
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("node"), count("*").alias("copies"))
    )

    links = _find_links_with_recall_audit(nodes, search)

    component_id = coalesce("component_id", "id")
    return prepared.join(summarize_node_links(nodes, links), "digest", "left").select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def measure_recall(
    df: DataFrame,
    results: DataFrame,
    search: PermutationSearch = PermutationSearch(),
    key: str = "vec_id",
    vector_col: str = "embedding",
    every: int = 100,
) -> float:
    """Return the recall of ``results``, the output of ``deduplicate_vectors`` for ``df``.

    Rows whose key is divisible by ``every`` are compared with all rows by brute force, in blocks of
    about ``max_pivot_values`` vector elements. If they have no links, the recall is 1.
    """
    nodes = materialize(
        _prepare_vectors(df, key, vector_col)
        .filter(col("digest").isNotNull())
        .groupBy("digest", "vector")
        .agg(
            count("*").alias("copies"), count_if(col("id") % every == 0).alias("probes")
        )
    )
    probes = materialize(nodes.filter(col("probes") > 0))
    n_blocks = math.ceil(_total(probes, F.size("vector")) / search.max_pivot_values)
    n_close = 0
    for block_id in range(n_blocks):
        block = probes.filter(
            pmod(xxhash64("digest"), lit(n_blocks)) == block_id
        ).toArrow()
        count_similar = partial(
            _count_similar_probes, probes=block, threshold=search.threshold
        )
        counts = with_computed_columns(
            nodes, col("vector"), count_similar, "n_close long"
        )
        n_close += _total(counts, col("n_close") * col("copies"))
    n_true = n_close - _total(probes, col("probes"))
    n_found = _total(results.filter(col(key) % every == 0), col("n_links"))
    return n_found / n_true if n_true else 1.0


@dataclass(frozen=True)
class PivotIndex:
    """Pivots stored as unit vectors, with their original dimensions."""

    search: PermutationSearch
    pivots: np.ndarray
    lengths: np.ndarray

    @classmethod
    def sample(cls, nodes: DataFrame, search: PermutationSearch) -> "PivotIndex":
        """Sample pivots by hash, dropping near duplicates of earlier pivots.

        Otherwise a large cluster of near duplicates would contain many pivots, and its members
        would be assigned to different lists and never compared.
        """
        sampled = _sample_nodes(nodes, search, "pivot")
        unit_vectors, dims = _normalize_vectors(sampled["vector"])
        is_first = np.ones(len(unit_vectors), bool)
        for chunk in _batch_slices(len(unit_vectors), len(unit_vectors)):
            is_similar = (
                unit_vectors[chunk] @ unit_vectors[: chunk.stop].T >= search.threshold
            )
            is_first[chunk] = ~np.tril(is_similar, chunk.start - 1).any(axis=1)
        return cls(search, unit_vectors[is_first], dims[is_first])

    def describe(self, vectors: pa.Array) -> Fields:
        """Return each vector's nearest ``pivots`` in order, and its ``core``, if any.

        A vector is in its nearest pivot's core if it is within half the threshold angle of it. By
        the triangle inequality, all vectors in a core are linked and need no comparison.
        """
        k = min(self.search.described, len(self.pivots))
        core_threshold = math.sqrt((1 + self.search.threshold) / 2) + FLOAT_TOLERANCE
        nearest = np.zeros((len(vectors), k), np.int32)
        in_core = np.zeros(len(vectors), bool)
        for chunk in _batch_slices(len(vectors), max(self.pivots.shape)):
            unit_vectors, dims = _normalize_vectors(vectors[chunk])
            width = min(unit_vectors.shape[1], self.pivots.shape[1])
            cosines = unit_vectors[:, :width] @ self.pivots[:, :width].T
            top_k = np.argpartition(cosines, -k, axis=1)[:, -k:]
            cosines = np.take_along_axis(cosines, top_k, axis=1)
            nearest[chunk] = np.take_along_axis(
                top_k, np.lexsort((top_k, -cosines)), axis=1
            )
            has_same_dim = dims == self.lengths[nearest[chunk, 0]]
            in_core[chunk] = has_same_dim & (cosines.max(axis=1) >= core_threshold)
        return {
            "pivots": to_list_array(nearest.ravel(), np.full(len(vectors), k)),
            "core": pa.array(nearest[:, 0], mask=~in_core),
        }


def _find_links_with_recall_audit(
    nodes: DataFrame, search: PermutationSearch
) -> DataFrame:
    """Find links, widening the search until it passes the recall audit unless ``listed`` is set."""
    is_fixed = search.listed is not None
    search = search if is_fixed else replace(search, listed=FIRST_LISTED)
    index = PivotIndex.sample(nodes, search)
    indexed = _index_nodes(nodes, index)
    core_links = link_within_cores(indexed)
    if is_fixed:
        return _build_adjacency_lists(indexed, search).union(core_links)

    if search.recall < 1:
        probes = _sample_nodes(
            indexed.drop("pivots"), search, "audit", AUDIT_SAMPLE_SIZE
        )
        ground_truth = materialize(_count_true_links(indexed, probes, search.threshold))
        while True:
            with eager_shuffle_cleanup(nodes.sparkSession):
                links = materialize(_build_adjacency_lists(indexed, search))
            if _estimate_recall_lower_bound(links, ground_truth) >= search.recall:
                return links.union(core_links)
            search = search.widened()
            # Beyond this point the lists would produce more pairs than an all-pairs comparison.
            if search.listed**2 >= len(index.pivots):
                break
            indexed = _index_nodes(nodes, replace(index, search=search))
    single_group = indexed.drop("pivots").withColumns({"group": lit(0), "load": lit(1)})
    return link_groups(single_group, search.verified, BLOCK_VECTORS).union(core_links)


def _sample_nodes(
    nodes: DataFrame, search: PermutationSearch, salt: str, min_size: int = 0
) -> pa.Table:
    """Collect a hash-based sample whose size grows with the square root of the node count."""
    n_nodes, max_dim = nodes.agg(count("*"), F.max(F.size("vector"))).first()
    max_size = max(search.max_pivot_values // (max_dim or 1), 1)
    target_size = math.ceil((search.listed or FIRST_LISTED) * math.sqrt(n_nodes))
    size = min(max(target_size, min_size), max_size)
    bucket = pmod(xxhash64("node", lit(salt)), lit(max(n_nodes, 1)))
    return (
        nodes.filter(bucket < 2 * size + 100)
        .orderBy(bucket, "node")
        .limit(size)
        .toArrow()
    )


def _index_nodes(nodes: DataFrame, index: PivotIndex) -> DataFrame:
    schema = "pivots array<int>, core long"
    return materialize(
        with_computed_columns(
            nodes.drop("digest"), col("vector"), index.describe, schema
        )
    )


def _build_adjacency_lists(indexed: DataFrame, search: PermutationSearch) -> DataFrame:
    postings = indexed.select(
        "*",
        explode(F.slice("pivots", 1, search.listed)).alias("group"),
        lit(1).alias("load"),
    )
    return link_groups(postings, search.links, BLOCK_VECTORS)


def _count_true_links(
    indexed: DataFrame, probes: pa.Table, threshold: float
) -> DataFrame:
    """Count each probe's links outside its core by brute force, returning nonzero ``n_true`` only.

    Links within a core are never missed, so including a large core would mask missed links.
    """
    broadcast_probes = indexed.sparkSession.sparkContext.broadcast(probes)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_vectors, probe_dims = _normalize_vectors(broadcast_probes.value["vector"])
        probe_ids = broadcast_probes.value["node"].to_numpy()
        probe_cores = broadcast_probes.value["core"].fill_null(-1).to_numpy()
        n_true = np.zeros(len(probe_ids), np.int64)
        for batch in batches:
            for chunk in _batch_slices(len(batch), max(probe_vectors.shape)):
                unit_vectors, dims = _normalize_vectors(batch["vector"][chunk])
                width = min(unit_vectors.shape[1], probe_vectors.shape[1])
                is_link = (
                    unit_vectors[:, :width] @ probe_vectors[:, :width].T >= threshold
                )
                is_link &= dims[:, None] == probe_dims
                is_link &= batch["node"][chunk].to_numpy()[:, None] != probe_ids
                is_link &= (
                    batch["core"][chunk].fill_null(-2).to_numpy()[:, None]
                    != probe_cores
                )
                row_indices, probe_indices = np.nonzero(is_link)
                np.add.at(
                    n_true,
                    probe_indices,
                    batch["copies"][chunk].to_numpy()[row_indices],
                )
        yield pa.record_batch(
            {"node": probe_ids[n_true > 0], "n_true": n_true[n_true > 0]}
        )

    counts = indexed.drop("pivots").mapInArrow(count_links, "node long, n_true long")
    return counts.groupBy("node").agg(F.sum("n_true").alias("n_true"))


def _estimate_recall_lower_bound(links: DataFrame, ground_truth: DataFrame) -> float:
    """Estimate recall as the lower of the overall recall and the mean per-probe recall.

    Two standard errors are subtracted to allow for sampling error.
    """
    probes = (
        ground_truth.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_found")), "node", "left"
        )
        .fillna(0, "n_found")
        .withColumn("share", col("n_found") / col("n_true"))
    )
    recall = least(F.sum("n_found") / F.sum("n_true"), avg("share"))
    standard_error = sqrt(try_divide(var_pop("share"), count("*")))
    return probes.agg(coalesce(recall - 2 * standard_error, lit(1.0))).first()[0]


def _prepare_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Select ``id``, ``vector`` and a ``digest``, which is null if the row cannot be linked."""
    vector = col(vector_col)
    row_id = col(key).cast("long")
    is_valid = (
        row_id.isNotNull()
        & forall(vector, lambda value: value.isNotNull() & is_finite(value))
        & exists(vector, lambda value: value != 0)
    )
    digest = when(is_valid, array(*[xxhash64(lit(seed), vector) for seed in (0, 1)]))
    return df.select(row_id.alias("id"), vector.alias("vector"), digest.alias("digest"))


def _total(df: DataFrame, values: Column) -> int:
    return df.agg(F.sum(values)).first()[0] or 0


def _count_similar_probes(
    vectors: pa.Array, probes: pa.Table, threshold: float
) -> Fields:
    """For each vector, count the probe rows whose cosine similarity meets the threshold."""
    probe_vectors, probe_dims = _normalize_vectors(probes["vector"])
    n_close = np.zeros(len(vectors), np.int64)
    for chunk in _batch_slices(len(vectors), max(probe_vectors.shape)):
        unit_vectors, dims = _normalize_vectors(vectors[chunk])
        width = min(unit_vectors.shape[1], probe_vectors.shape[1])
        is_similar = unit_vectors[:, :width] @ probe_vectors[:, :width].T >= threshold
        is_similar &= dims[:, None] == probe_dims
        n_close[chunk] = is_similar @ probes["probes"].to_numpy()
    return {"n_close": n_close}


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return valid vectors as zero-padded, L2-normalized rows, with their original dimensions."""
    dims = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(dims), dims.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Scale first to avoid overflow or underflow when squaring very large or small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), dims


def _count_shared_pivots(pivots: np.ndarray, mask: np.ndarray | bool) -> np.ndarray:
    """Count the pivots shared by each pair of rows, considering only those selected by ``mask``."""
    unique_pivots, inverse = np.unique(pivots, return_inverse=True)
    inverse, n_rows = inverse.reshape(pivots.shape), len(pivots)
    incidence = np.zeros(
        (len(unique_pivots), n_rows), np.min_scalar_type(pivots.shape[1])
    )
    incidence[inverse, np.arange(n_rows)[:, None]] = mask
    return sum(incidence[column] for column in inverse.T)


def _batch_slices(n_rows: int, width: int) -> list[slice]:
    step = max(MAX_COSINES_PER_BATCH // max(width, 1), 1)
    return [slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step)]
