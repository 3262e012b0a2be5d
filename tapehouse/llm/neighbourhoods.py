"""Lossless blocking of a corpus into candidate groups that never split a near-duplicate pair.

Unrelated texts all have a Jaccard distance close to 1 from any pivot, so pivots cannot separate
them. Pivots are effective within a candidate group, where distances vary.

When two similar sets are hash-partitioned, a known minimum number of their partitions are equal
(Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015). A set
with too few shared partition signatures therefore has no match, which prunes most documents without
shuffling their shingles. Two similar sets also share one of their rarest signatures, so only those
are used to form groups (prefix filtering). Texts that are mostly boilerplate can still end up in
one group. Individual shingles separate them, but that is more expensive, so it is done only for
large groups that pivots have failed to split.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapehouse.llm.linking import find_connected_components
from tapehouse.llm.shingles import Shingling
from tapehouse.llm.tasks import with_computed_columns
from tapehouse.sources.workspace import broadcast_if_small, materialize


def find_candidate_groups(
    texts_df: DataFrame, nodes_df: DataFrame, shingling: Shingling
) -> DataFrame:
    """Return each ``node`` that may have a match, with its ``copies``, ``shingles`` and ``group``.

    ``texts_df`` has all documents as ``node`` and ``text``. ``nodes_df`` has one row per distinct
    shingle set.
    """
    stats_df = materialize(_build_signature_stats(texts_df, shingling))
    candidates_df = broadcast_if_small(
        materialize(_filter_candidate_nodes(nodes_df, stats_df))
    )
    candidate_texts_df = texts_df.join(
        candidates_df.withColumnRenamed("digest", "wanted"), "node"
    ).distinct()
    sets_df = with_computed_columns(
        candidate_texts_df, col("text"), shingling.contents, shingling.CONTENT
    )
    sets_df = sets_df.filter(col("digest") == col("wanted"))
    sets_df = materialize(sets_df.select("node", "copies", "shingles"))

    signatures_df = _explode_signatures(sets_df, "shingles", shingling)
    shared_stats_df = stats_df.filter(col("frequency") > 1)
    groups_df = _group_by_shared_signatures(
        signatures_df.join(shared_stats_df, ["parts", "signature"]), "parts"
    )
    return sets_df.join(broadcast_if_small(groups_df), "node")


def assign_subgroups(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Add a ``subgroup`` column that splits each ``group`` without separating any matching pair.

    Individual shingles serve as signatures, and a match must share at least the ``threshold``
    fraction of a set's shingles. ``subgroup`` is null for sets with no candidate match.
    """
    members_df = sets_df.withColumn("member", xxhash64("group", "node"))
    min_overlap = (
        size("shingles").cast("long") * threshold.numerator / threshold.denominator
    )
    signatures_df = members_df.select(
        "group",
        col("member").alias("node"),
        ceil(min_overlap).alias("needed"),
        explode("shingles").alias("signature"),
    )
    shared_stats_df = materialize(
        _aggregate_signatures(signatures_df, "group").filter(col("frequency") > 1)
    )
    shared_signatures_df = signatures_df.join(
        broadcast_if_small(shared_stats_df), ["group", "signature"]
    )
    subgroups_df = _group_by_shared_signatures(shared_signatures_df, "group").toDF(
        "member", "subgroup"
    )
    return members_df.join(broadcast_if_small(subgroups_df), "member", "left").drop(
        "member"
    )


def _explode_signatures(
    df: DataFrame, input_col: str, shingling: Shingling
) -> DataFrame:
    with_signatures_df = with_computed_columns(
        df, col(input_col), shingling.signatures, shingling.SIGNATURES
    )
    partitionings_df = with_signatures_df.select("node", inline_outer("cuts"))
    return partitionings_df.select(
        "node", "parts", "needed", explode("signatures").alias("signature")
    )


def _build_signature_stats(texts_df: DataFrame, shingling: Shingling) -> DataFrame:
    """Compute each signature's ``frequency`` and minimum node ID (``holder``).

    Signatures that occur only once are collapsed into a count per node and partitioning.
    """
    frequencies_df = _aggregate_signatures(
        _explode_signatures(texts_df, "text", shingling), "parts"
    )
    shared_signature = when(col("frequency") > 1, col("signature")).alias("signature")
    return frequencies_df.groupBy(
        "holder", "parts", "frequency", shared_signature
    ).count()


def _filter_candidate_nodes(nodes_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Keep the nodes that have enough shared signatures for a match to be possible."""
    slack_df = nodes_df.select("node", inline("cuts"))
    unique_penalties_df = stats_df.filter(col("frequency") == 1).select(
        col("holder").alias("node"), "parts", (-col("count")).alias("spare")
    )
    eligible_df = (
        slack_df.unionByName(unique_penalties_df)
        .groupBy("node", "parts")
        .agg((F.sum("spare") >= 0).alias("is_enough"))
        .filter("is_enough")
    )
    return nodes_df.join(eligible_df, "node", "left_semi").select(
        "node", "digest", "copies"
    )


def _aggregate_signatures(signatures_df: DataFrame, group_col: str) -> DataFrame:
    grouped = signatures_df.groupBy(group_col, "signature")
    return grouped.agg(count("*").alias("frequency"), F.min("node").alias("holder"))


def _group_by_shared_signatures(
    shared_signatures_df: DataFrame, group_col: str
) -> DataFrame:
    """Group nodes into connected components using prefix filtering.

    Each node gets an edge to the ``holder`` of each of its shared signatures, except for the
    ``needed - 1`` most frequent ones.
    """
    sorted_by_frequency = sort_array(
        collect_list(struct("frequency", "signature", "holder"))
    )
    holders_df = shared_signatures_df.groupBy("node", group_col).agg(
        sorted_by_frequency["holder"].alias("holders"),
        (count("*") - F.min("needed") + 1).alias("prefix"),
    )
    prefix_holders = array_distinct(
        F.slice("holders", 1, greatest("prefix", lit(0)).cast("int"))
    )
    edges_df = holders_df.select(
        col("node").alias("child"), explode(prefix_holders).alias("parent")
    )
    components_df = find_connected_components(
        materialize(edges_df.filter(col("child") != col("parent")))
    )
    endpoints = explode(array("child", "parent")).alias("node")
    return materialize(
        components_df.select(endpoints, col("parent").alias("group")).distinct()
    )
