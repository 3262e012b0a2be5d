"""Near-duplicate document detection using exact Jaccard similarity of word shingles.

Documents with identical shingle sets are collapsed into one node. ``find_candidate_groups`` groups
the nodes, ``voronoi`` runs a similarity join within each group, and ``linking`` computes the
connected components.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from tapehouse.llm.linking import summarize_node_links
from tapehouse.llm.neighbourhoods import find_candidate_groups
from tapehouse.llm.shingles import Shingling
from tapehouse.llm.tasks import sanitize_text, with_computed_columns
from tapehouse.llm.voronoi import REGION_LOAD, link_sets
from tapehouse.sources.workspace import (
    broadcast_if_small,
    eager_shuffle_cleanup,
    materialize,
)

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    region_load: int = REGION_LOAD,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Two rows are linked if their similarity is greater than or equal to the threshold. ``n_links``
    counts the other rows linked directly, including exact duplicates. The component id is the
    component's minimum id. Texts without words have no links. Rows with a null id have no links and
    a null component. ``region_load`` controls task size and does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    shingling = Shingling(shingle_words, Fraction(threshold).limit_denominator())
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), sanitize_text().alias("text")
    )
    summaries = with_computed_columns(
        texts, col("text"), shingling.summaries, shingling.SUMMARY
    )
    is_valid = col("node").isNotNull() & (col("n_shingles") > 0)
    summaries = summaries.withColumn("digest", when(is_valid, col("digest")))
    summaries = materialize(summaries.drop("text"))
    nodes = materialize(
        summaries.filter(is_valid)
        .groupBy("digest", "cuts")
        .agg(F.min("node").alias("node"), count("*").alias("copies"))
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        groups = find_candidate_groups(
            texts.filter(col("node").isNotNull()), nodes, shingling
        )
        linked = summarize_node_links(
            nodes, link_sets(groups, shingling.threshold, region_load)
        )
    return summaries.join(linked, "digest", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("component_id", "node").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the minimum id in each component, with its columns unchanged.

    If that row is duplicated, one copy is kept. All rows without links are kept.
    """
    is_first = col("doc_id") == col("component_id")
    duplicate_ids = (
        find_near_duplicates(docs, shingle_words, threshold)
        .filter(col("n_links") > 0)
        .groupBy("doc_id")
        .agg(bool_or(is_first).alias("is_first"), count("*").alias("rows"))
        .filter(~col("is_first") | (col("rows") > 1))
    )
    duplicate_ids = materialize(duplicate_ids)
    unique_docs = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    repeated_docs = docs.join(
        broadcast_if_small(duplicate_ids.filter("is_first")), "doc_id", "left_semi"
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id"])).to(
        docs.schema
    )
