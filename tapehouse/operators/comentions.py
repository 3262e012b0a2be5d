"""Co-mention graph of tickers that appear in the same articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tapehouse.functions.columns import ColumnOrName
from tapehouse.functions.text import extract_tickers
from tapehouse.operators.graphs import find_component_roots, page_rank
from tapehouse.sources.workspace import materialize

# Articles that mention more tickers than this become hub nodes instead of pairwise links.
MAX_PAIRWISE_TICKERS = 8


def extract_ticker_mentions(news: DataFrame) -> DataFrame:
    """Return the distinct (``id``, ``ticker``) mentions across all records of each article."""
    mentions = news.filter(col("id") != "").select(
        "id", explode(extract_tickers()).alias("ticker")
    )
    return mentions.distinct()


def find_comention_groups(news: DataFrame) -> DataFrame:
    """Assign each mentioned ticker to its connected component in the co-mention graph."""
    mentions = materialize(extract_ticker_mentions(news))
    # Linking each ticker to its article's minimum ticker yields the same components as all pairs.
    min_tickers = mentions.groupBy("id").agg(F.min("ticker").alias("parent"))
    edges = mentions.join(min_tickers, "id").select(
        col("ticker").alias("child"), "parent"
    )
    roots = find_component_roots(edges).withColumnsRenamed(
        {"child": "ticker", "parent": "group_id"}
    )
    non_root_counts = roots.groupBy("group_id").agg(count("*").alias("others"))
    return (
        mentions.groupBy("ticker")
        .agg(count("*").alias("article_count"))
        .join(roots, "ticker", "left")
        .withColumn("group_id", coalesce("group_id", "ticker"))
        .join(non_root_counts, "group_id", "left")
        .withColumn("group_size", 1 + coalesce("others", lit(0)))
        .select("ticker", "group_id", "group_size", "article_count")
    )


def compute_comention_centrality(
    news: DataFrame,
    damping: float = 0.85,
    max_pairwise_tickers: int = MAX_PAIRWISE_TICKERS,
) -> DataFrame:
    """Compute PageRank for co-mentioned tickers, weighting links by their shared article count.

    Most articles are aggregated into weighted links, which are far fewer than the articles. An
    article that mentions many tickers would generate too many pairs, so it becomes a hub node that
    sums its tickers' scores and propagates the sum back. Both representations give the same result.
    """
    mentions = materialize(extract_ticker_mentions(news))
    ticker_counts = (
        mentions.groupBy("id").agg(count("*").alias("width")).filter(col("width") > 1)
    )
    comentions = materialize(mentions.join(ticker_counts, "id"))
    is_hub = col("width") > max_pairwise_tickers
    tickers = materialize(
        comentions.groupBy("ticker")
        .agg(
            F.sum(col("width") - 1).alias("link_weight"), count_if(is_hub).alias("hubs")
        )
        .withColumn("number", monotonically_increasing_id())
    )
    links = materialize(_build_weighted_links(comentions.filter(~is_hub), tickers))
    if comentions.filter(is_hub).isEmpty():
        transitions = [links]
        reachable_counts = links.groupBy("node").agg(count("*").alias("reached"))
    else:
        hub_members = comentions.filter(is_hub).join(tickers, "ticker")
        transitions = [
            materialize(hop)
            for hop in _build_hub_transitions(links, hub_members, tickers)
        ]
        reachable_counts = _count_reachable_tickers(links, hub_members, tickers)
    nodes = tickers.withColumn("node", col("ticker"))
    return (
        nodes.join(reachable_counts, "node")
        .join(page_rank(nodes, transitions, damping), "node")
        .select(
            "ticker", (col("reached") - 1).alias("neighbours"), "link_weight", "score"
        )
    )


def _select_edges(
    df: DataFrame, source: ColumnOrName, target: ColumnOrName, weight: ColumnOrName
) -> DataFrame:
    return df.select(source, target, weight).toDF("node", "target", "share")


def _build_weighted_links(non_hub_mentions: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute normalized ticker-to-ticker transition weights from non-hub articles.

    Each ticker also gets a self-loop that cancels its own contribution to the scores hubs return.
    """
    pair_weights = (
        non_hub_mentions.groupBy("id")
        .agg(collect_list("ticker").alias("named"))
        .select(explode("named").alias("ticker"), "named")
        .select("ticker", explode(array_remove("named", col("ticker"))).alias("other"))
        .groupBy("ticker", "other")
        .agg(count("*").alias("weight"))
    )
    self_loops = tickers.select(
        "ticker", col("ticker").alias("other"), (-col("hubs")).alias("weight")
    )
    weighted_links = pair_weights.unionByName(self_loops).join(tickers, "ticker")
    return _select_edges(
        weighted_links, "ticker", "other", col("weight") / col("link_weight")
    )


def _build_hub_transitions(
    links: DataFrame, hub_members: DataFrame, tickers: DataFrame
) -> list[DataFrame]:
    """Build two transition tables: tickers to linked tickers and hubs, then hubs back to tickers."""
    # No ticker starts with "#", so hub IDs cannot collide with tickers.
    hub_id = concat(lit("#"), "id")
    hub_in_edges = _select_edges(hub_members, "ticker", hub_id, 1 / col("link_weight"))
    hub_out_edges = _select_edges(hub_members, hub_id, "ticker", lit(1.0))
    self_loops = _select_edges(tickers, "ticker", "ticker", lit(1.0))
    return [links.unionByName(hub_in_edges), self_loops.unionByName(hub_out_edges)]


def _count_reachable_tickers(
    links: DataFrame, hub_members: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Count each ticker's distinct neighbours, including itself, as ``reached``.

    Hubs overlap, so summing their sizes would double-count tickers. A bitmap union deduplicates them.
    """
    word_index = shiftright("number", 6).alias("word")
    bit_mask = expr("shiftleft(1L, int(number & 63))")
    hub_bitmaps = hub_members.groupBy("id", word_index).agg(
        bit_or(bit_mask).alias("bits")
    )
    hub_neighbours = hub_members.join(hub_bitmaps, "id").select(
        col("ticker").alias("node"), "word", "bits"
    )
    ticker_ids = tickers.select(col("ticker").alias("target"), "number")
    link_neighbours = links.join(ticker_ids, "target").select(
        "node", word_index, bit_mask.alias("bits")
    )
    return (
        hub_neighbours.unionByName(link_neighbours)
        .groupBy("node", "word")
        .agg(bit_count(bit_or("bits")).alias("reached"))
        .groupBy("node")
        .agg(F.sum("reached").alias("reached"))
    )
