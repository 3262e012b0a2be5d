"""License notice detection by an exact set-similarity join, using only built-in Spark functions.

A text block matches a template if it contains at least a given fraction of the template's distinct
words, in any order. Blocks are twice as long as the longest template and overlap by half, so every
notice fits entirely within a block regardless of its offset or line breaks.

Words are sorted by corpus frequency, rarest first. Three lossless filters then prune the candidate
pairs before verification (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008):

- Prefix: if k of a template's words may be missing, the block must contain one of its k + 1 rarest.
- Length: the block must contain enough words from the template vocabulary.
- Position: enough of those words must follow the last word shared with the prefix.
"""

import string
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tapehouse.llm.tasks import sanitize_text
from tapehouse.sources.workspace import broadcast_if_small, materialize

CONTAINMENT_THRESHOLD = 0.8
# A word is a run of digits, letters and non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def scan_licenses(
    docs: DataFrame, templates: DataFrame, threshold: float = CONTAINMENT_THRESHOLD
) -> DataFrame:
    """Add license detection columns to each document.

    - ``n_words`` is the word count.
    - ``n_base`` counts exact phrase matches of base templates. ``first_word`` and ``last_word`` are
      their minimum and maximum zero-based start positions, or null if there are none.
    - ``base_labels`` lists the labels of those templates, sorted and comma-separated.
    - ``labels`` also includes all other exact matches and each block's best match per family, since
      licenses in a family share most of their words. The best match has the highest containment,
      then the most shared words, then the last label alphabetically.
    - ``score`` is the highest containment of any match.

    Documents without a match, including null and empty texts, get empty labels and a score of 0.
    """
    matches = _matches(docs, templates, threshold).withColumn(
        "places", _exact_match_positions()
    )
    is_base = col("is_base")
    is_exact_match = size("places") > 0
    label = col("label")
    ranked = _flag_best_matches(matches)
    match_summary = ranked.groupBy("document").agg(
        F.sum(when(is_base, size("places"))).alias("n_base"),
        F.min(when(is_base, array_min("places"))).alias("first_word"),
        F.max(when(is_base, array_max("places"))).alias("last_word"),
        collect_set(when(is_base & is_exact_match, label)).alias("base_labels"),
        collect_set(when(is_exact_match | col("is_best"), label)).alias("labels"),
        F.max("containment").alias("score"),
    )
    output_cols = {
        "n_words": col("n_words").cast("long"),
        "n_base": coalesce("n_base", lit(0)),
        "first_word": col("first_word"),
        "last_word": col("last_word"),
        "base_labels": _listed(col("base_labels")),
        "labels": _listed(col("labels")),
        "score": coalesce("score", lit(0.0)),
    }
    n_words = regexp_count(sanitize_text(), lit(WORD_PATTERN)).alias("n_words")
    keyed_docs = docs.drop(*output_cols).select(
        struct("*").alias("row"), _document_key(), n_words
    )
    return keyed_docs.join(match_summary, "document", "left").select(
        "row.*", *[column.alias(name) for name, column in output_cols.items()]
    )


def find_matching_blocks(
    docs: DataFrame, templates: DataFrame, threshold: float = CONTAINMENT_THRESHOLD
) -> DataFrame:
    """Return every block-template pair whose ``containment`` meets the threshold.

    Each block has a ``doc_id``, a ``start`` word offset and its ``words``. Duplicate documents and
    templates count once, and a template without words matches nothing.
    """
    return _matches(docs, templates, threshold).select(
        "document.doc_id", "start", "words", "label", "template_words", "containment"
    )


def _matches(docs: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    templates = materialize(_prepare_templates(templates, threshold))
    template_length = size("template_words")
    stride = templates.agg(F.max(template_length)).first()[0] or 1
    token_frequencies = materialize(_count_token_frequencies(docs, templates))
    prefix_index = materialize(_build_prefix_index(templates, token_frequencies))

    blocks = _split_into_blocks(docs, stride)
    block_cols = blocks.columns
    candidate_blocks = (
        blocks.withColumn("token", explode_outer("words"))
        .join(broadcast_if_small(prefix_index), "token", "left_semi")
        .select(block_cols)
        .distinct()
    )
    sorted_block_tokens = (
        candidate_blocks.withColumn("token", explode(array_distinct("words")))
        .join(broadcast_if_small(token_frequencies), "token")
        .groupBy(block_cols)
        .agg(
            sort_array(collect_list(struct("frequency", "token")))["token"].alias(
                "tokens"
            )
        )
    )
    candidate_pairs = (
        sorted_block_tokens.select(
            *block_cols,
            size("tokens").alias("size"),
            posexplode("tokens").alias("at", "token")
        )
        .join(broadcast_if_small(prefix_index), "token")
        .filter(col("size") >= col("needed"))
        .groupBy(*block_cols, "template", "needed")
        .agg((count("*") + F.min(col("size") - col("at") - 1)).alias("reachable"))
        .filter(col("reachable") >= col("needed"))
    )
    return (
        candidate_pairs.join(templates, ["template", "needed"])
        .withColumn("n_shared", size(array_intersect("words", "template_words")))
        .filter(col("n_shared") >= col("needed"))
        .withColumns(
            {"containment": col("n_shared") / col("n_tokens"), "stride": lit(stride)}
        )
    )


def _flag_best_matches(matches: DataFrame) -> DataFrame:
    """Add ``is_best``, flagging the best match per family at each position in the document.

    A block boundary can truncate a notice so that it resembles a related license. A match must
    therefore also rank first in the overlapping blocks that contain at least as many of its words.
    """
    rank_key = struct("containment", "n_shared", "label")
    is_block_best = rank_key == F.max(rank_key).over(
        Window.partitionBy("document", "family", "start")
    )
    block_index = (col("start") / col("stride")).cast("long")
    window = (
        Window.partitionBy("document", "template")
        .orderBy(block_index)
        .rangeBetween(-1, 1)
    )
    max_outranked_overlap = F.max(when(col("wins"), 0).otherwise(col("n_shared"))).over(
        window
    )
    return matches.withColumn("wins", is_block_best).withColumn(
        "is_best", col("n_shared") > max_outranked_overlap
    )


def _prepare_templates(templates: DataFrame, threshold: float) -> DataFrame:
    """Deduplicate templates, adding an id and the minimum word overlap ``needed`` for a match."""
    n_tokens = size(array_distinct("template_words"))
    return (
        templates.groupBy("family", "label", _tokenize_text().alias("template_words"))
        .agg(bool_or("is_base").alias("is_base"))
        .filter(n_tokens > 0)
        .withColumn("template", monotonically_increasing_id())
        .withColumn("n_tokens", n_tokens)
        .withColumn("needed", ceil(n_tokens * lit(Decimal(str(threshold)))).cast("int"))
    )


def _count_token_frequencies(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Count each template word's occurrences in the corpus. Other words do not need ranking."""
    vocabulary = templates.select(explode("template_words").alias("token")).distinct()
    occurrences = docs.select(
        explode(_tokenize_text()).alias("token"), lit(1).alias("n")
    )
    return (
        occurrences.join(broadcast_if_small(vocabulary), "token", "left_semi")
        .unionByName(vocabulary.withColumn("n", lit(0)))
        .groupBy("token")
        .agg(F.sum("n").alias("frequency"))
    )


def _build_prefix_index(
    templates: DataFrame, token_frequencies: DataFrame
) -> DataFrame:
    rarest_first = Window.partitionBy("template").orderBy("frequency", "token")
    token = explode(array_distinct("template_words")).alias("token")
    return (
        templates.select("template", "n_tokens", "needed", token)
        .join(token_frequencies, "token")
        .withColumn("rank", row_number().over(rarest_first))
        .filter(col("rank") <= col("n_tokens") - col("needed") + 1)
        .select("token", "template", "needed")
    )


def _split_into_blocks(docs: DataFrame, stride: int) -> DataFrame:
    def build_block(start: Column) -> Column:
        words = F.slice("all_words", start + 1, 2 * stride)
        return struct(start.cast("long").alias("start"), words.alias("words"))

    starts = sequence(lit(0), greatest(size("all_words") - 1, lit(0)), lit(stride))
    return docs.select(_document_key(), _tokenize_text().alias("all_words")).select(
        "document", inline(transform(starts, build_block))
    )


def _exact_match_positions() -> Column:
    """Return exact match start positions in a block's first half. The next block covers the rest."""
    phrase = col("template_words")
    offsets = sequence(lit(0), col("stride") - 1)
    match_offsets = F.filter(
        offsets, lambda i: F.slice("words", i + 1, size(phrase)) == phrase
    )
    return transform(match_offsets, lambda i: col("start") + i)


def _tokenize_text() -> Column:
    lowercased = translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _document_key() -> Column:
    """Build a join key that distinguishes different texts with the same id or a null id."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def _listed(labels: Column) -> Column:
    return concat_ws(",", sort_array(array_distinct(labels)))
