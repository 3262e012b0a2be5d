"""Tests for the helpers that limit memory usage in Python tasks."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit

from tapehouse.llm.tasks import BoundedCache, slices
from tapehouse.llm.token_counts import UnigramCounter, count_tokens
from tapehouse.llm.vocabularies import SENTENCEPIECE_FILENAME, resolve_vocabulary_path
from tests.comparing import get_query_plan


def test_slices_respect_byte_limit_and_isolate_oversized_texts():
    texts = pa.array(["aaaa", None, "bbbbbb", "c" * 50, "", "d", "e" * 10])
    batches = list(slices(texts, 10))
    assert pa.concat_arrays(batches) == texts
    assert [pc.sum(pc.binary_length(batch)).as_py() for batch in batches] == [
        10,
        50,
        1,
        10,
    ]


def test_bounded_cache_respects_capacity_and_returns_correct_values():
    cache = BoundedCache(str.upper, capacity=10 * BoundedCache.ENTRY_COST)
    assert all(cache[f"key{n}"] == f"KEY{n}" and len(cache) <= 10 for n in range(100))


def test_invalid_utf8_is_replaced_and_filter_does_not_reevaluate_udf(spark):
    # The last byte is intentionally invalid UTF-8.
    docs = spark.range(1).select(lit(b"word \xff").cast("string").alias("text"))
    counter = UnigramCounter.from_file(resolve_vocabulary_path(SENTENCEPIECE_FILENAME))
    result = count_tokens(docs, counter).filter("n_tokens > 0").select("n_tokens")
    plan = get_query_plan(result)
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert result.collect() == [(counter.count("word \N{REPLACEMENT CHARACTER}"),)]
