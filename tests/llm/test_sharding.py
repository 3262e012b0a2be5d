"""Tests for lookup table balance and stability, shard assignment and sharded writes."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, pmod, rand, xxhash64

from tapehouse.llm.sharding import assign_shards, build_lookup_table, write_shards
from tapehouse.session import scoped_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table([5, 3, 900, 3, -1], 1009)
    assert table == build_lookup_table([-1, 3, 5, 900], 1009)
    assert sorted(Counter(table).values()) == [252, 252, 252, 253]


def test_adding_shard_reassigns_near_minimal_fraction_of_slots():
    before = build_lookup_table(range(32))
    after = build_lookup_table(range(33))
    reassigned_fraction = sum(old != new for old, new in zip(before, after)) / len(
        before
    )
    assert 1 / 34 < reassigned_fraction < 1.3 / 33


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (range(8), 7), ([1], 9), ([1], 2**31 - 1)]
)
def test_build_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_matches_lookup_table(spark):
    df = spark.range(20_000).withColumnRenamed("id", "doc_id")
    slot = pmod(xxhash64(col("doc_id").cast("string")), lit(1009))
    assignments = (
        assign_shards(df, range(8), table_size=1009).select(slot, "shard").collect()
    )
    table = build_lookup_table(range(8), 1009)
    shard_sizes = Counter(shard for _, shard in assignments).values()
    assert all(table[slot] == shard for slot, shard in assignments)
    assert len(assignments) == 20_000 and max(shard_sizes) < 1.15 * min(shard_sizes)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    ids = [None, None, 1, 1, *range(2, len(EDGE_CASE_TEXTS) - 2)]
    docs = documents(
        spark,
        EDGE_CASE_TEXTS,
        ids,
        shard=EDGE_CASE_TEXTS,
        slot=EDGE_CASE_TEXTS,
        row=EDGE_CASE_TEXTS,
    )
    written = write_shards(docs.union(docs), str(tmp_path / "shards"), range(4))
    assert Counter(written.drop("shard").collect()) == Counter(
        docs.drop("shard").collect() * 2
    )
    assert written.select("doc_id", "shard").distinct().count() == len(set(ids))
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("shards/shard=*")
    } == {f"shard={row.shard}" for row in written.collect()}


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 40_000, 1, 8).select(
        lit(1).alias("doc_id"), rand(0).alias("value")
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        assert (
            len(write_shards(skewed_df, str(tmp_path / "hot"), range(4)).inputFiles())
            >= 4
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    written = write_shards(documents(spark, []), str(tmp_path / "empty"), range(4))
    assert (written.columns, written.count()) == (["doc_id", "text", "shard"], 0)
