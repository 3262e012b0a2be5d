"""Balanced sharding by consistent hashing, so few rows move when shards are added or removed.

Each shard has its own preference order over the slots of a prime-sized lookup table, and the shards
claim their next free slot in round-robin order (Eisenbud et al., "Maglev", NSDI 2016). Assigning a
row takes one hash and one lookup, and depends only on the row's key and the set of shards.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64
from xxhash import xxh64_intdigest

TABLE_SIZE = 65_537
# Caps the size of the broadcast lookup table. Allows 100 slots per shard for 40,000 shards.
MAX_TABLE_SIZE = 1 << 22


def build_lookup_table(
    shards: Iterable[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table. Slot counts per shard differ by at most one.

    Keep ``table_size`` fixed when shards change, and at least 100 times the number of shards.
    """
    shards = sorted(set(shards))
    if not 1 < table_size <= MAX_TABLE_SIZE or any(
        table_size % n == 0 for n in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 0 < len(shards) <= table_size:
        raise ValueError(
            "there must be at least one shard, and no more than there are slots"
        )
    slot_to_shard = [None] * table_size
    round_robin = cycle(
        [(shard, _iter_preferred_slots(shard, table_size)) for shard in shards]
    )
    for shard, preferences in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in preferences if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key_col: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a ``shard`` column without a shuffle.

    Keys are cast to string before hashing, so their type does not matter. Rows with the same key
    go to the same shard, as do all rows with a null key.
    """
    slot_to_shard = pa.array(build_lookup_table(shards, table_size), pa.int32())
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": range(table_size), "shard": slot_to_shard})
    )
    slot = pmod(xxhash64(col(key_col).cast("string")), lit(table_size))
    with_slot_df = df.drop("shard").select(struct("*").alias("row"), slot.alias("slot"))
    return with_slot_df.join(broadcast(lookup_df), "slot").select("row.*", "shard")


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[int],
    key_col: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write ``df`` to a new ``path`` as Parquet partitioned by shard, and read it back.

    Large shards are split across several write tasks, so neither a hot key nor a low shard count
    bottlenecks the job.
    """
    sharded_df = assign_shards(df, shards, key_col, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _iter_preferred_slots(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order.

    The step is always coprime with the prime table size, so every slot is visited.
    """
    offset, step = (xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1))
    return (
        slot % table_size
        for slot in count(offset % table_size, step % (table_size - 1) + 1)
    )
