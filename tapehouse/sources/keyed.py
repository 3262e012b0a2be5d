"""Merge-on-read keyed tables whose upsert cost scales with batch size, not table history."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import count
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, substring_index, xxhash64

from tapehouse.functions.times import to_utc_date
from tapehouse.operators.picking import (
    get_last_per_key,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tapehouse.sources import files
from tapehouse.sources.tables import DataDirectory
from tapehouse.sources.workspace import cached

LAYERS_PER_FOLD = 8
NUM_HASH_PARTITIONS = 16


def partition_by_day(column: str) -> Column:
    """Return a partition expression for the UTC date of a timestamp column in the key."""
    return coalesce(to_utc_date(column).cast("string"), lit("undated"))


def partition_by_hash(column: str, num_partitions: int = NUM_HASH_PARTITIONS) -> Column:
    """Return a hash partition expression, for keys without a timestamp column."""
    return pmod(xxhash64(column), lit(num_partitions)).cast("string")


@dataclass(frozen=True)
class _Layer:
    """One batch's rows (tier 0), or the result of compacting several layers of the tier below."""

    tier: int
    delivery: str
    folders: dict[str, str]


@dataclass(frozen=True, kw_only=True, eq=False)
class MergeTable(DataDirectory):
    """A table with one row per ``key`` (null-safe), partitioned by an expression over the key.

    Each batch writes only its changed rows, as a layer named after the batch, so a single rename
    both commits the rows and marks the batch as applied. The latest layer containing a key holds
    its current row. Only the partitions affected by a batch are read, and tiered compaction merges
    their layers as they accumulate, so each row is rewritten a logarithmic number of times.
    """

    key: tuple[str, ...]
    part: Column
    _listed: dict[str, _Layer] = field(default_factory=dict, repr=False)

    def applied(self) -> list[str]:
        """Return the names of the applied batches, oldest first."""
        return [layer.delivery for layer in self._layers() if layer.tier == 0]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest row for each key, optionally limited to the given partitions."""
        path_groups = self._stacks(partitions)
        single_layer_df = self._rows(
            [paths[0] for paths in path_groups if len(paths) == 1]
        )
        merge_paths = [
            path for paths in path_groups if len(paths) > 1 for path in paths
        ]
        return (
            single_layer_df.unionByName(self._newest(merge_paths))
            if merge_paths
            else single_layer_df
        )

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        return [partition for (partition,) in df.select(self.part).distinct().collect()]

    def written_by(self, batch_name: str) -> DataFrame:
        """Return the rows written by an applied batch, ignoring later updates."""
        [batch_layer] = [
            layer
            for layer in self._layers()
            if (layer.tier, layer.delivery) == (0, batch_name)
        ]
        return self._rows(list(batch_layer.folders.values()))

    def upsert(self, batch_name: str, df: DataFrame) -> None:
        """Upsert rows unless the batch was already applied. Keys in ``df`` must be unique."""
        if batch_name not in self.applied():
            self._fold()
            self._write(df, 0, batch_name)

    def merge(
        self,
        batch_name: str,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``changes_df`` into the table unless the batch was already applied.

        ``merge_fn`` reduces the incoming rows and the matching existing rows to one row per key.
        """
        if batch_name not in self.applied():
            with cached(changes_df):
                existing_df = self._newest(self._near(changes_df), among=changes_df)
                self.upsert(batch_name, merge_fn(existing_df.unionByName(changes_df)))

    def claim(self, batch_name: str, df: DataFrame) -> DataFrame:
        """Deduplicate across batches: record previously unseen keys and return their rows.

        Replaying a batch returns the same rows.
        """
        applied_batches = self.applied()
        if batch_name not in applied_batches:
            self.upsert(batch_name, self.unseen(df.select(*self.key).distinct()))
        is_first_batch = applied_batches[:1] in ([], [batch_name])
        return (
            df
            if is_first_batch
            else null_safe_semi_join(df, self.written_by(batch_name), self.key)
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table.

        A plain anti-join would shuffle the stored partitions for every small batch. Semi-joining
        them to the batch's keys first means they are only scanned.
        """
        if not (paths := self._near(df)):
            return df
        return null_safe_anti_join(
            df, null_safe_semi_join(self._rows(paths), df, self.key), self.key
        )

    def superseded(self) -> list[str]:
        """List directories that new readers no longer need, for a retention policy to remove."""
        active_paths = {path for paths in self._stacks() for path in paths}
        all_paths = [
            path for layer in self._layers() for path in layer.folders.values()
        ]
        return [path for path in all_paths if path not in active_paths]

    def _layers(self) -> list[_Layer]:
        for name in files.list_directory(self.spark, self.path, "layer-"):
            if name not in self._listed:
                _, _, tier, batch_name = name.split("-", 3)
                partition_dirs = files.list_directory(
                    self.spark, f"{self.path}/{name}", "part="
                )
                paths = {
                    unquote(p).partition("=")[2]: f"{self.path}/{name}/{p}"
                    for p in partition_dirs
                }
                self._listed[name] = _Layer(int(tier), unquote(batch_name), paths)
        return list(self._listed.values())

    def _live(self) -> dict[str, list[_Layer]]:
        """Map each partition to the layers not yet superseded by compaction, oldest first."""
        active_layers = defaultdict(list)
        for layer in self._layers():
            for partition in layer.folders:
                active_layers[partition] = [
                    *(
                        prev
                        for prev in active_layers[partition]
                        if prev.tier >= layer.tier
                    ),
                    layer,
                ]
        return active_layers

    def _stacks(self, partitions: Iterable[str] | None = None) -> list[list[str]]:
        active_layers = self._live()
        selected = sorted(
            active_layers.keys()
            if partitions is None
            else active_layers.keys() & set(partitions)
        )
        return [
            [layer.folders[partition] for layer in active_layers[partition]]
            for partition in selected
        ]

    def _near(self, df: DataFrame) -> list[str]:
        partitions = self.parts_of(df) if self._live() else []
        return [path for paths in self._stacks(partitions) for path in paths]

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        return self._load(paths, recursiveFileLookup="true")

    def _newest(
        self, paths: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's row from its latest layer, optionally only for keys in ``among``.

        Keys are unique within a layer, so a map-side sort of each input split would eliminate
        almost no rows. Repartitioning by key first defers the sort until after the shuffle.
        """
        relative_path = substring_index("_metadata.file_path", "/", -3)
        layer_number = substring_index(substring_index(relative_path, "-", 2), "-", -1)
        versioned_df = self._rows(paths).withColumn(
            "_layer", layer_number.cast("bigint")
        )
        if among is not None:
            versioned_df = null_safe_semi_join(versioned_df, among, self.key)
        return get_last_per_key(
            versioned_df.repartition(*self.key), self.key, ["_layer"]
        ).drop("_layer")

    def _fold(self) -> None:
        for tier in count():
            path_groups = [
                [layer.folders[partition] for layer in layers if layer.tier == tier]
                for partition, layers in self._live().items()
                if layers[-1].tier == tier
            ]
            paths_to_compact = [
                path
                for paths in path_groups
                if len(paths) >= LAYERS_PER_FOLD
                for path in paths
            ]
            if not paths_to_compact:
                return
            self._write(self._newest(paths_to_compact), tier + 1)

    def _write(self, df: DataFrame, tier: int, batch_name: str = "") -> None:
        layer_name = (
            f"layer-{len(self._layers()):08d}-{tier}-{quote(batch_name, safe='')}"
        )
        staging_path = self._stage(
            df.select(*self.columns, self.part.alias("part")), ["part"]
        )
        files.rename(self.spark, staging_path, f"{self.path}/{layer_name}")
