"""The bronze message log, read as the latest compacted snapshot plus files appended since."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tapehouse.sources import files
from tapehouse.sources.tables import SnapshotTable, Table

COMPACTED_LAYOUT = ("topic", "send_day")
# Each compacted version has a manifest listing the appended files it replaces.
COMPACTION_MANIFEST = "_covered"


@dataclass(frozen=True)
class MessageLog(Table):
    """Raw messages appended by a stream as small files, partitioned by topic.

    Streaming readers keep consuming the appended files, so compaction never causes them to read
    duplicates.
    """

    partition_by: tuple[str, ...] = ("topic",)

    @property
    def compacted(self) -> SnapshotTable:
        path = f"{self.path}_compacted"
        schema = f"{self.schema}, send_day date"
        return SnapshotTable(self.spark, path, schema, self.format, COMPACTED_LAYOUT)

    def read(self) -> DataFrame:
        if not self.compacted.versions():
            return super().read()
        return self.read_up_to(self.appended_files())

    def appended_files(self) -> list[str]:
        """List all appended files as paths relative to the table root."""
        return sorted(
            "/".join(unquote(uri).split("/")[-2:])
            for uri in super().read().inputFiles()
        )

    def read_up_to(self, appended_files: list[str]) -> DataFrame:
        """Read the compacted snapshot plus any of ``appended_files`` not yet compacted."""
        compacted_files = self._covered()
        uncompacted_paths = [
            f"{self.path}/{name}"
            for name in appended_files
            if name not in compacted_files
        ]
        uncompacted_df = self._load(uncompacted_paths, basePath=self.path)
        return self.compacted.read().select(self.columns).unionByName(uncompacted_df)

    def superseded(self) -> list[str]:
        """List paths batch readers no longer need. Retain them until all streams have read them."""
        superseded_files = [f"{self.path}/{name}" for name in sorted(self._covered())]
        return superseded_files + self.compacted.superseded()

    def _covered(self) -> set[str]:
        if not self.compacted.versions():
            return set()
        manifest = files.read_bytes(
            self.spark, f"{self.compacted.version().path}/{COMPACTION_MANIFEST}"
        )
        return set(manifest.decode().splitlines())
