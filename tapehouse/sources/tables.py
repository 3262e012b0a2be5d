"""File-based tables that commit each write as a new subdirectory.

Every write is staged in a hidden directory, which readers skip, and then renamed into place.
Readers never see partial writes, interrupted jobs can be rerun, and no file is ever deleted. Each
table supports only one writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from tapehouse.session import scoped_settings
from tapehouse.sources import files

# By default, text formats truncate timestamps to milliseconds and conflate empty strings with null.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_LOSSLESS_CSV_OPTIONS = {
    "nullValue": r"\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Plain file formats and their read/write options.
FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "avro": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _TIMESTAMP_OPTIONS | _LOSSLESS_CSV_OPTIONS,
}
# By default, a file stream skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "100000d"

DataCheck = Callable[[DataFrame], None]


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Return the numbers of the ``version-`` directories under a path, in ascending order."""
    names = files.list_directory(spark, path, "version-")
    return sorted(int(name.removeprefix("version-")) for name in names)


def write_noop(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch to the no-op sink so that Spark still commits its state."""
    batch_df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class DataDirectory:
    """A directory of data files that share a schema and format."""

    spark: SparkSession
    path: str
    schema: StructType | str
    format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return self.struct.fieldNames()

    @property
    def format_options(self) -> dict[str, str]:
        return FILE_FORMATS.get(self.format, {})

    @property
    def struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _load(self, paths: Sequence[str], **options: str) -> DataFrame:
        reader = self.spark.read.format(self.format).schema(self.schema)
        reader = reader.options(**self.format_options | options)
        return reader.load(list(paths)).select(self.columns)

    def _stage(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        verify: DataCheck | None = None,
    ) -> str:
        """Write to a hidden staging directory. ``verify`` checks the staged data and may raise."""
        staging_path = f"{self.path}/_pending/{uuid4().hex}"
        partition_cols = list(partition_by) or None
        df.write.save(
            staging_path, self.format, partitionBy=partition_cols, **self.format_options
        )
        if verify:
            verify(self._load([staging_path]))
        return staging_path


@dataclass(frozen=True)
class Table(DataDirectory):
    """A single file or a directory of files, read with an explicit schema."""

    partition_by: tuple[str, ...] = ()

    @property
    def options(self) -> dict[str, str]:
        return self.format_options | (
            {} if self.partition_by else {"recursiveFileLookup": "true"}
        )

    def create(self) -> None:
        """Create the table directory so that readers can start before the first write."""
        files.make_directory(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._load([self.path], **self.options)

    def read_stream(self) -> DataFrame:
        """Stream the existing files, followed by new files as they are added."""
        # The file source rejects a path to a single file but accepts a glob that matches it.
        parent_dir, _, name = self.path.rpartition("/")
        path = (
            f"{parent_dir}/{{{name}}}"
            if files.is_file(self.spark, self.path)
            else self.path
        )
        # Spark puts partition columns last, even if the first partition appears after startup.
        fields = sorted(self.struct, key=lambda field: field.name in self.partition_by)
        reader = self.spark.readStream.format(self.format).schema(StructType(fields))
        reader = reader.options(maxFileAge=UNLIMITED_FILE_AGE, **self.options)
        return reader.load(path).select(self.columns)


@dataclass(frozen=True)
class AppendTable(Table):
    """A table with idempotent appends: each batch ID is committed exactly once."""

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = files.list_directory(
            self.spark, self.batch_path(0).rpartition("/")[0], "batch="
        )
        return sorted(int(name.removeprefix("batch=")) for name in names)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._load(
            [self.batch_path(batch_id) for batch_id in batch_ids], **self.options
        )

    def append(
        self, df: DataFrame, batch_id: int, verify: DataCheck | None = None
    ) -> None:
        """Append a batch unless already committed. ``verify`` can raise to abort the commit."""
        if files.exists(self.spark, self.batch_path(batch_id)):
            write_noop(df)
        else:
            self._commit(df.select(self.columns), batch_id, verify)

    def rewrite(
        self,
        rewrite_id: str,
        filter_fn: Callable[[DataFrame], DataFrame],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform_fn`` to files with rows matching ``filter_fn``, once per rewrite ID.

        Each new file reuses the original's path, so streams that already read it do not reprocess
        it. The original is archived under ``_rewrites``. An interrupted rewrite can be resumed.
        """
        rewrite_path = f"{self.path}/_rewrites/{rewrite_id}"
        hex_path_col = F.hex(substring_index("_metadata.file_path", "/", -2))

        def decode_path(hex_path: str) -> str:
            return f"{self.path}/{bytes.fromhex(hex_path).decode()}"

        if not files.exists(self.spark, rewrite_path):
            affected_files_df = (
                filter_fn(self.read().withColumn("origin", hex_path_col))
                .select("origin")
                .distinct()
            )
            hex_paths = [hex_path for (hex_path,) in affected_files_df.collect()]
            df = self._load(list(map(decode_path, hex_paths))).withColumn(
                "origin", hex_path_col
            )
            df = transform_fn(df).select(*self.columns, "origin").repartition("origin")
            staging_path = self._stage(df, ["origin"])
            for hex_path in hex_paths:
                files.make_directory(self.spark, f"{staging_path}/origin={hex_path}")
            files.make_directory(self.spark, f"{self.path}/_rewrites")
            files.rename(self.spark, staging_path, rewrite_path)
        for partition in files.list_directory(self.spark, rewrite_path, "origin="):
            partition_path = f"{rewrite_path}/{partition}"
            target_path = decode_path(partition.removeprefix("origin="))
            if not files.exists(self.spark, f"{partition_path}/replaced"):
                files.rename(self.spark, target_path, f"{partition_path}/replaced")
            for file_name in files.list_directory(self.spark, partition_path, "part-"):
                files.rename(self.spark, f"{partition_path}/{file_name}", target_path)
        self.spark.catalog.refreshByPath(self.path)

    def _commit(self, df: DataFrame, batch_id: int, verify: DataCheck | None) -> None:
        staging_path = self._stage(df, self.partition_by, verify)
        files.rename(self.spark, staging_path, self.batch_path(batch_id))


@dataclass(frozen=True)
class ManagedTable(AppendTable):
    """An append table in a transactional format such as Delta. Data files are never renamed.

    A commit marker is created after each batch is written. If the job fails between the write and
    the marker, the transaction options let the format ignore the retried batch.
    """

    @property
    def options(self) -> dict[str, str]:
        return {}

    def create(self) -> None:
        if not files.exists(self.spark, self.path):
            self.spark.createDataFrame([], self.schema).write.save(
                self.path, self.format
            )

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, self.format).select(self.columns)

    def read_stream(self) -> DataFrame:
        with scoped_settings(
            self.spark, {"spark.sql.streaming.schemaInference": "true"}
        ):
            return self.spark.readStream.load(self.path, self.format).select(
                self.columns
            )

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/_batches/batch={batch_id}"

    def rewrite(
        self, rewrite_id: str, filter_fn: Callable, transform_fn: Callable
    ) -> None:
        raise TypeError(
            f"change a {self.format} table with the format's own DELETE and MERGE"
        )

    def _commit(self, df: DataFrame, batch_id: int, verify: DataCheck | None) -> None:
        if verify:
            verify(self.spark.read.load(self._stage(df), self.format))
        df.write.save(
            self.path, self.format, "append", txnAppId=self.path, txnVersion=batch_id
        )
        files.make_directory(self.spark, self.batch_path(batch_id))


@dataclass(frozen=True)
class SnapshotTable(DataDirectory):
    """A versioned table in which each write is a full snapshot. The latest version is current."""

    partition_by: tuple[str, ...] = ()

    def versions(self) -> list[int]:
        return list_versions(self.spark, self.path)

    def version(self, version_id: int | None = None) -> Table:
        """Return a version as a standalone table, defaulting to the latest."""
        if version_id is None:
            version_id = max(self.versions(), default=0)
        version_path = f"{self.path}/version-{version_id}"
        return Table(
            self.spark, version_path, self.schema, self.format, self.partition_by
        )

    def read(self, version_id: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. The table is empty before version 0."""
        is_empty = not self.versions() if version_id is None else version_id < 0
        return self._load([]) if is_empty else self.version(version_id).read()

    def replace(
        self,
        df: DataFrame,
        version_id: int | None = None,
        verify: DataCheck | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> Table:
        """Write version ``version_id`` (by default the next one) unless it exists, and return it.

        ``verify`` checks the staged data and can raise to abort the commit.
        ``notes`` maps the names of small sidecar files to their text, committed with the data.
        """
        snapshot = self.version(
            max(self.versions(), default=-1) + 1 if version_id is None else version_id
        )
        if not files.exists(self.spark, snapshot.path):
            staging_path = self._stage(
                df.select(self.columns), self.partition_by, verify
            )
            for file_name, text in (notes or {}).items():
                files.write_bytes(
                    self.spark, f"{staging_path}/{file_name}", text.encode()
                )
            files.rename(self.spark, staging_path, snapshot.path)
        return snapshot

    def superseded(self) -> list[str]:
        """List directories that new readers no longer need, for a retention policy to remove."""
        return [self.version(version_id).path for version_id in self.versions()[:-1]]
