"""Versioned table store with atomic multi-table commits.

Spark has no multi-table transactions, so a job writes to new directories and then commits one small
manifest that lists the directories of every table. Readers start from the latest manifest:

    <root>/_versions/0000000002.json
    <root>/<table>/<write id>/part-*

Nothing is overwritten or deleted. A job that stops before committing therefore has no effect on readers,
and readers of an older version are isolated from newer commits.
"""

import copy
import json
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.session import run_concurrently, default_setting
from tallyfold.sources.files import HadoopFileSystem, without_wildcards
from tallyfold.sources.tables import Tables, get_table_path

_PERIOD_COLUMN = "stored_period"
_UNPARTITIONED_LABEL = "all"
_NULL_PERIOD_LABEL = "undated"
_NULL_PARTITION_DIR = "__HIVE_DEFAULT_PARTITION__"

# Keep one file open per partition in each task; by default Spark would first sort all of the task's rows in memory.
# Small row groups limit how much each open file buffers.
_MAX_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "100")
_ROW_GROUP_BYTES = 2**23


class StaleDraftError(RuntimeError):
    """Raised when another job has published a version since the draft was created."""


class TableStore:
    """A directory of versioned tables that supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.absolute(root)

    def current(self) -> "Snapshot":
        """Return the latest published snapshot."""
        latest_manifest = self._files.last_name(f"{self.root}/_versions")
        return self.as_of(
            int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
        )

    def as_of(self, version: int) -> "Snapshot":
        """Return the snapshot at the given version. Version 0 is the empty store."""
        if version == 0:
            return Snapshot(self, {"version": 0, "tables": {}, "notes": {}})
        return Snapshot(
            self, json.loads(self._files.read_text(self._manifest_path(version)))
        )

    def draft(self) -> "Draft":
        """Create a draft of the next version."""
        return Draft(self.current())

    def start_from(self, data_dir: str, names: Iterable[str]) -> "Snapshot":
        """Register input tables as the first version without copying them. No-op if the store has a version."""
        draft = self.draft()
        if draft.base.version:
            return draft.base
        run_concurrently(
            self.spark,
            lambda name: draft.adopt(name, get_table_path(data_dir, name)),
            names,
        )
        return draft.publish()

    def superseded_folders(self) -> list[str]:
        """List the directories that the current version does not reference, for use by a retention policy.

        This includes the uncommitted output of running jobs, so call it only while no job is writing.
        """
        current, superseded = self.current(), []
        for name in current.names:
            table_dir = f"{self.root}/{name}"
            live_ids = {
                path.removeprefix(f"{table_dir}/").partition("/")[0]
                for path in current.paths(name)
            }
            superseded += [
                f"{table_dir}/{write_id}"
                for write_id in self._files.names(table_dir)
                if write_id not in live_ids
            ]
        return superseded

    def write_folder(
        self, name: str, df: DataFrame, period: Column | None
    ) -> dict[str, str]:
        """Write `df` to a new, uncommitted directory and return the path of each partition by period label."""
        output_dir = f"{self.root}/{name}/{uuid.uuid4().hex}"
        if period is None:
            df.write.parquet(output_dir)
            return {_UNPARTITIONED_LABEL: output_dir}
        writer = df.withColumn(_PERIOD_COLUMN, period).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        with default_setting(df.sparkSession, *_MAX_WRITERS_SETTING):
            writer.parquet(output_dir, partitionBy=_PERIOD_COLUMN)
        subdirs = [
            subdir
            for subdir in self._files.names(output_dir)
            if subdir.startswith(f"{_PERIOD_COLUMN}=")
        ]
        return {
            subdir.partition("=")[2].replace(
                _NULL_PARTITION_DIR, _NULL_PERIOD_LABEL
            ): f"{output_dir}/{subdir}"
            for subdir in subdirs
        }

    def write_manifest(self, manifest: dict) -> None:
        """Commit a version by atomically renaming its manifest into place."""
        pending_path = f"{self.root}/_pending/{uuid.uuid4().hex}.json"
        self._files.write_text(pending_path, json.dumps(manifest))
        if not self._files.rename_if_free(
            pending_path, self._manifest_path(manifest["version"])
        ):
            raise StaleDraftError(
                f"Another job has published version {manifest['version']} of {self.root}."
            )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"


class Snapshot:
    """A single version of all tables in a store, along with its commit metadata (`notes`)."""

    def __init__(self, store: TableStore, manifest: dict):
        self.store = store
        self.manifest = manifest

    @property
    def version(self) -> int:
        return self.manifest["version"]

    @property
    def notes(self) -> dict:
        """Metadata committed atomically with the tables, such as which batches they include."""
        return self.manifest["notes"]

    @property
    def names(self) -> list[str]:
        return sorted(self.manifest["tables"])

    def periods(self, name: str) -> set[str]:
        """Return the period labels of a table's partitions."""
        return set(self.manifest["tables"][name]["paths"])

    def paths(self, name: str, periods: Collection[str] | None = None) -> list[str]:
        """Return a table's data directories, optionally pruned to the given periods."""
        partitions = self.manifest["tables"][name]["paths"]
        return [
            path
            for period in partitions
            if periods is None or period in periods
            for path in partitions[period]
        ]

    def table(self, name: str, periods: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given periods."""
        entry = self.manifest["tables"][name]
        reader = self.store.spark.read.schema(StructType.fromJson(entry["schema"]))
        # Recursive lookup disables partition discovery, which would add the period as a column.
        reader = reader.option(
            "recursiveFileLookup", _UNPARTITIONED_LABEL not in entry["paths"]
        )
        return reader.parquet(*map(without_wildcards, self.paths(name, periods)))

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read multiple tables from this snapshot."""
        return run_concurrently(self.store.spark, self.table, names)


class Draft(Snapshot):
    """The uncommitted next version of a store. Its writes are visible only to itself until `publish`."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.store, {**copy.deepcopy(base.manifest), "version": base.version + 1}
        )
        self.base = base

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite an entire table."""
        written_paths = self.store.write_folder(name, df, None)
        self._record(
            name, df, {_UNPARTITIONED_LABEL: [written_paths[_UNPARTITIONED_LABEL]]}
        )

    def write_all(self, tables: Tables) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.store.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_periods(self, name: str, df: DataFrame, period: Column) -> None:
        """Overwrite only the partitions present in `df`. The partition expression `period` is a date or a year."""
        written_paths = self.store.write_folder(name, df, period)
        new_partitions = {label: [path] for label, path in written_paths.items()}
        self._record(name, df, self._paths_by_period(name) | new_partitions)

    def append(self, name: str, df: DataFrame, period: Column | None = None) -> None:
        """Append rows to a table, creating it if it does not exist."""
        paths = self._paths_by_period(name)
        for label, path in self.store.write_folder(name, df, period).items():
            paths.setdefault(label, []).append(path)
        self._record(name, df, paths)

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet data as a table. The source files are never modified."""
        spark = self.store.spark
        self._record(
            name,
            spark.read.parquet(path),
            {_UNPARTITIONED_LABEL: [HadoopFileSystem(spark, path).absolute(path)]},
        )

    def publish(self) -> Snapshot:
        """Atomically commit all of the draft's tables and metadata."""
        self.store.write_manifest(self.manifest)
        return Snapshot(self.store, copy.deepcopy(self.manifest))

    def _paths_by_period(self, name: str) -> dict[str, list[str]]:
        return self.manifest["tables"].get(name, {}).get("paths", {})

    def _record(self, name: str, df: DataFrame, paths: dict[str, list[str]]) -> None:
        self.manifest["tables"][name] = {
            "schema": df.schema.jsonValue(),
            "paths": paths,
        }


def period_label(period: Column) -> Column:
    """Return the label that identifies a period's partition in the manifest."""
    return F.coalesce(period.cast("string"), F.lit(_NULL_PERIOD_LABEL))


def get_period_labels(df: DataFrame, period: Column) -> set[str]:
    """Collect the distinct period labels in `df`. Periods are calendar units, so the result stays small."""
    periods_df = df.select(period.alias(_PERIOD_COLUMN)).distinct()
    return {
        label
        for (label,) in periods_df.select(period_label(F.col(_PERIOD_COLUMN))).collect()
    }
