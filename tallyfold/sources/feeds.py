"""Tables published at fixed paths, for consumers that can only read by path.

<root>/<table>/part-*                  the current version only
<root>/_staging/<refresh>/<table>/     in-progress writes
<root>/_superseded/<refresh>/<table>/  the version that refresh replaced, kept for the operator's retention policy
"""

import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfold.session import run_concurrently
from tallyfold.sources.csv_files import FORMAT_OPTIONS
from tallyfold.sources.files import HadoopFileSystem

_MARKER_FILE = "_FEED"


class UnmanagedPathError(FileExistsError):
    """Raised when a table's path exists but was not written by a refresh."""


class Feed:
    """A directory of tables at fixed paths. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.absolute(root)

    def path(self, name: str) -> str:
        """Return a table's path, which is stable across refreshes."""
        return f"{self.root}/{name}"

    def refresh(
        self, tables: Mapping[str, DataFrame], formats: Mapping[str, str] | None = None
    ) -> None:
        """Replace the published versions of `tables`, writing Parquet unless `formats` specifies otherwise.

        All tables are staged before any published path changes, so a failure during staging leaves the old versions
        intact. Each table is then swapped in with two renames. If a rename fails, the earlier ones are rolled back,
        so no path is left empty and no two refreshes are left mixed. Only directories written by a refresh are moved.
        """
        for name in tables:
            if self._files.exists(self.path(name)) and not self._files.exists(
                f"{self.path(name)}/{_MARKER_FILE}"
            ):
                raise UnmanagedPathError(
                    f"{self.path(name)} was not written by a refresh, and is left alone."
                )
        refresh_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_dir, superseded_dir = (
            f"{self.root}/{subdir}/{refresh_id}"
            for subdir in ("_staging", "_superseded")
        )

        def stage_table(name: str) -> None:
            self.write_folder(
                name,
                tables[name],
                (formats or {}).get(name, "parquet"),
                f"{staging_dir}/{name}",
            )

        moves = []
        for name in run_concurrently(self.spark, stage_table, tables):
            if self._files.exists(self.path(name)):
                moves.append((self.path(name), f"{superseded_dir}/{name}"))
            moves.append((f"{staging_dir}/{name}", self.path(name)))
        with ExitStack() as rollback:
            for source, target in moves:
                self._move(source, target)
                rollback.callback(self._move, target, source)
            rollback.pop_all()

    def write_folder(
        self, name: str, df: DataFrame, file_format: str, directory: str
    ) -> None:
        """Write a table and its marker file to a staging directory."""
        df.write.options(**FORMAT_OPTIONS[file_format]).save(directory, file_format)
        self._files.write_text(f"{directory}/{_MARKER_FILE}", name)

    def _move(self, source: str, target: str) -> None:
        if not self._files.rename_if_free(source, target):
            raise OSError(f"{source} could not be renamed to {target}.")
