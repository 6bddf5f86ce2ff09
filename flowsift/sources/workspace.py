"""Versioned storage for named outputs (tables, fitted objects, reports) shared between jobs."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from typing import Any, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsift.errors import MissingOutputError
from flowsift.session import map_concurrently, new_scratch_path
from flowsift.sources import artifacts, csv_export
from flowsift.sources.files import FileSystem
from flowsift.sources.tables import get_parquet_options

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMMITTED"
_LATEST = "_LATEST"
_NOTE_FILE = "_NOTE"
_JSON_FILE = "value.json"
_ARRAYS_FILE = "arrays.npz"


class Workspace:
    """A store of outputs under ``<root>/<name>/<version>/``. Readers see the latest committed version.

    Saving under an existing name adds a new version, so a job that fails mid-write leaves the previous output intact.
    Nothing is deleted: cleanup of old versions is left to the storage retention policy.
    A pointer to the latest version keeps save and load costs independent of the number of versions. Concurrent writes
    to the same name are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> Self:
        """Create an empty workspace in the session's shared scratch directory."""
        workspace = cls(spark, new_scratch_path(spark, job_name))
        log.info("%s saves its outputs in %s", job_name, workspace.root)
        return workspace

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def current_version(self, name: str) -> str | None:
        """Return an output's latest committed version, or ``None`` if there is none."""
        versions = (f"{number:08d}" for number in range(self._last_number(name), 0, -1))
        return next(
            (
                version
                for version in versions
                if self._files.exists(self.path(name, version, _COMMIT_MARKER))
            ),
            None,
        )

    def has(self, name: str) -> bool:
        return self.current_version(name) is not None

    def location(self, name: str) -> str:
        """Return the directory of an output's current version."""
        version = self.current_version(name)
        if version is None:
            raise MissingOutputError(f"{self.root} holds no saved '{name}'")
        return self.path(name, version)

    def note(self, name: str, version: str) -> bytes:
        """Read the metadata note saved with a table version."""
        return self._files.read(self.path(name, version, _NOTE_FILE))

    def save_table(self, name: str, df: DataFrame, note: bytes = b"") -> DataFrame:
        """Write a table as Parquet and return the stored copy."""
        with self._new_version(name) as version_dir:
            df.write.options(**get_parquet_options(df)).parquet(version_dir)
            if note:
                self._files.create(f"{version_dir}/{_NOTE_FILE}", note)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def save_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and return their stored copies by name."""
        return dict(
            zip(
                tables,
                map_concurrently(
                    self.spark, lambda name: self.save_table(name, tables[name]), tables
                ),
            )
        )

    def load_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def save_csv(self, name: str, df: DataFrame) -> str:
        """Export a table as CSV files for other tools and return their directory."""
        with self._new_version(name) as version_dir:
            csv_export.write_csv(df, version_dir)
        return version_dir

    def load_csv(self, name: str, schema: StructType | str) -> DataFrame:
        return csv_export.read_csv(self.spark, self.location(name), schema)

    def save(self, name: str, value: Any) -> None:
        """Save a fitted object or any JSON-serializable value."""
        document, archive = artifacts.encode(value)
        with self._new_version(name) as version_dir:
            self._files.create(f"{version_dir}/{_JSON_FILE}", document)
            if archive:
                self._files.create(f"{version_dir}/{_ARRAYS_FILE}", archive)

    def load(self, name: str) -> Any:
        version_dir = self.location(name)
        archive = (
            self._files.read(f"{version_dir}/{_ARRAYS_FILE}")
            if self._files.exists(f"{version_dir}/{_ARRAYS_FILE}")
            else None
        )
        return artifacts.decode(
            self._files.read(f"{version_dir}/{_JSON_FILE}"), archive
        )

    def save_text(self, name: str, file_name: str, text: str) -> str:
        """Save a text file and return its path."""
        with self._new_version(name) as version_dir:
            self._files.create(f"{version_dir}/{file_name}", text.encode())
        return f"{version_dir}/{file_name}"

    @contextmanager
    def _new_version(self, name: str, tag: str = "") -> Iterator[str]:
        number = self._last_number(name) + 1
        version_dir = self.path(name, f"{number:08d}")
        yield version_dir
        self._files.create(f"{version_dir}/{_COMMIT_MARKER}")
        if number > 1:
            self._files.create(
                self.path(name, _LATEST), str(number).encode(), overwrite=True
            )

    def _last_number(self, name: str) -> int:
        """Return the highest version number, committed or not, or 0 if there are no versions.

        The pointer file is only a hint: if it is stale, later versions are probed, and if it is missing or corrupt,
        all versions are listed.
        """
        pointer_path = self.path(name, _LATEST)
        number = None
        if self._files.exists(pointer_path):
            with suppress(ValueError, Py4JJavaError):
                number = int(self._files.read(pointer_path))
        if number is None:
            return max(
                map(int, filter(str.isdigit, self._files.names_in(self.path(name)))),
                default=0,
            )
        while self._files.exists(self.path(name, f"{number + 1:08d}")):
            number += 1
        return number
