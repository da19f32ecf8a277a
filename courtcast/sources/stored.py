"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are committed. Here, each write goes to a new
subdirectory and is then committed by a JSON manifest under `_versions` that lists the table's data directories.
Readers use the latest manifest, so they always see a consistent snapshot.
Concurrent writers are not supported.
"""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtcast.sources import csv
from courtcast.sources.files import Location, OwnFolder

_PARTITION_COLUMN = "part"


class StoredTable:
    """A versioned Parquet, CSV or JSON table that preserves its schema.

    `partition_by` must be a non-null, low-cardinality integer SQL expression, such as the season. It lets
    jobs read and overwrite individual partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self._root = Location(spark, path)
        self._format = file_format
        self._partition_by = partition_by
        self._latest: dict | None = None
        self._written: list[OwnFolder] = []

    def exists(self) -> bool:
        return self._version() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has already been committed."""
        manifest = self._version()
        return manifest is not None and manifest["batch_id"] >= batch_id

    def partitions_of(self, df: DataFrame) -> list[int] | None:
        """Return the distinct partition values in `df`, or None (the whole table) if the table is unpartitioned."""
        if self._partition_by is None:
            return None
        return sorted(
            row[0] for row in df.selectExpr(self._partition_by).distinct().collect()
        )

    def contents(
        self, partitions: Collection[int] | None = None
    ) -> dict[str, int | None]:
        """Map each active data directory to its partition value, oldest first. Directory names are never reused."""
        data_dirs = (self._version() or {"folders": {}})["folders"]
        return {
            name: partition
            for name, partition in data_dirs.items()
            if partitions is None or partition in partitions
        }

    def folders(self, partitions: Collection[int] | None = None) -> list[str]:
        """Return the paths of the active data directories."""
        return [str(self._folder(name)) for name in self.contents(partitions)]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        return self._read(self.contents(partitions))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        batch_id: int = -1,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, which must cover every row in `df`."""
        self._commit(df, self.contents(partitions), batch_id)

    def append(self, df: DataFrame, batch_id: int = -1) -> None:
        self._commit(df, (), batch_id)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories, which a retention policy may delete while no job is running."""
        active_dirs = self._writes_in_use()
        return [
            str(self._root / name)
            for name in self._root.children()
            if name[0] == "v" and name not in active_dirs
        ]

    def remove_own_unused(self) -> None:
        """Delete unreferenced directories written by this instance, to limit storage growth in long-running streams."""
        active_dirs = self._writes_in_use()
        for data_dir in self._written:
            if data_dir.name not in active_dirs:
                data_dir.remove()
        self._written = [
            data_dir for data_dir in self._written if data_dir.name in active_dirs
        ]

    def _read(self, dir_names: Collection[str]) -> DataFrame:
        manifest = self._version()
        if manifest is None:
            raise FileNotFoundError(f"No finished table at {self._root}")
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"])).format(
            self._format
        )
        if self._format == "csv":
            reader = reader.options(**csv.READ_OPTIONS)
        return reader.load([str(self._folder(name)) for name in dir_names])

    def _commit(
        self, df: DataFrame, replaced_dirs: Collection[str], batch_id: int
    ) -> None:
        previous_manifest = self._version() or {
            "number": 0,
            "batch_id": -1,
            "folders": {},
        }
        version = previous_manifest["number"] + 1
        retained_dirs = {
            name: partition
            for name, partition in previous_manifest["folders"].items()
            if name not in replaced_dirs
        }
        manifest = {
            "number": version,
            "batch_id": max(batch_id, previous_manifest["batch_id"]),
            "schema": df.schema.jsonValue(),
            "folders": retained_dirs
            | self._write(df, self._root.new_child(f"v{version:06d}")),
        }
        self._version_file(version).create_text(json.dumps(manifest))
        self._latest = manifest

    def _write(self, df: DataFrame, output_dir: OwnFolder) -> dict[str, int | None]:
        """Write the data files and return a mapping from each new data directory to its partition value."""
        self._written.append(output_dir)
        options = {"csv": csv.WRITE_OPTIONS, "json": {"ignoreNullFields": False}}.get(
            self._format, {}
        )
        if self._partition_by is None:
            df.write.save(str(output_dir), self._format, **options)
            return {output_dir.name: None}
        df = df.selectExpr("*", f"{self._partition_by} AS {_PARTITION_COLUMN}")
        df.write.save(
            str(output_dir), self._format, partitionBy=_PARTITION_COLUMN, **options
        )
        partition_dirs = [
            name
            for name in output_dir.children()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            f"{output_dir.name}/{name}": int(name.partition("=")[2])
            for name in partition_dirs
        }

    def _version(self) -> dict | None:
        """Return the latest manifest, if any. Once one is cached, probe for newer versions instead of listing again."""
        if self._latest is None:
            manifest_names = [
                name
                for name in (self._root / "_versions").children()
                if name.endswith(".json")
            ]
            if not manifest_names:
                return None
            self._latest = json.loads(
                (self._root / f"_versions/{manifest_names[-1]}").read_text()
            )
        while (
            next_manifest_file := self._version_file(self._latest["number"] + 1)
        ).exists():
            self._latest = json.loads(next_manifest_file.read_text())
        return self._latest

    def _version_file(self, version: int) -> Location:
        return self._root / f"_versions/{version:012d}.json"

    def _folder(self, name: str) -> Location:
        return self._root / name

    def _writes_in_use(self) -> set[str]:
        return {name.partition("/")[0] for name in self.contents()}
