"""Output tables published at a stable path for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.sources.files import Location, OwnFolder
from courtcast.sources.stored import StoredTable


class PublishedTable(StoredTable):
    """A table that supports only full overwrites and exposes its latest version in the `current` subdirectory.

    After each write, the previous version is renamed back to its versioned name and the new one is renamed to
    `current`. Both steps are directory renames, so `current` never holds a partial write and old versions are retained.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path, file_format)
        self._current = self._root / "current"

    def append(self, df: DataFrame, batch_id: int = -1) -> None:
        raise TypeError("A published table can only be replaced")

    def _write(self, df: DataFrame, output_dir: OwnFolder) -> dict[str, int | None]:
        written_dirs = super()._write(df, output_dir)
        if self._current.exists():
            missing_dirs = [
                self._root / name
                for name in self._writes_in_use()
                if not (self._root / name).exists()
            ]
            # If no committed directory is missing, `current` was left by a run that stopped before committing.
            self._current.move_to(
                missing_dirs[0]
                if missing_dirs
                else self._root.new_child("v-unfinished")
            )
        output_dir.move_to(self._current)
        return written_dirs

    def _folder(self, name: str) -> Location:
        return self._root / name if (self._root / name).exists() else self._current
