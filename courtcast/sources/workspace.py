"""Intermediate results, kept in the shared folder `spark.checkpoint.dir` so that they outlive executors."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from courtcast.session import SHUFFLE_CLEANUP_SETTINGS, session_settings
from courtcast.sources.files import Location, OwnFolder


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="courtcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to avoid recomputation or truncate its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def partitioned_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and preserve its partitioning, so joins on the partition keys need not shuffle it."""
    # Disable AQE because an adaptive plan does not propagate its output partitioning to the checkpoint.
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(rows)


def write_scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet, which unlike `checkpoint` allows column pruning.

    This also suits iterative self-joins. A checkpoint inherits its plan's size estimate, which is squared on each
    iteration until planning takes longer than execution. A Parquet table's estimate comes from its actual size.
    """
    path = f"{create_scratch_dir(rows.sparkSession, label)}/rows"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchTables:
    """Scratch tables for iterative jobs, with cleanup of shuffle files and, optionally, superseded tables."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._root = Location(spark, create_scratch_dir(spark, label))
        self._folders: dict[DataFrame, OwnFolder] = {}

    def write(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize `rows` as a scratch table, then drop the `replacing` table, if given."""
        output_dir = self._root.new_child("rows")
        with session_settings(self._spark, SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(str(output_dir), compression="zstd")
        scratch_df = self._spark.read.schema(rows.schema).parquet(str(output_dir))
        self._folders[scratch_df] = output_dir
        self.drop(replacing)
        return scratch_df

    def drop(self, scratch_df: DataFrame | None) -> None:
        """Delete a scratch table written by this instance. Any other DataFrame is ignored."""
        if scratch_df in self._folders:
            self._folders.pop(scratch_df).remove()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    scratch_dir = Location(spark, get_shared_dir(spark)).new_child(f"courtcast-{label}")
    scratch_dir.make_folder()
    scratch_dir.remove_at_exit()
    return str(scratch_dir)
