"""Base class for streaming jobs that read a landing directory and resume from a checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtcast.schemas import TABLES
from courtcast.sources.files import Location
from courtcast.sources.workspace import create_scratch_dir

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000
# By default, Spark skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job over one input table. Its outputs and checkpoint are stored under `output_dir`."""

    # The source table name and the columns to read from it.
    feed: str
    columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent for a given `batch_id`, even after a partial failure."""

    def start(
        self, landing_dir: str, files_per_batch: int = FILES_PER_BATCH, **trigger
    ) -> StreamingQuery:
        """Start the stream, resuming from the last checkpoint. `trigger` is passed to `DataStreamWriter.trigger`."""
        reader = self.spark.readStream.schema(TABLES[self.feed].ddl).options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=MAX_FILE_AGE,
        )
        # Select columns here because Spark cannot prune the scan from inside foreachBatch.
        writer = (
            reader.parquet(landing_dir)
            .select(*self.columns)
            .writeStream.foreachBatch(self.process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(
        self, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        """Process all available files, then stop."""
        self.start(landing_dir, files_per_batch, availableNow=True).awaitTermination()

    def replay(
        self, history_df: DataFrame, time_expr: str, num_deliveries: int = 3
    ) -> None:
        """Backfill a new job from `history_df`, split into equal-width ranges of the integer expression `time_expr`.

        The stream is started and stopped for each delivery to simulate scheduled runs.
        """
        min_time, max_time = history_df.selectExpr(
            f"coalesce(min({time_expr}), 0)", f"coalesce(max({time_expr}), 0)"
        ).first()
        interval = (max_time - min_time) // num_deliveries + 1
        scratch_dir = Location(self.spark, create_scratch_dir(self.spark, "replay"))
        staging_dir = scratch_dir / "waiting"
        landing_dir = scratch_dir / "landing"
        deliveries_df = history_df.selectExpr(
            *self.columns, f"({time_expr} - ({min_time}L)) DIV {interval} AS delivery"
        )
        deliveries_df.write.partitionBy("delivery").parquet(str(staging_dir))
        landing_dir.make_folder()
        partition_dirs = [
            name
            for name in (f"delivery={i}" for i in range(num_deliveries))
            if (staging_dir / name).exists()
        ]
        for name in partition_dirs:
            (staging_dir / name).move_to(landing_dir / name)
            self.catch_up(str(landing_dir))
        if not partition_dirs:
            self.process(history_df, 0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes and unpersist it on exit. Executor loss triggers recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
