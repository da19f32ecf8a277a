"""Spark session configuration tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lets adaptive query execution (AQE) detect skew when there are thousands of shuffle partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Lets AQE use a shuffled hash join, avoiding a sort, when every partition of a lookup table is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative jobs checkpoint on every pass, so have Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share most of their query plans, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Deletes a step's shuffle files as soon as it ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("courtcast").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply tuning settings that do not affect results, restoring the original values on exit."""
    # Skip settings that already match, so a second thread does not save the first thread's override as the original.
    originals = {
        name: current
        for name, value in settings.items()
        if (current := spark.conf.get(name)) != value
    }
    try:
        for name in originals:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in originals.items():
            spark.conf.set(name, value)
