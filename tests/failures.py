"""Fault injection helpers that simulate commit failures and executor data loss."""

import threading
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from courtcast.sources.files import Location


@contextmanager
def failing_write(table_name: str):
    """Inject and expect a job failure after the table's data files are written but before they are committed."""
    original_create_text = Location.create_text

    def create_or_fail(location: Location, text: str) -> None:
        if f"/{table_name}/_versions/" in str(location):
            raise OSError("stopped by the test")
        original_create_text(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Location, "create_text", create_or_fail)
        yield


@contextmanager
def losing_executor_data(spark: SparkSession, every_seconds: float = 1.5):
    """Simulate the loss of every executor by repeatedly dropping all shuffle output and cached blocks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_data_until_stopped() -> None:
        interval = every_seconds
        while not stop_event.wait(interval):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(
                spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray()
            ):
                spark_env.blockManager().removeRdd(rdd_id)
            # Back off exponentially so a slow machine can finish a stage before Spark exhausts its retries.
            interval *= 1.5

    fault_thread = threading.Thread(target=drop_data_until_stopped)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
