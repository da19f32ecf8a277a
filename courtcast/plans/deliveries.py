"""The ingest job: parse delivered CSV files into a typed table, a quarantine table and a processed-file ledger."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import deliveries
from courtcast.scaling.concurrent import run_concurrently
from courtcast.scaling.lookup import skew_safe_anti_join
from courtcast.sources.catalog import open_tables
from courtcast.sources.stored import StoredTable
from courtcast.sources.workspace import checkpoint, create_scratch_dir


def append_new_rows(table: StoredTable, df: DataFrame, key_column: str) -> None:
    """Append only rows whose key is not already in the table, making the write idempotent."""
    if table.exists():
        df = skew_safe_anti_join(
            df, table.read().select(key_column).distinct(), [key_column]
        )
    table.append(df)


def run_ingest_job(files: DataFrame, output_dir: str) -> DataFrame:
    """Ingest files not yet recorded in the ledger, and return all games ingested so far.

    The ledger is written last, so files from an interrupted run are reprocessed. Idempotent appends prevent a
    file from being loaded into any table twice.
    """
    spark = files.sparkSession
    games, quarantine, ledger = (
        StoredTable(spark, f"{output_dir}/{name}")
        for name in ("games", "quarantine", "ledger")
    )
    if ledger.exists():
        files = files.join(ledger.read(), "file_id", "left_anti")
    parsed = checkpoint(deliveries.parse_files(files))
    run_concurrently(
        spark,
        lambda: append_new_rows(
            games, deliveries.get_accepted_games(parsed), "file_id"
        ),
        lambda: append_new_rows(
            quarantine, deliveries.get_rejected_records(parsed), "file_id"
        ),
    )
    ledger.append(deliveries.build_ledger_entries(parsed))
    return games.read()


def ingest_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job in a scratch directory and return the well-formed records as typed game rows."""
    return run_ingest_job(
        *open_tables(spark, data_dir, "result_files"),
        create_scratch_dir(spark, "ingest"),
    )


def check_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header against the columns required for loading and feature building."""
    return deliveries.validate_headers(*open_tables(spark, data_dir, "result_files"))
