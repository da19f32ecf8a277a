"""Exact summary statistics for integer columns, for profiling incoming data before use."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from courtcast.functions.sql import exprs, quoted
from courtcast.operators.tables import union_by_name
from courtcast.sources.local import create_local_dataframe


def profile_integer_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, distinct count, min, max and mean of each int or bigint column.

    Each table is scanned once, and value counts are partially aggregated before the shuffle, so frequent values do
    not cause skew. Min, max and mean are null for an empty or all-null column.
    """
    column_metadata, value_dfs = [], []
    for table_name, df in tables.items():
        integer_columns = [
            name for name, dtype in df.dtypes if dtype in ("int", "bigint")
        ]
        cells_expr = f"cast(array({', '.join(map(quoted, integer_columns))}) AS array<bigint>) AS cells"
        value_dfs.append(
            df.selectExpr(f"{len(column_metadata)} AS first_column_no", cells_expr)
        )
        column_metadata += [
            (column_no, table_name, name)
            for column_no, name in enumerate(integer_columns, len(column_metadata))
        ]
    stats_df = (
        union_by_name(value_dfs)
        # Explode after the union so values are generated and aggregated in one loop, without materializing rows.
        # An inner explode would add a filter for empty arrays, which parses every CSV field a second time.
        .selectExpr("first_column_no", "posexplode_outer(cells) AS (place, value)")
        .selectExpr("first_column_no + place AS column_no", "value")
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            *exprs(
                "sum(count) AS row_count",
                "sum(if(value IS NULL, count, 0)) AS null_count",
                "count(value) AS distinct_values",
                "min(value) AS min_value",
                "max(value) AS max_value",
                # Sum as decimal to avoid overflow and precision loss on 64-bit ids.
                "double(sum(cast(value AS decimal(19)) * count)) / sum(if(value IS NULL, NULL, count)) AS mean_value",
            )
        )
    )
    metadata_df = create_local_dataframe(
        stats_df.sparkSession,
        column_metadata,
        "column_no int, table_name string, column_name string",
    )
    count_columns = ["row_count", "null_count", "distinct_values"]
    return (
        metadata_df.join(stats_df, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_columns)
    )
