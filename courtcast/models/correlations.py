"""Pairwise correlations among the matchup features and the label."""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from courtcast.functions.sql import exprs, quoted
from courtcast.operators.matchups import LABEL_COLUMN, get_feature_columns
from courtcast.scaling.concurrent import run_concurrently
from courtcast.scaling.lookup import join_lookup_on_keys
from courtcast.scaling.moments import compute_moments_by_stratum
from courtcast.scaling.ordered import sum_before
from courtcast.scaling.reduce import NumericRows
from courtcast.sources.local import create_local_dataframe
from courtcast.sources.workspace import checkpoint


def mean_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each value with its rank within its column. `df` must have a unique `row_id`.

    Values equal to nine decimal places tie and get their average rank. All columns are ranked in one query plan
    from distinct value counts, which avoids sorting a whole column in a single task.
    """
    value_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted = df.selectExpr(
        "row_id", f"posexplode(array({value_exprs})) AS (column_no, value)"
    ).selectExpr("row_id", "column_no", "rint(value * 1e9) AS level")
    value_counts = unpivoted.groupBy("column_no", "level").agg(
        *exprs("count(*) AS ties")
    )
    ranks = sum_before(value_counts, ["column_no"], "level", "ties").selectExpr(
        "column_no", "level", "sum_before + (ties + 1) / 2 AS rank"
    )
    return (
        join_lookup_on_keys(unpivoted, ranks, ["column_no", "level"])
        .groupBy("row_id")
        .agg(
            *exprs(
                *(
                    f"max(rank) FILTER (WHERE column_no = {i}) AS {quoted(name)}"
                    for i, name in enumerate(columns)
                )
            )
        )
    )


def _compute_pearson_matrix(
    df: DataFrame, columns: list[str]
) -> tuple[int, np.ndarray]:
    """Return the row count and the Pearson correlation matrix, with NaN for constant columns."""
    moments = compute_moments_by_stratum(NumericRows(df, "0", columns)).get(0)
    if moments is None:
        return 0, np.full((len(columns), len(columns)), np.nan)
    stddev = np.where(moments.deviation > 0, moments.deviation, np.nan)
    return int(moments.count), np.clip(
        moments.covariance / np.outer(stddev, stddev), -1, 1
    )


def compute_column_correlations(matchups: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the difference features and the label."""
    spark = matchups.sparkSession
    columns = sorted([*get_feature_columns(matchups), LABEL_COLUMN])
    # Checkpoint to keep the row ids stable across task retries.
    indexed = checkpoint(
        matchups.selectExpr(
            *map(quoted, columns), "monotonically_increasing_id() AS row_id"
        )
    )
    (row_count, pearson), (_, spearman) = run_concurrently(
        spark,
        lambda: _compute_pearson_matrix(indexed, columns),
        lambda: _compute_pearson_matrix(
            checkpoint(mean_ranks(indexed, columns)), columns
        ),
    )
    pairs = [
        (
            columns[i],
            columns[j],
            row_count,
            *(
                None if np.isnan(matrix[i, j]) else matrix[i, j]
                for matrix in (pearson, spearman)
            ),
        )
        for i, j in combinations(range(len(columns)), 2)
    ]
    return create_local_dataframe(
        spark,
        pairs,
        "column_a string, column_b string, row_count bigint, correlation double, rank_correlation double",
    )
