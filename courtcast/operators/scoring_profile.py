"""Data profiling for games: scoring trends, distributions, distinct counts and outliers."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtcast.functions.games import TEAM_PAIR_EXPRS, HAS_DISTINCT_TEAMS, WINNER_MARGIN
from courtcast.functions.sql import exprs, string
from courtcast.operators.tables import union_by_name
from courtcast.operators.team_games import unpivot_games
from courtcast.scaling.moments import compute_moments_by_stratum
from courtcast.scaling.ordered import sum_before
from courtcast.scaling.reduce import NumericRows
from courtcast.schemas import STATS

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# 2^14 buckets give a standard error of about 0.8%.
HLL_PRECISION = 14


def compute_monthly_scoring(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute scoring, exact median margin, overtime rate and home win rate by month, by season and overall.

    Games are pre-aggregated by day and margin. This bounds the input to the date arithmetic, the totals and
    the weighted median at the number of calendar days times the number of distinct margins.
    """
    iso_date_sql = r"regexp_replace(regexp_extract(day_zero, r'\A\d\d/\d\d/\d{4}\z', 0), r'(..)/(..)/(....)', '$3-$1-$2')"
    season_starts = seasons.selectExpr(
        "season", f"try_cast({iso_date_sql} AS date) AS start"
    )
    game_date_sql = "if(day_num BETWEEN 0 AND 366 AND year(start) > 0, date_add(start, day_num), NULL)"
    daily_counts = (
        games.groupBy("season", "day_num", *exprs(f"{WINNER_MARGIN} AS margin"))
        .agg(
            *exprs(
                "count(*) AS played",
                "sum(bigint(w_score) + l_score) AS points",
                "count(num_ot) AS timed",
                "count_if(num_ot > 0) AS overtimes",
                "count_if(w_loc IN ('H', 'A')) AS hosted",
                "count_if(w_loc = 'H') AS home_wins",
            )
        )
        .join(season_starts, "season", "left")
        .selectExpr(
            "*",
            f"coalesce(date_format({game_date_sql}, 'yyyy-MM'), 'unknown') AS month",
        )
    )
    measures = exprs(
        "coalesce(sum(played), 0) AS games",
        "sum(points) / sum(if(margin IS NULL, NULL, played)) AS avg_total_points",
        "percentile(margin, 0.5D, played) AS median_margin",
        "try_divide(sum(overtimes), sum(timed)) AS overtime_share",
        "try_divide(sum(home_wins), sum(hosted)) AS home_win_share",
    )
    by_season = daily_counts.selectExpr(
        "*",
        "string(season) AS season_label",
        "explode(array(month, 'all')) AS month_label",
    )
    overall = daily_counts.select(
        *exprs("'all' AS season_label", "'all' AS month_label"), *measures
    )
    return (
        by_season.groupBy("season_label", "month_label")
        .agg(*measures)
        .unionByName(overall)
    )


def compute_stat_quantiles(
    games: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute per-season quantiles of points and of each statistic, pooling winners and losers.

    The values are small counts, so a histogram is smaller than a sketch, faster to build, and exact.
    """
    stats = ("score", *STATS)
    columns_sql = ", ".join(f"{side}_{stat}" for stat in stats for side in "wl")
    histogram = (
        games.selectExpr(
            "season", f"posexplode(array({columns_sql})) AS (place, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("season", *exprs("shiftright(place, 1) AS stat_no"), "value")
        .agg(*exprs("count(*) AS times"))
    )
    return (
        sum_before(
            histogram,
            ["season", "stat_no"],
            "value",
            "times",
            chunk="shiftright(value, 16)",
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(str(int(percentile)) for percentile in percentiles)})) AS percent_point",
        )
        .filter(
            "100 * sum_before < percent_point * sum_all AND percent_point * sum_all <= 100 * (sum_before + times)"
        )
        .selectExpr(
            "season",
            f"array({', '.join(map(string, stats))})[stat_no] AS stat",
            "percent_point",
            "sum_all AS value_count",
            "value AS estimate",
        )
    )


def estimate_distinct_teams_and_pairings(*game_tables: DataFrame) -> DataFrame:
    """Estimate per-season and cumulative distinct counts of teams and pairings with mergeable HyperLogLog sketches."""

    def sketch_sql(value: str) -> str:
        return f"hll_sketch_agg({value}, {HLL_PRECISION})"

    def cumulative_estimate_sql(sketch: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg({sketch}) OVER (ORDER BY season))"

    return (
        union_by_name(
            [
                games.filter(HAS_DISTINCT_TEAMS).selectExpr("season", *TEAM_PAIR_EXPRS)
                for games in game_tables
            ]
        )
        .groupBy("season")
        .agg(
            *exprs(
                "count(*) AS games",
                f"hll_union({sketch_sql('team_a_id')}, {sketch_sql('team_b_id')}) AS teams",
                f"{sketch_sql('xxhash64(team_a_id, team_b_id)')} AS pairings",
            )
        )
        .selectExpr(
            "season",
            "games",
            "hll_sketch_estimate(teams) AS season_teams",
            "hll_sketch_estimate(pairings) AS season_pairings",
            f"{cumulative_estimate_sql('teams')} AS teams_so_far",
            f"{cumulative_estimate_sql('pairings')} AS pairings_so_far",
        )
    )


def find_box_score_outliers(
    games: DataFrame, threshold: float = 45.0, ridge: float = 0.01
) -> DataFrame:
    """Find team box scores whose squared Mahalanobis distance from the season mean exceeds `threshold`.

    One scan computes each season's mean and covariance, and a second scores the rows; no rows are shuffled.
    `ridge` is added to the variances, so that a constant statistic cannot make the matrix singular.
    """
    stat_columns = list(STATS.values())
    id_columns = ("season", "day_num", "team_id", "opponent_id", "won")
    team_games = unpivot_games(games, *id_columns, *stat_columns).dropna(
        subset=stat_columns
    )
    whitening_params = {
        season: (
            moments.mean,
            np.linalg.inv(
                np.linalg.cholesky(
                    moments.covariance + ridge * np.eye(len(stat_columns))
                )
            ),
        )
        for season, moments in compute_moments_by_stratum(
            NumericRows(team_games, "season", stat_columns)
        ).items()
    }

    # Use NumPy because, in SQL, this matrix product generates a method too large for the JVM to compile.
    def select_outliers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seasons = batch["season"].to_numpy()
            values = np.column_stack(batch.select(stat_columns).columns)
            distances = np.zeros(len(batch))
            for season in np.unique(seasons):
                mean, whitening = whitening_params[season]
                distances[seasons == season] = (
                    ((values[seasons == season] - mean) @ whitening.T) ** 2
                ).sum(axis=1)
            yield batch.select(id_columns).append_column(
                "squared_distance", distances
            ).filter(distances > threshold)

    return team_games.mapInArrow(
        select_outliers,
        team_games.selectExpr(*id_columns, "0D AS squared_distance").schema,
    )
