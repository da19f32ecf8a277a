"""An online win model trained on streaming results, which predicts every game before training on it.

The model is a linear discriminant on the feature differences between two teams. Its weights are derived from
additive sufficient statistics, so training takes one aggregation per batch and no iteration. The statistics are
stored per day, and a game is predicted from those of earlier days only. Results are therefore independent of batch
boundaries as long as days arrive in order, and a late-arriving game is still predicted without future data leakage.
"""

from collections import defaultdict
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from courtcast.functions.games import (
    TEAM_PAIR_EXPRS,
    TEAM_A_WIN,
    HAS_DISTINCT_TEAMS,
    WINNER_AT_HOME,
)
from courtcast.functions.metrics import logistic, mean_metric_exprs
from courtcast.functions.sql import exprs
from courtcast.operators.form import OVER_PRIOR_DAYS, TEAM_DAY, team_days
from courtcast.operators.team_games import unpivot_non_null_teams
from courtcast.scaling.concurrent import run_concurrently
from courtcast.scaling.lookup import WINNER_LOSER_PREFIXES, join_lookup
from courtcast.schemas import SCORE_COLUMNS, TEAM_SEASON_KEY
from courtcast.sources.local import create_local_dataframe
from courtcast.sources.stored import StoredTable
from courtcast.streaming.base import StreamJob, cached
from courtcast.streaming.tables import StreamTable

FEATURES = ("record", "margin", "home")
# Shrink a team's form toward the average with a prior of this many evenly matched games.
FORM_PRIOR_GAMES = 4
# Regularize the weights toward zero with a prior of this many uninformative games.
MODEL_PRIOR_GAMES = 20

_TOTAL_COLUMNS = ("games", "wins", "margin_games", "margin")
_DAILY_STATS_SCHEMA = "season int, day_num int, sums array<double>"
# For batches with at most this many teams, push a team filter down to the scan to skip other teams' data pages.
_MAX_FILTER_TEAMS = 1_000


def _sort_by_team_season(days: DataFrame) -> DataFrame:
    return days.sortWithinPartitions(TEAM_SEASON_KEY)


class OnlineWinModel(StreamJob):
    """Writes per-game `predictions`, with state in `team_days` (daily team totals) and `lessons` (daily statistics)."""

    feed = "regular_games"
    columns = (*SCORE_COLUMNS, "w_loc")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.predictions = StreamTable(spark, f"{folder}/predictions")
        self.team_days = StreamTable(
            spark, f"{folder}/team_days", "season", _sort_by_team_season
        )
        self.lessons = StoredTable(spark, f"{folder}/lessons")

    def season_metrics(self) -> DataFrame:
        """Return prediction metrics per season, with the cumulative number of training games at season end."""
        return (
            self.predictions.read()
            .groupBy("season")
            .agg(
                *exprs(
                    "count(*) AS games",
                    "max(games_learned) AS games_learned",
                    *mean_metric_exprs(),
                )
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The daily statistics are written last, so until then the table reflects earlier batches only.
        if self.lessons.has_batch(batch_id):
            return
        games = batch.filter(HAS_DISTINCT_TEAMS)
        new_days = team_days(games).selectExpr(
            *TEAM_DAY, *_TOTAL_COLUMNS, f"{batch_id}L AS batch_id"
        )
        with cached(self._winner_edges(games, new_days, batch_id)) as feature_diffs:
            stat_exprs = [
                "1D",
                *FEATURES,
                *(f"{x} * {y}" for x, y in product(FEATURES, repeat=2)),
            ]
            stats_df = feature_diffs.groupBy("season", "day_num").agg(
                *exprs(f"array({', '.join(f'sum({x})' for x in stat_exprs)})")
            )
            # One row per calendar day, regardless of the number of games and batches.
            daily_stats = defaultdict(float)
            if self.lessons.exists():
                stats_df = stats_df.union(self.lessons.read())
            for season, day_num, day_sums in stats_df.collect():
                daily_stats[season, day_num] += np.array(day_sums)
            run_concurrently(
                self.spark,
                lambda: self.predictions.add_batch(
                    self._predict(feature_diffs, daily_stats), batch_id
                ),
                lambda: self.team_days.add_batch(new_days, batch_id),
            )
        rows = [(*day, day_sums) for day, day_sums in daily_stats.items()]
        self.lessons.replace(
            create_local_dataframe(self.spark, rows, _DAILY_STATS_SCHEMA).coalesce(1),
            batch_id=batch_id,
        )

    def _winner_edges(
        self, games: DataFrame, new_days: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return each game with its winner-minus-loser feature differences as of the start of the game day.

        Both joins are hinted to use sort-merge. Otherwise Spark would estimate their input sizes from the batch's
        compressed files, which are many times smaller, and collect the inputs on the driver to broadcast them.
        """
        days = new_days
        if self.team_days.exists():
            stored_days = self.team_days.read(
                self.team_days.partitions_of(games)
            ).filter(f"batch_id < {batch_id}")
            team_ids = [
                row.team_id
                for row in unpivot_non_null_teams(games)
                .select("team_id")
                .distinct()
                .take(_MAX_FILTER_TEAMS + 1)
            ]
            if len(team_ids) <= _MAX_FILTER_TEAMS:
                stored_days = stored_days.filter(stored_days.team_id.isin(team_ids))
            batch_teams = unpivot_non_null_teams(games).distinct()
            days = days.unionByName(
                stored_days.join(
                    batch_teams.hint("merge"), TEAM_SEASON_KEY, "left_semi"
                )
            )
        prior_totals = {
            name: f"coalesce(sum({name}) {OVER_PRIOR_DAYS}, 0)"
            for name in _TOTAL_COLUMNS
        }
        form = (
            days.repartition(*TEAM_SEASON_KEY)
            .groupBy(TEAM_DAY)
            .agg(*exprs(*(f"sum({name}) AS {name}" for name in _TOTAL_COLUMNS)))
            .selectExpr(
                *TEAM_DAY,
                f"({prior_totals['wins']} - {prior_totals['games']} / 2) / ({prior_totals['games']} + {FORM_PRIOR_GAMES}) AS record",
                f"{prior_totals['margin']} / ({prior_totals['margin_games']} + {FORM_PRIOR_GAMES}) AS margin",
            )
            .hint("merge")
        )
        matchups = games.selectExpr(
            "season",
            "day_num",
            "w_team_id",
            "l_team_id",
            f"double({WINNER_AT_HOME}) AS home",
        )
        return join_lookup(
            matchups, form, WINNER_LOSER_PREFIXES, within=["season", "day_num"]
        ).selectExpr(
            *matchups.columns,
            "w_record - l_record AS record",
            "w_margin - l_margin AS margin",
        )

    def _predict(
        self, feature_diffs: DataFrame, daily_stats: dict[tuple[int, int], np.ndarray]
    ) -> DataFrame:
        cumulative_stats = np.zeros(1 + len(FEATURES) + len(FEATURES) ** 2)
        weight_rows = []
        for day in sorted(daily_stats):
            weight_rows.append(
                (
                    *day,
                    int(cumulative_stats[0]),
                    compute_discriminant_weights(cumulative_stats),
                )
            )
            cumulative_stats = cumulative_stats + daily_stats[day]
        weights = create_local_dataframe(
            self.spark,
            weight_rows,
            "season int, day_num int, games_learned bigint, weights array<double>",
        )
        # The model has no intercept, so scoring from the winner's side and then flipping the sign does not leak the label.
        winner_log_odds = " + ".join(
            f"weights[{i}] * {name}" for i, name in enumerate(FEATURES)
        )
        return feature_diffs.join(
            weights.hint("broadcast"), ["season", "day_num"]
        ).selectExpr(
            "season",
            "day_num",
            *TEAM_PAIR_EXPRS,
            f"{TEAM_A_WIN} AS team_a_win",
            f"{logistic(f'if(w_team_id < l_team_id, 1, -1) * ({winner_log_odds})')} AS predicted_probability",
            "games_learned",
        )


def compute_discriminant_weights(sums: np.ndarray) -> np.ndarray:
    """Return log-odds per unit of each feature, from the count, sums and cross-product sums of feature differences."""
    num_features = len(FEATURES)
    num_games = sums[0] + MODEL_PRIOR_GAMES
    mean = sums[1 : num_features + 1] / num_games
    second_moment = (
        sums[num_features + 1 :].reshape(num_features, num_features)
        + MODEL_PRIOR_GAMES * np.eye(num_features)
    ) / num_games
    return 2 * np.linalg.solve(second_moment - np.outer(mean, mean), mean)
