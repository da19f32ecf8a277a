"""Streaming jobs for file ingestion, game results, corrections and rankings."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.functions.games import GAME_KEY
from courtcast.functions.sql import exprs
from courtcast.operators import corrections, deliveries
from courtcast.operators.rankings import RANKING_KEY, latest_rank
from courtcast.operators.team_games import unpivot_non_null_teams
from courtcast.scaling.concurrent import run_concurrently
from courtcast.schemas import SCORE_COLUMNS, TEAM_SEASON_KEY
from courtcast.streaming.base import StreamJob, cached
from courtcast.streaming.tables import StreamTable


class FileIngestStream(StreamJob):
    """Parses incoming CSV files into accepted `games`, rejected records in `quarantine` and a per-file `ledger`."""

    feed = "result_files"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.games = StreamTable(spark, f"{output_dir}/games")
        self.quarantine = StreamTable(spark, f"{output_dir}/quarantine")
        self.ledger = StreamTable(spark, f"{output_dir}/ledger")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(deliveries.parse_files(batch_df)) as parsed_df:
            run_concurrently(
                self.spark,
                lambda: self.games.add_batch(
                    deliveries.get_accepted_games(parsed_df), batch_id
                ),
                lambda: self.quarantine.add_batch(
                    deliveries.get_rejected_records(parsed_df), batch_id
                ),
            )
            self.ledger.add_batch(deliveries.build_ledger_entries(parsed_df), batch_id)


class StandingsStream(StreamJob):
    """Incrementally updates each team's season record and scoring statistics."""

    feed = "regular_games"
    columns = (*SCORE_COLUMNS, "w_fgm", "w_fga", "l_fgm", "l_fga")

    # Running totals stored with the standings, so each batch can update the averages exactly.
    _SUMS = ("points", "scored_games", "margin", "margin_games", "made", "attempted")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = StreamTable(
            spark, f"{output_dir}/standings", "season", self._add_up
        )

    def standings(self) -> DataFrame:
        return self.table.read().drop(*self._SUMS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        team_games_df = unpivot_non_null_teams(
            batch_df,
            "day_num",
            "won",
            "points",
            "point_margin",
            "field_goals_made",
            "field_goals_attempted",
        )
        updates_df = team_games_df.selectExpr(
            *TEAM_SEASON_KEY,
            "1 AS games",
            "won AS wins",
            "day_num AS last_day",
            "points",
            "int(points IS NOT NULL) AS scored_games",
            "point_margin AS margin",
            "int(point_margin IS NOT NULL) AS margin_games",
            "field_goals_made AS made",
            "field_goals_attempted AS attempted",
        )
        self.table.add_batch(updates_df, batch_id)

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(TEAM_SEASON_KEY).agg(
            *exprs(
                "sum(games) AS games",
                "sum(wins) AS wins",
                "sum(games) - sum(wins) AS losses",
                "sum(wins) / sum(games) AS win_pct",
                "try_divide(sum(points), sum(scored_games)) AS avg_points",
                "try_divide(sum(margin), sum(margin_games)) AS avg_point_margin",
                "try_divide(coalesce(sum(made), 0), sum(attempted)) AS field_goal_pct",
                "max(last_day) AS last_day",
                *(f"sum({name}) AS {name}" for name in self._SUMS),
            )
        )


class CorrectionStream(StreamJob):
    """Maintains the latest correction per game. Voids are kept as tombstones, so an older put cannot restore a game."""

    feed = "game_corrections"
    columns = ("correction_id", "issued_at", "change_kind", *SCORE_COLUMNS)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.rulings = StreamTable(
            spark, f"{output_dir}/rulings", "season", corrections.latest_per_game
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = corrections.filter_valid_corrections(batch_df).selectExpr(
            *GAME_KEY,
            "correction_id",
            "issued_at",
            "change_kind = 'void' AS voided",
            *corrections.OUTCOME_EXPRS,
        )
        self.rulings.add_batch(updates_df, batch_id)


class RankStream(StreamJob):
    """Maintains each team's latest, best and worst rank per ranking system."""

    feed = "rankings"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.ranks = StreamTable(spark, f"{output_dir}/ranks", "season", self._extremes)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.filter("ordinal_rank IS NOT NULL").selectExpr(
            *RANKING_KEY,
            "ranking_day_num AS latest_day",
            *(
                f"ordinal_rank AS {prefix}_rank"
                for prefix in ("latest", "best", "worst")
            ),
        )
        self.ranks.add_batch(updates_df, batch_id)

    @staticmethod
    def _extremes(df: DataFrame) -> DataFrame:
        return df.groupBy(RANKING_KEY).agg(
            *exprs(
                "max(latest_day) AS latest_day",
                f"{latest_rank('latest_day', 'latest_rank')} AS latest_rank",
                "min(best_rank) AS best_rank",
                "max(worst_rank) AS worst_rank",
            )
        )
