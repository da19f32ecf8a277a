"""Streaming jobs that process each prediction request exactly once, even with late or duplicate arrivals."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.functions.sql import exprs
from courtcast.models.scorers import Scorer
from courtcast.operators.prediction import predict_with_lookups, build_team_profiles
from courtcast.operators.teams import resolve_teams, build_team_index
from courtcast.scaling.concurrent import run_concurrently
from courtcast.schemas import CURRENT_SEASON
from courtcast.sources.workspace import checkpoint
from courtcast.streaming.base import StreamJob
from courtcast.streaming.tables import StreamTable

# Bucketing by epoch seconds gives UTC hours and days regardless of the session time zone.
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR
_REQUEST_DAY_SQL = f"floor(unix_seconds(requested_at) / {_SECONDS_PER_DAY})"


def _filter_new_requests(
    batch_df: DataFrame, processed_table: StreamTable
) -> DataFrame:
    """Deduplicate the batch and drop requests that were already processed.

    Duplicates share a timestamp, so only the day partitions present in the batch are read.
    """
    requests_df = batch_df.distinct()
    if not processed_table.exists():
        return requests_df
    return requests_df.join(
        processed_table.read(processed_table.partitions_of(batch_df)).select(
            "request_id"
        ),
        "request_id",
        "left_anti",
    )


class PredictionStream(StreamJob):
    """Scores each request exactly once. The teams, features and model are fixed at initialization."""

    feed = "matchup_requests"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: Scorer,
        teams: DataFrame,
        team_seasons: DataFrame,
        default_season: int = CURRENT_SEASON,
    ):
        super().__init__(spark, output_dir)
        self.answers = StreamTable(
            spark, f"{output_dir}/answers", partition_by=_REQUEST_DAY_SQL
        )
        self._model = model
        self._default_season = default_season
        self._index, self._profiles = run_concurrently(
            spark,
            lambda: checkpoint(build_team_index(teams)),
            lambda: build_team_profiles(team_seasons, model),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = predict_with_lookups(
            _filter_new_requests(batch_df, self.answers),
            self._index,
            self._profiles,
            self._model,
            self._default_season,
        )
        self.answers.add_batch(
            predictions_df.drop("team_a_name", "team_b_name", "team_b_probability"),
            batch_id,
        )


class RequestVolumeStream(StreamJob):
    """Maintains hourly counts of all requests, default-season requests and requests with an unresolved team."""

    feed = "matchup_requests"

    def __init__(self, spark: SparkSession, output_dir: str, teams: DataFrame):
        super().__init__(spark, output_dir)
        self.hours = StreamTable(spark, f"{output_dir}/hours", combine=self._add_up)
        self._counted = StreamTable(
            spark, f"{output_dir}/counted_requests", partition_by=_REQUEST_DAY_SQL
        )
        self._index = checkpoint(build_team_index(teams).drop("name"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = resolve_teams(
            _filter_new_requests(batch_df, self._counted),
            self._index,
            {"team_a": "a_", "team_b": "b_"},
        )
        flagged_df = requests_df.selectExpr(
            "request_id",
            "requested_at",
            "int(season IS NULL) AS default_season",
            "int(a_id IS NULL OR b_id IS NULL) AS unresolved",
            f"{batch_id}L AS batch_id",
        )
        self._counted.add_batch(flagged_df, batch_id)
        # Aggregate the committed rows so a retry gives the same hourly counts if the job fails between the two writes.
        committed_df = self._counted.read(self._counted.partitions_of(batch_df)).filter(
            f"batch_id = {batch_id}"
        )
        hour_start = f"timestamp_seconds(floor(unix_seconds(requested_at) / {_SECONDS_PER_HOUR}) * {_SECONDS_PER_HOUR})"
        updates_df = committed_df.selectExpr(
            f"{hour_start} AS hour_start",
            "1 AS requests",
            "default_season",
            "unresolved",
        )
        self.hours.add_batch(updates_df, batch_id)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *exprs(
                *(
                    f"sum({name}) AS {name}"
                    for name in ("requests", "default_season", "unresolved")
                ),
                "sum(unresolved) / sum(requests) AS unresolved_share",
            )
        )
