"""Tests for streaming jobs with out-of-order input, mid-batch failures and restarts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtcast.plans import streams
from courtcast.plans.deliveries import ingest_result_files
from courtcast.streaming.online_model import FORM_PRIOR_GAMES, MODEL_PRIOR_GAMES
from courtcast.streaming.results import StandingsStream
from tests.brute_force import compute_pooled_metrics
from tests.builders import make_game, table, to_sorted_tuples
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.failures import failing_write


def run_with_failure_and_restart(
    spark,
    data_dir: str,
    work_dir: Path,
    name: str,
    failing_table: str,
    batches: list[pa.Table] | None = None,
):
    """Stream three files, one per micro-batch, failing the second commit and resuming with a new job instance."""

    def create_job():
        return streams.open_stream(spark, name, data_dir, str(work_dir / "job"))

    job = create_job()
    landing_dir = work_dir / "landing"
    if batches is None:
        source = pq.read_table(f"{data_dir}/{job.feed}.parquet")
        batches = [
            source.take(indices)
            for indices in np.array_split(
                np.random.default_rng(0).permutation(len(source)), 3
            )
        ]
    landing_dir.mkdir()
    pq.write_table(batches[0], landing_dir / "0.parquet")
    job.catch_up(str(landing_dir))
    pq.write_table(batches[1], landing_dir / "1.parquet")
    with failing_write(failing_table):
        job.catch_up(str(landing_dir))
    pq.write_table(batches[2], landing_dir / "2.parquet")
    job = create_job()
    job.catch_up(str(landing_dir))
    return job


@pytest.mark.parametrize(
    ("name", "failing_table", "result", "sql"),
    [
        ("standings", "standings", lambda job: job.standings(), streams.STANDINGS_SQL),
        (
            "rulings",
            "rulings",
            lambda job: job.rulings.read(),
            streams.LATEST_CORRECTIONS_SQL,
        ),
        ("ranks", "ranks", lambda job: job.ranks.read(), streams.LATEST_RANKS_SQL),
        (
            "answers",
            "answers",
            lambda job: job.answers.read(),
            streams.TIMESTAMPED_PREDICTIONS_SQL,
        ),
        (
            "volume",
            "counted_requests",
            lambda job: job.hours.read(),
            streams.HOURLY_REQUESTS_SQL,
        ),
    ],
    ids=["standings", "rulings", "ranks", "answers", "volume"],
)
def test_output_is_independent_of_input_order_batching_and_restarts(
    spark, data_dir, tmp_path, name, failing_table, result, sql
):
    job = run_with_failure_and_restart(spark, data_dir, tmp_path, name, failing_table)
    # Spark replays a batch if it crashes after writing the output but before recording the commit.
    job.process(spark.read.parquet(f"{tmp_path}/landing/2.parquet"), 2)
    assert_matches_sql(result(job), sql, data_dir)


def test_streaming_ingestion_matches_batch_ingestion(spark, small_dir, tmp_path):
    job = run_with_failure_and_restart(
        spark, small_dir, tmp_path, "deliveries", "ledger"
    )
    assert_same_rows(job.games.read(), ingest_result_files(spark, small_dir))
    assert_matches_sql(
        job.ledger.read().select("file_id"),
        "SELECT file_id FROM result_files",
        small_dir,
    )


def test_replaying_empty_table_produces_empty_output(spark, small_dir, tmp_path):
    job = streams.open_stream(spark, "standings", small_dir, str(tmp_path))
    job.replay(table(spark, "regular_games", []), "day_num")
    assert to_sorted_tuples(job.standings()) == []


def test_small_batches_are_compacted_without_rewriting_base_data(spark, tmp_path):
    job = StandingsStream(spark, str(tmp_path))
    job.process(
        table(
            spark,
            "regular_games",
            [make_game(n * n, 7 * n, w_score=n) for n in range(2, 20_000)],
        ),
        0,
    )
    [base_data_dir] = job.table.folders()
    for batch_id in range(1, 13):
        job.process(table(spark, "regular_games", [make_game(1, 4)]), batch_id)
        assert (
            job.table.folders()[0] == base_data_dir
            and len(list(tmp_path.glob("standings/v*"))) <= 6
        )
    assert to_sorted_tuples(
        job.standings().where("team_id <= 4"), "team_id", "wins", "losses"
    ) == [(1, 12, 0), (4, 1, 12)]


def reference_online_predictions(games: list[dict]) -> list[dict]:
    """Process days in chronological order, predicting each day's games before training on them."""
    team_results = {}
    training_diffs = np.empty((0, 3))
    predictions = []

    def compute_form(season: int, team_id: int) -> np.ndarray:
        history = team_results.get((season, team_id), [])
        margins = [margin for _, margin in history if margin is not None]
        return np.array([sum(won - 0.5 for won, _ in history), sum(margins)]) / (
            FORM_PRIOR_GAMES + np.array([len(history), len(margins)])
        )

    for season, day in sorted({(game["season"], game["day_num"]) for game in games}):
        n = len(training_diffs) + MODEL_PRIOR_GAMES
        mean = training_diffs.sum(axis=0) / n
        weights = (
            2
            * np.linalg.inv(
                (training_diffs.T @ training_diffs + MODEL_PRIOR_GAMES * np.eye(3)) / n
                - np.outer(mean, mean)
            )
            @ mean
        )
        day_games = [
            game for game in games if (game["season"], game["day_num"]) == (season, day)
        ]
        training_count = len(training_diffs)
        for game in day_games:
            a, b = sorted([game["w_team_id"], game["l_team_id"]])
            sign = 1 if a == game["w_team_id"] else -1
            feature_diff = np.r_[
                compute_form(season, a) - compute_form(season, b),
                sign * {"H": 1, "A": -1}.get(game["w_loc"], 0),
            ]
            matchup = {
                "season": season,
                "day_num": day,
                "team_a_id": a,
                "team_b_id": b,
                "team_a_win": int(sign == 1),
            }
            predictions.append(
                matchup
                | {
                    "predicted_probability": 1 / (1 + np.exp(-weights @ feature_diff)),
                    "games_learned": training_count,
                }
            )
            training_diffs = np.vstack([training_diffs, sign * feature_diff])
        for game in day_games:
            margin = (
                None
                if None in (game["w_score"], game["l_score"])
                else game["w_score"] - game["l_score"]
            )
            team_results.setdefault((season, game["w_team_id"]), []).append((1, margin))
            team_results.setdefault((season, game["l_team_id"]), []).append(
                (0, margin and -margin)
            )
    return predictions


def test_online_model_predicts_each_day_before_training_on_it(
    spark, small_dir, tmp_path
):
    games = run_sql(
        "SELECT * FROM regular_games WHERE w_team_id != l_team_id ORDER BY season, day_num",
        small_dir,
    )
    job = run_with_failure_and_restart(
        spark,
        small_dir,
        tmp_path,
        "online_model",
        "predictions",
        [games[:400], games[400:1500], games[1500:]],
    )
    assert_same_rows(
        job.predictions.read(), reference_online_predictions(games.to_pylist())
    )
    assert job.lessons.read().count() == len(
        games.group_by(["season", "day_num"]).aggregate([])
    )
    assert job.season_metrics().count() == 10


def test_online_model_outperforms_random_baseline(spark, small_dir):
    metrics = compute_pooled_metrics(
        streams.stream_online_win_model(spark, small_dir).toPandas()
    )
    assert metrics["log_loss"] < 0.6 and metrics["accuracy"] > 0.67
