"""Compare model experiments with NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from courtcast.models import bundles, correlations, leagues, styles
from courtcast.operators.neighbors import find_similar_past_teams
from courtcast.plans import experiments
from courtcast.plans.features import (
    TEAM_SEASON_FEATURES_SQL,
    TEAM_SEEDS_SQL,
    TRAINING_MATCHUPS_SQL,
)
from courtcast.plans.ranking_reports import CONSENSUS_SQL
from courtcast.plans.season_reports import PREGAME_FORM_SQL
from courtcast.sources.local import create_local_dataframe
from tests.brute_force import (
    compute_mean_and_scale,
    difference_columns,
    run_reference_backtest,
    fit_reference_model,
    compute_reference_metrics,
    compute_pooled_metrics,
)
from tests.builders import make_game, table, to_sorted_tuples
from tests.compare import assert_same_rows, run_sql


def split_train_test(matchups: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_latest = matchups["season"] == matchups["season"].max()
    return matchups[~is_latest], matchups[is_latest]


def log_loss(model, matchups: pd.DataFrame) -> float | None:
    return (
        compute_reference_metrics(matchups["team_a_win"], model.predict(matchups))[
            "log_loss"
        ]
        if len(matchups)
        else None
    )


def test_tune_regularization(spark, data_dir, matchup_frame):
    backtests = {
        c: run_reference_backtest(matchup_frame, c=c)
        for c in (0.001, 0.01, 0.1, 1.0, 10.0)
    }
    best_c = min(
        backtests, key=lambda c: compute_pooled_metrics(backtests[c])["log_loss"]
    )
    expected = [
        {
            "setting_no": setting_no,
            "c": c,
            "test_rows": len(scored),
            **compute_pooled_metrics(scored),
            "is_best": c == best_c,
        }
        for setting_no, (c, scored) in enumerate(backtests.items(), 1)
    ]
    assert_same_rows(experiments.tune_regularization(spark, data_dir), expected, 1e-8)


def test_feature_group_ablation(spark, data_dir, matchup_frame):
    patterns = {
        "none": "^$",
        "seed": "seed",
        "schedule": "schedule",
        "record": "diff_(games|win)",
        "scoring": "avg_point",
        "shooting": "field_goal|three_point|free_throw",
        "floor_play": "avg_(?!point)",
    }
    (train, test), expected = split_train_test(matchup_frame), []
    for group, pattern in patterns.items():
        model = fit_reference_model(
            train.drop(columns=train.filter(regex=pattern).columns)
        )
        metrics = compute_reference_metrics(test["team_a_win"], model.predict(test))
        counts = {
            "feature_count": len(model.features),
            "training_rows": len(train),
            "test_rows": len(test),
        }
        losses = {
            "training_log_loss": log_loss(model, train),
            "log_loss": metrics["log_loss"],
            "brier_score": metrics["brier_score"],
        }
        expected.append({"dropped_group": group} | counts | losses)
    assert [row["feature_count"] for row in expected] == [25, 24, 24, 22, 22, 16, 17]
    assert_same_rows(
        experiments.feature_group_ablation(spark, data_dir), expected, 1e-8
    )


def test_ranking_feature_backtest(spark, data_dir, frame):
    matchups = frame(f"""
        WITH ranks AS ({CONSENSUS_SQL})
        SELECT m.*, a.mean_rank - b.mean_rank AS diff_mean_rank FROM ({TRAINING_MATCHUPS_SQL}) m
        JOIN ranks a ON a.season = m.season AND a.team_id = team_a_id
        JOIN ranks b ON b.season = m.season AND b.team_id = team_b_id
    """)
    variants = [
        ("box_scores", 25, matchups.drop(columns="diff_mean_rank")),
        ("with_rankings", 26, matchups),
    ]
    expected = [
        {
            "variant": variant,
            "test_season": int(season),
            "feature_count": feature_count,
            "training_rows": int(training_rows),
            "test_rows": len(games),
        }
        | compute_pooled_metrics(games)
        for variant, feature_count, variant_matchups in variants
        for (season, training_rows), games in run_reference_backtest(
            variant_matchups
        ).groupby(["season", "training_rows"])
    ]
    assert_same_rows(
        experiments.ranking_feature_backtest(spark, data_dir), expected, 1e-8
    )


def test_margin_regression(spark, data_dir, frame):
    matchups = frame(f"""
        SELECT m.*, (2 * team_a_win - 1) * (w_score::BIGINT - l_score) AS margin
        FROM (SELECT DISTINCT * FROM ({TRAINING_MATCHUPS_SQL})) m JOIN tourney_games g USING (season, day_num)
        WHERE w_team_id = if(team_a_win = 1, team_a_id, team_b_id)
          AND l_team_id = if(team_a_win = 1, team_b_id, team_a_id)
    """).dropna(subset="margin")
    features = difference_columns(matchups)
    expected = []
    for season in sorted(set(matchups["season"]))[-5:]:
        train = matchups[matchups["season"] < season]
        test = matchups[matchups["season"] == season]
        mean, scale = compute_mean_and_scale(train[features].to_numpy())
        design_matrix = np.vstack([(train[features] - mean) / scale, np.eye(25)])
        weights = np.linalg.lstsq(
            design_matrix, np.r_[train["margin"] - train["margin"].mean(), np.zeros(25)]
        )[0]
        errors = (
            (test[features] - mean) / scale @ weights
            + train["margin"].mean()
            - test["margin"]
        )
        counts = {
            "test_season": season,
            "training_rows": len(train),
            "test_rows": len(test),
        }
        expected.append(
            counts
            | {
                "rmse": (errors**2).mean() ** 0.5,
                "mae": errors.abs().mean(),
                "zero_rmse": (test["margin"] ** 2).mean() ** 0.5,
            }
        )
    assert_same_rows(experiments.margin_regression(spark, data_dir), expected, 1e-8)


def test_in_season_win_model(spark, data_dir, frame):
    train, test = split_train_test(frame(f"""
            WITH form AS (SELECT * FROM ({PREGAME_FORM_SQL}) WHERE COLUMNS(*) IS NOT NULL)
            SELECT g.season, g.day_num, a.team_id AS team_a_id, b.team_id AS team_b_id,
                   (a.team_id = w_team_id)::INT AS team_a_win, a.prior_win_pct - b.prior_win_pct AS diff_record,
                   a.prior_avg_margin - b.prior_avg_margin AS diff_margin, a.rest_days - b.rest_days AS diff_rest,
                   a.prior_field_goal_pct - b.prior_field_goal_pct AS diff_shooting,
                   CASE WHEN w_loc IN ('H', 'A') THEN if((w_loc = 'H') = (team_a_win = 1), 1, -1) ELSE 0 END
                       AS diff_home
            FROM regular_games g
            JOIN form a ON a.season = g.season AND a.day_num = g.day_num AND a.team_id = least(w_team_id, l_team_id)
            JOIN form b ON b.season = g.season AND b.day_num = g.day_num AND b.team_id = greatest(w_team_id, l_team_id)
            WHERE w_team_id != l_team_id
        """))
    expected = test.iloc[:, :5].assign(
        predicted_probability=fit_reference_model(train).predict(test)
    )
    assert_same_rows(
        experiments.in_season_win_model(spark, data_dir),
        expected.to_dict("records"),
        1e-8,
    )


def test_per_league_models(spark, data_dir, frame):
    matchups = frame(f"""
        SELECT m.*, league_id FROM ({TRAINING_MATCHUPS_SQL}) m
        JOIN ({TEAM_SEEDS_SQL}) s ON s.season = m.season AND team_id = team_a_id
    """)
    train, test = split_train_test(matchups)
    shared_model = fit_reference_model(train)
    expected = []
    for league_id in set(matchups["league_id"]):
        league_train = train[train["league_id"] == league_id]
        league_test = test[test["league_id"] == league_id]
        fitted = league_train["team_a_win"].nunique() == 2
        counts = {
            "league_id": league_id,
            "training_rows": len(league_train),
            "test_rows": len(league_test),
            "fitted": fitted,
        }
        league_loss = (
            log_loss(fit_reference_model(league_train), league_test) if fitted else None
        )
        expected.append(
            counts
            | {
                "own_log_loss": league_loss,
                "shared_log_loss": log_loss(shared_model, league_test),
            }
        )
    assert_same_rows(experiments.per_league_models(spark, data_dir), expected, 1e-8)


def test_league_models_handle_large_leagues_and_insufficient_data(spark):
    rng = np.random.default_rng(0)
    rows = [
        (league, 2020 + i % 3, i % 2, rng.normal(i % 2))
        for league, n in ((1, 30), (2, 300))
        for i in range(n)
    ]
    rows += [(3, 2020, 1, 0.5), (3, 2022, 0, 0.1), (4, 2020, 1, 0.5), (4, 2020, 0, 0.1)]
    matchups = create_local_dataframe(
        spark, rows, "league_id bigint, season int, team_a_win int, diff_wins double"
    )
    single_task_models, distributed_models = (
        leagues.fit_league_models(matchups.where("season < 2022"), limit)
        for limit in (1000, 50)
    )
    assert_same_rows(
        bundles.explode_terms(distributed_models),
        bundles.explode_terms(single_task_models),
    )
    assert (
        bundles.get_validated_model(distributed_models, "league_2").training_rows == 200
    )
    report = leagues.compare_league_and_shared_models(
        matchups,
        2022,
        distributed_models,
        bundles.get_validated_model(single_task_models, "league_1"),
    )
    assert to_sorted_tuples(
        report.selectExpr(
            "league_id", "fitted", "own_log_loss > 0", "shared_log_loss > 0"
        )
    ) == [
        (1, True, True, True),
        (2, True, True, True),
        (3, False, None, True),
        (4, True, None, None),
    ]


def test_forest_log_loss_is_close_to_logistic_baseline_on_holdout_seasons(
    spark, data_dir, matchup_frame
):
    result = (
        experiments.tree_model_backtest(spark, data_dir)
        .toPandas()
        .sort_values("test_season")
    )
    baseline = [
        compute_pooled_metrics(games)["log_loss"]
        for _, games in run_reference_backtest(matchup_frame).groupby("season")
    ]
    assert list(result["baseline_log_loss"]) == pytest.approx(baseline)
    excess_loss = result["log_loss"] - result["baseline_log_loss"]
    assert excess_loss.mean() < 0.03


def test_forest_log_loss_is_close_to_logistic_baseline_in_every_large_season(
    spark, large_dir
):
    result = experiments.tree_model_backtest(spark, large_dir).toPandas()
    assert len(result) == 5 and (result["test_rows"] >= 1_000).all()
    assert (result["log_loss"] - result["baseline_log_loss"] < 0.025).all()


def test_forest_is_deterministic(spark, small_dir):
    assert_same_rows(
        experiments.tree_model_backtest(spark, small_dir),
        experiments.tree_model_backtest(spark, small_dir),
        1e-12,
    )


def test_constant_columns_have_null_correlation(spark):
    rows = [(i % 2, 0.1, float(i), float(i**3)) for i in range(7)]
    result = correlations.compute_column_correlations(
        create_local_dataframe(
            spark, rows, "team_a_win int, diff_a double, diff_b double, diff_c double"
        )
    )
    pairs = {
        (row.column_a, row.column_b): (row.correlation, row.rank_correlation)
        for row in result.collect()
    }
    assert pairs["diff_a", "diff_b"] == (None, None)
    assert pairs["diff_b", "diff_c"] == pytest.approx(
        (np.corrcoef(range(7), np.arange(7) ** 3)[0, 1], 1)
    )


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centers = points[rng.integers(len(points), size=1)]
        while len(centers) < k:
            min_sq_distances = (
                ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
            )
            centers = np.vstack(
                [
                    centers,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        for _ in range(100):
            sq_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
            centers = (
                pd.DataFrame(points)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_style_clusters_are_deterministic_with_low_kmeans_cost(
    spark, data_dir, team_season_frame
):
    first_run = experiments.team_style_clusters(spark, data_dir)
    assert_same_rows(experiments.team_style_clusters(spark, data_dir), first_run)
    result = first_run.toPandas().sort_values(["season", "team_id"])
    teams = team_season_frame.sort_values(["season", "team_id"])
    shots = teams["total_field_goals_attempted"]
    features = np.c_[
        shots / teams["games"],
        teams["total_three_pointers_attempted"] / shots,
        teams["avg_offensive_rebounds"],
        teams["avg_steals"],
    ]
    features = features[np.isfinite(features).all(axis=1)]
    mean, scale = compute_mean_and_scale(features)
    points = result.filter(like="z_").to_numpy()
    np.testing.assert_allclose(points, (features - mean) / scale, atol=1e-9)

    clusters = result.filter(like="z_").groupby(result["cluster_no"])
    assert (
        list(clusters.groups) == [1, 2, 3, 4, 5]
        and clusters.size().is_monotonic_decreasing
    )
    distances = np.linalg.norm(points[:, None] - clusters.mean().to_numpy(), axis=2)
    np.testing.assert_allclose(
        result["distance"],
        distances[range(len(points)), result["cluster_no"] - 1],
        atol=1e-9,
    )
    assert np.mean(distances.argmin(axis=1) + 1 == result["cluster_no"]) >= 0.99
    assert (result["distance"] ** 2).sum() <= 1.1 * best_kmeans_cost(points, 5)


def test_fewer_distinct_styles_give_fewer_clusters(spark):
    games = table(
        spark, "regular_games", [make_game(1, 2), make_game(3, 4), make_game(5, 2)]
    )
    assert to_sorted_tuples(
        styles.cluster_playing_styles(games), "team_id", "cluster_no"
    ) == [(1, 1), (2, 2), (3, 1), (4, 2), (5, 1)]


def test_style_clustering_raises_on_non_convergence(spark, small_dir, monkeypatch):
    monkeypatch.setattr(styles, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not settle in 2 passes"):
        experiments.team_style_clusters(spark, small_dir)


def test_empty_style_cluster_is_reinitialized(spark, small_dir, monkeypatch):
    original_draw_centers = styles._draw_centers
    outlier_centers = [np.full(4, 1e3)]
    monkeypatch.setattr(
        styles,
        "_draw_centers",
        lambda df, starts: (
            dict.fromkeys(starts, outlier_centers.pop())
            if outlier_centers
            else original_draw_centers(df, starts)
        ),
    )
    assert (
        experiments.team_style_clusters(spark, small_dir)
        .select("cluster_no")
        .distinct()
        .count()
        == 5
    )


def assert_neighbor_recall(result: pd.DataFrame, team_seasons: pd.DataFrame) -> None:
    points = (
        team_seasons.set_index(["season", "team_id"])
        .select_dtypes("number")
        .dropna()
        .sort_index()
    )
    points /= compute_mean_and_scale(points.loc[:2025].to_numpy())[1]
    targets = points.loc[2026]
    candidates = points.loc[:2025]
    assert set(result["team_id"]) == set(targets.index)
    index_by_key = {key: i for i, key in enumerate(candidates.index)}
    hits = []
    for team_id, neighbors in result.sort_values("neighbor_no").groupby("team_id"):
        distances = np.linalg.norm(
            candidates.to_numpy() - targets.loc[team_id].to_numpy(), axis=1
        )
        keys = list(zip(neighbors["similar_season"], neighbors["similar_team_id"]))
        assert list(neighbors["neighbor_no"]) == [1, 2, 3, 4, 5] and len(set(keys)) == 5
        assert neighbors["distance"].is_monotonic_increasing
        np.testing.assert_allclose(
            neighbors["distance"],
            distances[[index_by_key[key] for key in keys]],
            atol=1e-9,
        )
        hits += list(neighbors["distance"] <= np.sort(distances)[4] + 1e-9)
    assert np.mean(hits) >= 0.92


def test_similar_teams(spark, data_dir, team_season_frame):
    assert_neighbor_recall(
        experiments.approx_similar_teams(spark, data_dir).toPandas(), team_season_frame
    )


def test_similar_teams_with_many_leaf_nodes(spark, large_dir):
    team_seasons = run_sql(TEAM_SEASON_FEATURES_SQL, large_dir).to_pandas()
    assert_neighbor_recall(
        experiments.approx_similar_teams(spark, large_dir).toPandas(), team_seasons
    )


def test_similar_teams_with_deep_tree_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(3_000, 8))
    vectors[-1_000:] = vectors[0]
    teams = (
        pd.DataFrame(vectors)
        .add_prefix("x")
        .assign(season=np.int32([2026] * 100 + [2025] * 2_900), team_id=range(3_000))
    )
    assert_neighbor_recall(
        find_similar_past_teams(
            spark.createDataFrame(teams), 2026, leaf_size=20
        ).toPandas(),
        teams,
    )
