"""Tests for the helpers that bound task size and for the physical plans of key queries."""

import re

import numpy as np
import pytest

from courtcast.operators import team_seasons
from courtcast.plans import (
    checks,
    evaluation,
    prediction,
    ranking_reports,
    season_reports,
)
from courtcast.scaling import reduce
from courtcast.scaling.lookup import join_lookup
from courtcast.scaling.moments import compute_moments_by_stratum
from courtcast.scaling.tiles import JoinSide, tiled_apply, tiled_join
from courtcast.sources.catalog import open_tables
from tests.builders import to_sorted_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def unmerged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions_without_dropping_rows(
    spark, as_if_large, unmerged_partitions, hot_key
):
    skewed_df = spark.range(0, 6_000, numPartitions=8).selectExpr(
        f"int(if(id % 2 = 0, {hot_key}, id)) AS team_id"
    )
    joined_df = join_lookup(
        skewed_df,
        spark.range(3_000).selectExpr("id AS team_id", "id * 2 AS twice"),
        {"team_id": ""},
    )
    result = joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert len(result) == 6_000 and result["task"].value_counts().max() < 1_900
    assert result["twice"].equals(
        (result["team_id"] * 2).where(result["team_id"] < 3_000)
    )


def test_tiles_are_bounded_and_cover_each_pair_once(spark):
    left = JoinSide(
        spark.range(200).selectExpr("if(id < 190, 0, id) AS key", "id AS a"), "a", 20
    )
    right = JoinSide(
        spark.range(100, 195).selectExpr("if(id < 190, 0, id) AS key", "id AS b"),
        "b",
        20,
    )
    assert to_sorted_tuples(tiled_join(left, right, ["key"])) == to_sorted_tuples(
        left.rows.join(right.rows, "key")
    )
    tile_sizes = tiled_apply(
        left,
        right,
        ["key"],
        lambda a, b: a[[]][:1].assign(pairs=len(a) * len(b)),
        "pairs bigint",
    ).toPandas()
    assert (
        tile_sizes["pairs"].sum() == 190 * 90 + 5 and tile_sizes["pairs"].max() < 1_000
    )


def test_moments_merge_on_executors_without_losing_precision(spark, monkeypatch):
    monkeypatch.setattr(reduce, "MAX_COLLECTED_TASKS", 2)
    df = spark.range(0, 1_000, numPartitions=10).selectExpr(
        "id % 2 AS parity", "1e9 + sin(id) AS x", "0.1D AS flat"
    )
    moments = compute_moments_by_stratum(
        reduce.NumericRows(df, "parity", ["x", "flat"])
    )[1]
    assert moments.count == 500 and moments.deviation[1] == 0
    assert moments.spread == pytest.approx([np.sin(np.arange(1, 1_000, 2)).std(), 1])


def test_games_are_scanned_twice_with_column_pruning_and_season_filter_pushdown(
    spark, small_dir, plan_of, monkeypatch
):
    games, entries = open_tables(spark, small_dir, "regular_games", "tourney_entries")
    plans = []
    original_checkpoint = team_seasons.checkpoint
    monkeypatch.setattr(
        team_seasons,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    plans.append(plan_of(team_seasons.team_season_features(games, entries, 2026)))
    _, schedule_read_schema = re.findall("ReadSchema: (.*w_team_id.*)", "".join(plans))
    assert (
        schedule_read_schema == "struct<season:int,w_team_id:bigint,l_team_id:bigint>"
    )
    pushed_filters = re.findall("PushedFilters: (.*)", "".join(plans))
    assert pushed_filters and all(
        "EqualTo(season,2026)" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "query", [season_reports.season_leaders, ranking_reports.ranking_movers]
)
def test_top_k_limit_is_applied_before_shuffle(spark, small_dir, plan_of, query):
    assert "row_number(), 10, Partial" in plan_of(query(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [
        prediction.predict_matchups,
        evaluation.holdout_summary,
        checks.find_repeated_games,
        season_reports.season_leaders,
        season_reports.common_opponents,
        ranking_reports.ranks_at_game_time,
        ranking_reports.ranking_system_accuracy,
    ],
)
def test_plans_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    spark, small_dir, plan_of, as_if_large, query
):
    assert not re.search(
        "Broadcast|Cartesian|EvalPython|InPandas", plan_of(query(spark, small_dir))
    )
