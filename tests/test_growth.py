"""Test that broadcasts, temporary files, size estimates and rows per task stay bounded as the data grows."""

import re
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pytest

from courtcast.operators import (
    form,
    lookalikes,
    neighbors,
    prediction,
    quality,
    rankings,
    suggestions,
)
from courtcast.operators.column_profile import profile_integer_columns
from courtcast.plans import loading, upkeep
from courtcast.scaling import lookup, sizes
from courtcast.schemas import TABLES, TableSchema
from courtcast.sources.catalog import CORE_TABLES, Catalog, open_tables
from courtcast.sources.csv import read_csv
from courtcast.sources.local import create_local_dataframe
from courtcast.sources.workspace import checkpoint, partitioned_checkpoint
from courtcast.streaming.online_model import OnlineWinModel
from tests.builders import (
    RECORD_MODEL,
    make_game,
    build_matchup_request,
    table,
    make_teams,
    to_sorted_tuples,
)


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the physical plans of all queries run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_id = get_last_execution_id() + 1
    yield plans
    plans += [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in range(first_id, get_last_execution_id() + 1)
    ]


def build_league_games(spark):
    """Build games for four leagues of ten teams, with few cross-league games."""
    rng = np.random.default_rng(0)
    intra_league_pairs = (
        rng.integers(10, size=(300, 2)) + rng.integers(4, size=(300, 1)) * 10
    )
    pairs = [*intra_league_pairs, (1, 11), (12, 22), (23, 33)]
    games = [
        make_game(int(a), int(b), i % 30, w_score=62 + i % 17)
        for i, (a, b) in enumerate(pairs)
    ]
    return table(spark, "regular_games", games)


def generate_college_names(count: int) -> list[str]:
    """Generate synthetic team names that all end in "college"."""
    stems = np.random.default_rng(0).choice(list("abcdefghijklmnop"), (count, 8))
    return [f"{''.join(stem)} college" for stem in stems]


def assert_tasks_scale_with_rows(
    monkeypatch, job, source_df, other_shuffles: int = 0
) -> None:
    """Assert that limiting tasks to 1/20 of `source_df` gives the same rows using at least 20 shuffle partitions."""
    expected = to_sorted_tuples(job())
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", source_df.count() // 20)
    result = job()
    plan = result._jdf.queryExecution().executedPlan().toString()
    partition_counts = [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan)
    ]
    assert (
        max(partition_counts) >= 20
        and sum(count < 20 for count in partition_counts) <= other_shuffles
    )
    assert to_sorted_tuples(result) == expected


def test_online_model_does_not_broadcast_per_team_data(spark, tmp_path):
    build_league_games(spark).write.parquet(str(tmp_path / "games"))
    games = spark.read.parquet(str(tmp_path / "games"))
    job = OnlineWinModel(spark, str(tmp_path / "job"))
    with recorded_plans(spark) as plans:
        job.process(games.where("day_num < 15"), 0)
        job.process(games.where("day_num >= 15"), 1)
    broadcasts = re.findall(r"\) BroadcastExchange\nInput.*", "".join(plans))
    assert broadcasts and not any("team_id" in columns for columns in broadcasts)


def test_size_estimates_do_not_compound_across_neighbor_tree_levels(spark):
    teams = pd.DataFrame(np.random.default_rng(0).normal(size=(60, 3))).add_prefix("x")
    teams = teams.assign(season=np.int32([2026] * 10 + [2025] * 50), team_id=range(60))
    result = neighbors.find_similar_past_teams(
        spark.createDataFrame(teams), 2026, leaf_size=10
    )
    assert (
        int(
            result._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        ).bit_length()
        < 128
    )
    assert result.count() == 50


def test_suggestions_prune_candidates_and_merge_top_k_across_tiles(spark, monkeypatch):
    team_names = generate_college_names(400)
    queries = [name[1:] for name in team_names[:20]]
    original_matched = suggestions._matched
    scored_pairs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            suggestions,
            "_matched",
            lambda *pair: scored_pairs.append(pair) or original_matched(*pair),
        )
        single_tile = suggestions._find_closest_in_tile(
            pd.DataFrame({"typed": queries}),
            pd.DataFrame({"folded": team_names}),
            3,
            0.6,
        )
    assert len(single_tile) == 60 and len(scored_pairs) < 0.1 * len(queries) * len(
        team_names
    )
    monkeypatch.setattr(suggestions, "NAMES_PER_TILE", 50)
    multi_tile = suggestions.find_closest_names(
        create_local_dataframe(spark, zip(queries), "typed string"),
        create_local_dataframe(spark, zip(team_names), "folded string"),
    )
    assert to_sorted_tuples(multi_tile, *single_tile.columns) == sorted(
        single_tile.itertuples(index=False, name=None)
    )


def test_explain_rejections_searches_once_without_ngram_join(spark, as_if_large):
    team_names = generate_college_names(30)
    teams = table(spark, "teams", make_teams(*enumerate(team_names)))
    requests = table(
        spark,
        "matchup_requests",
        [build_matchup_request(i, name[1:], "1") for i, name in enumerate(team_names)],
    )
    features = create_local_dataframe(
        spark,
        [(2026, 1, 0.5, 1)],
        "season int, team_id bigint, win_pct double, seed_number int",
    )
    with recorded_plans(spark) as plans:
        rejections = prediction.explain_rejections(
            requests, teams, features, RECORD_MODEL
        )
    assert "gram#" not in "".join(plans)
    assert (
        "collect_list" not in rejections._jdf.queryExecution().executedPlan().toString()
    )
    assert [
        suggested_names[0]
        for _, suggested_names in to_sorted_tuples(
            rejections, "request_id", "suggestions"
        )
    ] == team_names


def test_name_pairs_sharing_only_common_words_are_filtered_before_deduplication(
    spark, monkeypatch
):
    team_names = [f"{name} of arts" for name in generate_college_names(300)]
    names_df = create_local_dataframe(
        spark, zip([*team_names, f"{team_names[0]}."]), "folded string"
    )
    original_distinct = type(names_df).distinct
    shuffled_row_counts = []
    monkeypatch.setattr(
        type(names_df),
        "distinct",
        lambda df: shuffled_row_counts.append(df.count()) or original_distinct(df),
    )
    assert (team_names[0], f"{team_names[0]}.") in to_sorted_tuples(
        lookalikes.find_similar_names(names_df, 0.7), "name_a", "name_b"
    )
    assert 0 < sum(shuffled_row_counts) < len(team_names)


def test_duplicate_key_check_scales_partitions_with_input(
    spark, small_dir, monkeypatch
):
    (ranks,) = open_tables(spark, small_dir, "rankings")
    assert_tasks_scale_with_rows(
        monkeypatch,
        lambda: quality.find_duplicate_lookup_keys({"rankings": ranks}),
        ranks,
    )


def test_pregame_ranks_scale_partitions_with_input(
    spark, small_dir, monkeypatch, as_if_large
):
    games, ranks = open_tables(spark, small_dir, "regular_games", "rankings")
    assert_tasks_scale_with_rows(
        monkeypatch, lambda: rankings.compute_pregame_ranks(games, ranks), games
    )
    assert_tasks_scale_with_rows(
        monkeypatch, lambda: rankings.consensus_timelines(ranks), ranks
    )


def test_pregame_ranks_shuffle_games_once_per_side_without_shuffling_timelines(
    spark, small_dir, monkeypatch, as_if_large
):
    games, ranks = open_tables(spark, small_dir, "regular_games", "rankings")
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", games.count())
    with recorded_plans(spark) as plans:
        rankings.compute_pregame_ranks(games, ranks).collect()
    shuffles = re.findall(
        r"\) Exchange\nInput.*?: (.*)\nArguments: hashpartitioning\((.*), \d+\)",
        "".join(plans),
    )
    assert not any("days" in columns for columns, _ in shuffles)
    game_keys = {
        re.sub(r"#\d+L?", "", keys)
        for columns, keys in shuffles
        if "w_team_id" in columns
    }
    assert game_keys == {"season, w_team_id", "season, l_team_id"}
    partition_counts = map(
        int, re.findall(r"team_id#\d+L, (\d+)\), REPARTITION", "".join(plans))
    )
    assert max(partition_counts) <= max(
        sizes.estimate_partition_count(ranks), sizes.estimate_partition_count(games, 2)
    )


@pytest.mark.parametrize("hot_key_rows", [20, 1_000])
def test_pregame_ranks_deduplicate_games_and_handle_nulls(
    spark, monkeypatch, as_if_large, hot_key_rows
):
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", hot_key_rows)
    edge_cases = [
        make_game(3, 3),
        make_game(3, 9),
        make_game(2, 1, 5),
        make_game(1, 2, None),
        make_game(1, 2, season=None),
        make_game(None, 2),
    ]
    games = table(spark, "regular_games", [make_game(1, 2)] * 100 + edge_cases * 2)
    ranking_rows = [
        (2026, 1, "a", 1, 9),
        (2026, 5, "a", 1, 6),
        (2026, 5, "a", 1, 7),
        (2026, 5, None, 1, 1),
        (2026, 10, "a", 1, 50),
        (2026, 1, "a", 2, 3),
        (2026, 1, "a", 2, 3),
        (2026, 5, "a", 2, None),
        (2026, 9, "b", 3, 4),
        (None, 1, "a", 1, 2),
        (2026, 1, "a", None, 2),
        (2026, None, "a", 9, 2),
    ]
    ranks = create_local_dataframe(spark, ranking_rows, TABLES["rankings"].ddl)
    expected = [
        (None, 10, 1, 2, 0, None, 0, None, None),
        (2026, None, 1, 2, 0, None, 0, None, None),
        (2026, 5, 2, 1, 1, 3.0, 1, 9.0, False),
        (2026, 10, 1, 2, 2, 3.5, 1, 3.0, True),
        (2026, 10, 3, 3, 1, 4.0, 1, 4.0, False),
        (2026, 10, 3, 9, 1, 4.0, 0, None, None),
    ]
    assert to_sorted_tuples(rankings.compute_pregame_ranks(games, ranks)) == expected
    unranked = [(*row[:4], 0, None, 0, None, None) for row in expected]
    assert (
        to_sorted_tuples(rankings.compute_pregame_ranks(games, ranks.limit(0)))
        == unranked
    )
    assert to_sorted_tuples(rankings.compute_pregame_ranks(games.limit(0), ranks)) == []


def test_ranks_released_after_last_game_are_filtered_before_shuffle(spark, monkeypatch):
    games = table(
        spark,
        "regular_games",
        [make_game(1, 2, 4), make_game(1, 2, 10), make_game(1, None, 30)],
    )
    ranking_rows = [(2026, day, "a", 1, day) for day in (3, 9, 10, 20)] + [
        (2026, None, "a", 3, 1)
    ]
    ranks = create_local_dataframe(spark, ranking_rows, TABLES["rankings"].ddl)
    original_timelines = rankings.consensus_timelines
    ranking_days = []

    def spy_on_timelines(df, *args):
        ranking_days.extend(day for (day,) in to_sorted_tuples(df, "ranking_day_num"))
        return original_timelines(df, *args)

    monkeypatch.setattr(rankings, "consensus_timelines", spy_on_timelines)
    assert to_sorted_tuples(
        rankings.compute_pregame_ranks(games, ranks), "day_num", "w_mean_rank"
    ) == [(4, 3.0), (10, 9.0)]
    assert ranking_days == [None, 3, 9]


@pytest.mark.parametrize("distinct", [False, True])
def test_partitioned_lookup_join_distributes_hot_key_across_partitions(
    spark, as_if_large, distinct
):
    skewed_df = spark.range(0, 6_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS team_id"
    )
    lookup_df = (
        spark.range(6_000)
        .selectExpr("id AS team_id", "id * 2 AS twice")
        .repartition(8, "team_id")
    )
    joined_df = lookup.join_partitioned_lookup(
        skewed_df,
        partitioned_checkpoint(lookup_df),
        "team_id",
        tasks=8,
        distinct=distinct,
    )
    result = (
        checkpoint(joined_df).selectExpr("*", "spark_partition_id() AS task").toPandas()
    )
    assert len(result) == 6_000 and result["task"].value_counts().max() < 1_900
    assert result["twice"].equals(result["team_id"] * 2)


def test_system_accuracy_scales_partitions_with_input(
    spark, small_dir, monkeypatch, as_if_large
):
    games, ranks = open_tables(spark, small_dir, "tourney_games", "rankings")
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", ranks.count())
    # The other shuffles contain only tournament games or per-system aggregates, not ranking rows.
    assert_tasks_scale_with_rows(
        monkeypatch,
        lambda: rankings.compute_system_accuracy(games, ranks),
        ranks,
        other_shuffles=4,
    )


def test_profile_temporarily_sets_codegen_huge_method_limit(
    spark, small_dir, tmp_path, monkeypatch
):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    original_checkpoint = loading.checkpoint
    limits = []
    Catalog(spark, small_dir).export_csv(CORE_TABLES, str(tmp_path))
    original_limit = spark.conf.get(config_key)
    monkeypatch.setattr(
        loading,
        "checkpoint",
        lambda df: limits.append(spark.conf.get(config_key)) or original_checkpoint(df),
    )
    csv_profile = to_sorted_tuples(loading.run_column_profile(spark, str(tmp_path)))
    assert limits == ["8000"] and spark.conf.get(config_key) == original_limit
    assert csv_profile == to_sorted_tuples(
        loading.run_column_profile(spark, small_dir).where("table_name != 'rankings'")
    )


def test_profile_explodes_all_tables_in_one_step_and_casts_once(spark, tmp_path):
    csv_by_table = {
        "odd": "id,name\n7.0,a\n7.0,a\n,b\n-1,\n",
        "empty": "id,name\n",
        "wordy": "name\na\n",
    }
    schema = TableSchema({"id": "bigint", "name": "string"}, optional=("id",))
    tables = {}
    for name, text in csv_by_table.items():
        (tmp_path / f"{name}.csv").write_text(text)
        tables[name] = read_csv(spark, f"{tmp_path}/{name}.csv", schema)
    profile = profile_integer_columns(tables)
    assert to_sorted_tuples(profile) == [
        ("empty", "id", 0, 0, 0, None, None, None),
        ("odd", "id", 4, 1, 2, -1, 7, 13 / 3),
    ]
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and "size(" not in plan


def test_streaks_scale_partitions_with_input(spark, monkeypatch):
    games = build_league_games(spark)
    assert_tasks_scale_with_rows(
        monkeypatch, lambda: form.compute_streaks(games), games
    )


def test_rolling_form_scales_partitions_with_input(spark, monkeypatch):
    games = build_league_games(spark)
    assert_tasks_scale_with_rows(
        monkeypatch, lambda: form.compute_rolling_form(games), games
    )


def test_game_store_limits_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 20)
    games = build_league_games(spark).coalesce(1)
    store = upkeep.GameStore(spark, str(tmp_path))
    store.load_games(games)
    assert (
        store.games.read().select("_metadata.file_path").toPandas().value_counts().max()
        <= 40
    )
    assert to_sorted_tuples(store.games.read(), *games.columns) == to_sorted_tuples(
        games
    )
