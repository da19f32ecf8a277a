"""Season leaders and historical tournament performance by seed."""

from pyspark.sql import DataFrame

from courtcast.functions.games import HAS_DISTINCT_TEAMS, WINNER_MARGIN
from courtcast.functions.sql import exprs
from courtcast.operators.team_seasons import get_team_seeds
from courtcast.operators.teams import deduplicate_teams
from courtcast.scaling.lookup import (
    WINNER_LOSER_PREFIXES,
    join_lookup,
    join_lookup_on_keys,
)
from courtcast.scaling.sizes import checkpoint_for_sizing
from courtcast.schemas import TEAM_SEASON_KEY
from courtcast.sources.workspace import checkpoint


def find_league_leaders(
    team_seasons: DataFrame, teams: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` teams by record per league and season. Each task applies the limit before the shuffle."""
    league_teams = deduplicate_teams(teams, "team_name", "league_id").filter(
        "league_id IS NOT NULL"
    )
    return (
        team_seasons.join(league_teams, "team_id")
        .selectExpr(
            "season",
            "league_id",
            "row_number() OVER (PARTITION BY season, league_id ORDER BY win_pct DESC, wins DESC, team_id) AS place",
            "team_id",
            "team_name",
            "games",
            "wins",
            "win_pct",
            "avg_point_margin",
            "strength_of_schedule",
            "seed_number",
        )
        .filter(f"place <= {int(top_n)}")
    )


def _get_seed_numbers(entries: DataFrame) -> DataFrame:
    return (
        get_team_seeds(entries)
        .filter("seed_number IS NOT NULL")
        .selectExpr(*TEAM_SEASON_KEY, "seed_number AS seed")
    )


def compute_upsets_by_seed_pairing(games: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the upset rate and the better seed's average margin for each pairing of different seeds."""
    return (
        join_lookup(
            games,
            _get_seed_numbers(entries),
            WINNER_LOSER_PREFIXES,
            within=["season"],
            how="inner",
        )
        .filter("w_seed != l_seed")
        .selectExpr("*", "w_seed > l_seed AS upset")
        .groupBy(
            *exprs(
                "least(w_seed, l_seed) AS better_seed",
                "greatest(w_seed, l_seed) AS worse_seed",
            )
        )
        .agg(
            *exprs(
                "count(*) AS games",
                "count_if(upset) AS upsets",
                "count_if(upset) / count(*) AS upset_rate",
                f"avg(if(upset, -1, 1) * {WINNER_MARGIN}) AS avg_margin",
                "max(season) FILTER (WHERE upset) AS last_upset_season",
            )
        )
    )


def compute_wins_above_seed(games: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each team's tournament wins with its expected wins, based on each seed's average wins per appearance."""
    win_counts = (
        games.filter(HAS_DISTINCT_TEAMS)
        .groupBy("season", *exprs("w_team_id AS team_id"))
        .agg(*exprs("count(DISTINCT l_team_id) AS won"))
    )
    seasons_played = checkpoint_for_sizing(games.select("season").distinct())
    seeded_teams = join_lookup_on_keys(
        _get_seed_numbers(entries), seasons_played, ["season"], "inner"
    )
    appearances = checkpoint(
        seeded_teams.join(win_counts, TEAM_SEASON_KEY, "left").fillna({"won": 0})
    )
    expected_wins = checkpoint_for_sizing(
        appearances.groupBy("seed").agg(*exprs("avg(won) AS expected"))
    )
    return (
        join_lookup_on_keys(appearances, expected_wins, ["seed"])
        .groupBy("team_id")
        .agg(
            *exprs(
                "count(*) AS appearances",
                "min(seed) AS best_seed",
                "sum(won) AS wins",
                "sum(expected) AS expected_wins",
                "try_divide(sum(won), sum(expected)) AS win_ratio",
                "max_by(season, struct(won, season)) AS best_season",
            )
        )
    )
