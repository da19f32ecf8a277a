"""Entity resolution for team ids that refer to the same club.

Merge candidates come from matching names and similar ids, and are validated against the schedule. A club plays once
a day, so ids that often play on the same day are treated as different clubs, even if their names match.
"""

from pyspark.sql import DataFrame

from courtcast.functions.sql import double, exprs, first_matching_label
from courtcast.functions.text import casefold
from courtcast.operators.tables import union_by_name
from courtcast.operators.team_games import unpivot_non_null_teams
from courtcast.operators.teams import deduplicate_teams
from courtcast.scaling.components import connected_components
from courtcast.scaling.concurrent import run_concurrently
from courtcast.scaling.lookup import (
    join_lookup,
    join_lookup_on_keys,
    skew_safe_anti_join,
)
from courtcast.sources.workspace import checkpoint

# Duplicate game reports cause a few schedule conflicts. Distinct clubs in a league conflict on about a third of days.
MAX_CONFLICT_RATIO = 0.1

_NAME_KEY = ["league_id", "name_key"]
_REPORT_KEY = ["season", "day_num", "opponent_id", "points", "points_allowed"]


def reconcile_team_ids(
    teams: DataFrame, games: DataFrame, holdout_games: DataFrame
) -> DataFrame:
    """Return one row per team id in the input tables, with its canonical `club_id` and how it was resolved.

    `verdict` is 'own' for a canonical id, 'merged' for an id merged into `proposed_club_id`, 'kept_apart' if schedule
    conflicts blocked the merge, and 'unmatched' for an unlisted id (one not in `teams`) with no unambiguous match.
    `evidence` is 'shared_name' for listed ids in a league that share a current or former name, ignoring case
    and punctuation. For unlisted ids it is, from strongest to weakest, 'same_report', 'entered_name' or 'typo'.
    """
    listed_teams = checkpoint(
        deduplicate_teams(teams, "team_name", "league_id").selectExpr(
            "*", "true AS listed"
        )
    )
    team_games = unpivot_non_null_teams(
        games, "day_num", "opponent_id", "points", "points_allowed"
    )
    holdout_teams = holdout_games.selectExpr(
        "league_id",
        "stack(2, w_team_id, w_team_name, l_team_id, l_team_name) AS (team_id, team_name)",
    )
    name_keys, unlisted_team_games = run_concurrently(
        teams.sparkSession,
        lambda: checkpoint(
            _build_name_keys(
                join_lookup_on_keys(
                    teams.select("team_id", "team_name"),
                    listed_teams.drop("team_name"),
                    ["team_id"],
                )
            )
        ),
        lambda: checkpoint(
            join_lookup(
                skew_safe_anti_join(team_games, listed_teams, ["team_id"]),
                listed_teams,
                {"opponent_id": "opponent_"},
            )
        ),
    )
    min_id_by_name = name_keys.groupBy(_NAME_KEY).agg(
        *exprs("min(team_id) AS owner_id")
    )
    unlisted_holdout_teams = skew_safe_anti_join(
        holdout_teams, listed_teams, ["team_id"]
    )
    candidate_matches = union_by_name(
        [
            _match_by_game_report(
                unlisted_team_games, team_games, listed_teams
            ).selectExpr("*", "1 AS strength", "'same_report' AS evidence"),
            join_lookup_on_keys(
                _build_name_keys(unlisted_holdout_teams),
                min_id_by_name,
                _NAME_KEY,
                "inner",
            ).selectExpr(
                "team_id", "owner_id", "2 AS strength", "'entered_name' AS evidence"
            ),
            _match_by_id_typo(unlisted_team_games, listed_teams).selectExpr(
                "*", "3 AS strength", "'typo' AS evidence"
            ),
        ]
    )
    shared_name_edges = join_lookup_on_keys(
        name_keys, min_id_by_name, _NAME_KEY
    ).filter("team_id != owner_id")
    components, best_matches = run_concurrently(
        teams.sparkSession,
        lambda: connected_components(
            shared_name_edges.selectExpr("0 AS graph", "team_id AS a", "owner_id AS b")
        ).drop("graph"),
        lambda: checkpoint(_select_unambiguous_matches(candidate_matches)),
    )
    unlisted_ids = (
        union_by_name(
            [
                unlisted_team_games.select("team_id"),
                unlisted_holdout_teams.select("team_id"),
            ]
        )
        .distinct()
        .join(best_matches, "team_id", "left")
    )
    all_ids = listed_teams.selectExpr(
        "team_id", "listed", "team_id AS owner_id", "'shared_name' AS evidence"
    ).unionByName(unlisted_ids.selectExpr("*", "false AS listed"))
    proposed_merges = checkpoint(
        join_lookup(all_ids, components, {"owner_id": ""}, key="node").selectExpr(
            "team_id",
            "listed",
            "evidence",
            "coalesce(component, owner_id, team_id) AS proposed_club_id",
        )
    )
    return _resolve_proposed_merges(proposed_merges, team_games, listed_teams)


def _build_name_keys(teams: DataFrame) -> DataFrame:
    normalized_name_expr = (
        rf"regexp_replace({casefold('team_name')}, r'[^\p{{L}}\p{{N}}]', '')"
    )
    return (
        teams.selectExpr(
            "team_id", "league_id", f"nullif({normalized_name_expr}, '') AS name_key"
        )
        .dropna()
        .distinct()
    )


def _match_by_game_report(
    unlisted_team_games: DataFrame, team_games: DataFrame, listed_teams: DataFrame
) -> DataFrame:
    """Match unlisted ids to listed teams reported with the same day, league opponent and score."""
    reports = (
        unlisted_team_games.filter("opponent_league_id IS NOT NULL")
        .groupBy(_REPORT_KEY)
        .agg(*exprs("min(team_id) AS stray_id"))
    )
    matches = (
        join_lookup_on_keys(team_games, reports, _REPORT_KEY, "inner")
        .select("team_id", "stray_id")
        .distinct()
    )
    return join_lookup_on_keys(matches, listed_teams, ["team_id"], "inner").selectExpr(
        "stray_id AS team_id", "team_id AS owner_id"
    )


def _match_by_id_typo(
    unlisted_team_games: DataFrame, listed_teams: DataFrame
) -> DataFrame:
    """Match unlisted ids to ids in an opponent's league that differ by one digit or one adjacent transposition."""
    substitutions_expr = (
        "transform(sequence(0, 9), digit -> overlay(id, string(digit), place))"
    )
    transposition_expr = "array(overlay(id, reverse(substr(id, place, 2)), place))"
    id_variants = (
        unlisted_team_games.selectExpr(
            "team_id", "string(team_id) AS id", "opponent_league_id AS league_id"
        )
        .distinct()
        .selectExpr("*", "explode(sequence(1, length(id))) AS place")
        .selectExpr(
            "*",
            f"explode(concat({substitutions_expr}, {transposition_expr})) AS variant",
        )
        .selectExpr("team_id", "league_id", "try_cast(variant AS bigint) AS owner_id")
    )
    return join_lookup(
        id_variants, listed_teams, {"owner_id": ""}, within=["league_id"], how="inner"
    ).select("team_id", "owner_id")


def _select_unambiguous_matches(candidate_matches: DataFrame) -> DataFrame:
    """For each id, select the match from the strongest evidence type that has exactly one candidate."""
    return (
        candidate_matches.groupBy("team_id", "strength", "evidence")
        .agg(*exprs("min(owner_id) AS owner_id", "max(owner_id) AS rival_id"))
        .filter("owner_id = rival_id")
        .groupBy("team_id")
        .agg(
            *exprs(
                "min_by(owner_id, strength) AS owner_id",
                "min_by(evidence, strength) AS evidence",
            )
        )
    )


def _resolve_proposed_merges(
    proposed_merges: DataFrame, team_games: DataFrame, listed_teams: DataFrame
) -> DataFrame:
    """Accept or reject each merge by how often the id shares a game day with a higher-priority id of that club."""
    multi_id_clubs = (
        proposed_merges.groupBy("proposed_club_id").count().filter("count > 1")
    )
    merge_candidates = join_lookup_on_keys(
        proposed_merges, multi_id_clubs, ["proposed_club_id"], "inner"
    )
    club_day_key = ["proposed_club_id", "season", "day_num"]
    game_days = checkpoint(
        join_lookup_on_keys(team_games, merge_candidates, ["team_id"], "inner")
        .select(*club_day_key, "team_id", "listed")
        .distinct()
    )
    primary_ids = game_days.groupBy(club_day_key).agg(
        *exprs("min_by(team_id, struct(NOT listed, team_id)) AS senior_id")
    )
    conflict_ratios = (
        join_lookup_on_keys(game_days, primary_ids, club_day_key)
        .groupBy("team_id")
        .agg(*exprs("avg(double(team_id != senior_id)) AS clash_share"))
    )
    verdict_expr = first_matching_label(
        {
            "own": "team_id = proposed_club_id AND listed",
            "unmatched": "team_id = proposed_club_id",
            # Duplicate reports of a game always conflict, so 'same_report' matches are exempt.
            "kept_apart": f"clash_share > {double(MAX_CONFLICT_RATIO)} AND evidence != 'same_report'",
        },
        "merged",
    )
    resolved_ids = (
        proposed_merges.join(conflict_ratios, "team_id", "left")
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr("*", "if(verdict = 'merged', proposed_club_id, team_id) AS club_id")
    )
    return join_lookup(
        resolved_ids, listed_teams.drop("listed"), {"club_id": ""}
    ).selectExpr(
        "team_id",
        "listed",
        "club_id",
        "team_name AS club_name",
        "league_id",
        "verdict",
        *(
            f"if(team_id = proposed_club_id, NULL, {name}) AS {name}"
            for name in ("proposed_club_id", "evidence", "clash_share")
        ),
    )
