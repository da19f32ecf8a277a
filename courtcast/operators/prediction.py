"""Batch predictions for a table of matchup requests."""

from pyspark.sql import DataFrame

from courtcast.functions.metrics import is_predicted_winner, to_team_a_probability
from courtcast.functions.sql import first_matching_label, matching_labels
from courtcast.models.scorers import Scorer
from courtcast.operators.matchups import DIFF_PREFIX, feature_value
from courtcast.operators.suggestions import suggest_for_unresolved_names
from courtcast.operators.teams import resolve_teams, build_team_index
from courtcast.scaling.lookup import (
    TEAM_PAIR_PREFIXES,
    join_lookup,
    join_lookup_on_keys,
)
from courtcast.scaling.sizes import checkpoint_for_sizing
from courtcast.schemas import CURRENT_SEASON, TABLES, TEAM_SEASON_KEY, require_columns
from courtcast.sources.workspace import checkpoint

REQUEST_COLUMNS = TABLES["matchup_requests"].required

_MAX_FILTER_SEASONS = 100


def filter_to_requested_seasons(
    games: DataFrame, requests: DataFrame, default_season: int = CURRENT_SEASON
) -> DataFrame:
    """Filter games to the seasons referenced by the requests."""
    require_columns(requests, REQUEST_COLUMNS, "matchup_requests")
    seasons = requests.selectExpr(
        f"coalesce(season, {int(default_season)}) AS season"
    ).distinct()
    # A short IN list is pushed down to the scan. Requested seasons are unbounded, so fall back to a semi join.
    season_values = [row.season for row in seasons.take(_MAX_FILTER_SEASONS + 1)]
    if len(season_values) <= _MAX_FILTER_SEASONS:
        return games.filter(games.season.isin(season_values))
    return games.join(seasons, "season", "left_semi")


def build_team_profiles(team_seasons: DataFrame, model: Scorer) -> DataFrame:
    """Compute and checkpoint the model input, `profile`, for each team-season. Raise if a feature column is missing."""
    feature_columns = [name.removeprefix(DIFF_PREFIX) for name in model.features]
    require_columns(
        team_seasons, [*TEAM_SEASON_KEY, *feature_columns], "The team-season table"
    )
    return checkpoint(
        team_seasons.selectExpr(
            *TEAM_SEASON_KEY, "true AS played", f"{model.team_profile()} AS profile"
        )
    )


def score_pairs(pairs: DataFrame, profiles: DataFrame, model: Scorer) -> DataFrame:
    """Add `team_a_probability` to each (`season`, `team_a_id`, `team_b_id`) row, or a failure reason in `lack`.

    The team with the lower id is always passed first and the probability is complemented where needed. Models
    have an intercept, so swapping their inputs would not give the complementary probability.
    """
    failure_reason_sql = first_matching_label(
        {
            "no_season": "a_played IS NULL OR b_played IS NULL",
            "missing_feature": "a_profile IS NULL OR b_profile IS NULL",
        }
    )
    return (
        join_lookup(
            checkpoint_for_sizing(pairs),
            profiles,
            TEAM_PAIR_PREFIXES,
            within=["season"],
        )
        .selectExpr(
            *pairs.columns,
            f"{failure_reason_sql} AS lack",
            "if(team_a_id < team_b_id, a_profile, b_profile) AS lower",
            "if(team_a_id < team_b_id, b_profile, a_profile) AS higher",
        )
        .withColumn("lower_wins", model.probability("lower", "higher"))
        .selectExpr(
            *pairs.columns,
            "lack",
            f"{to_team_a_probability('lower_wins', 'team_a_id', 'team_b_id')} AS team_a_probability",
        )
    )


def predict_with_lookups(
    requests: DataFrame,
    team_index: DataFrame,
    profiles: DataFrame,
    model: Scorer,
    default_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Return one prediction per request row, using lookups from `build_team_index` and `build_team_profiles`."""
    passthrough_columns = [
        name for name in requests.columns if name not in ("season", "team_a", "team_b")
    ]
    normalized_requests = requests.selectExpr(
        *passthrough_columns,
        f"coalesce(season, {int(default_season)}) AS season",
        "team_a",
        "team_b",
    )
    resolved = resolve_teams(
        checkpoint_for_sizing(normalized_requests),
        team_index,
        {"team_a": "team_a_", "team_b": "team_b_"},
    )
    team_error_sql = first_matching_label(
        {
            "unknown_team_a": "team_a_id IS NULL",
            "unknown_team_b": "team_b_id IS NULL",
            "same_team": "team_a_id = team_b_id",
        }
    )
    team_columns = ("team_a_id", "team_a_name", "team_b_id", "team_b_name")
    return (
        score_pairs(resolved.drop("team_a", "team_b"), profiles, model)
        .selectExpr(
            *passthrough_columns,
            "season",
            f"coalesce({team_error_sql}, lack, 'ok') AS status",
            *team_columns,
            "if(team_a_id != team_b_id, team_a_probability, NULL) AS team_a_probability",
        )
        .selectExpr(
            "*",
            "1D - team_a_probability AS team_b_probability",
            f"CASE {is_predicted_winner('team_a_probability')} WHEN true THEN team_a_name WHEN false THEN team_b_name END"
            " AS predicted_winner",
        )
    )


def predict_requests(
    requests: DataFrame,
    teams: DataFrame,
    team_seasons: DataFrame,
    model: Scorer,
    default_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Deduplicate and score requests, preserving their team order. Invalid requests get a status instead of raising."""
    require_columns(requests, REQUEST_COLUMNS, "matchup_requests")
    distinct_requests = requests.select(REQUEST_COLUMNS).distinct()
    return predict_with_lookups(
        distinct_requests,
        build_team_index(teams),
        build_team_profiles(team_seasons, model),
        model,
        default_season,
    )


def explain_rejections(
    requests: DataFrame,
    teams: DataFrame,
    team_seasons: DataFrame,
    model: Scorer,
    default_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Return the `status` and a user-facing `message` for each rejected request.

    Rows also include `suggestions` for an unknown name, `absent_team_ids` for teams with no games that
    season, and `missing_features`. Arrays that do not apply are empty.
    """
    require_columns(requests, REQUEST_COLUMNS, "matchup_requests")
    distinct_requests = (
        requests.select(REQUEST_COLUMNS)
        .distinct()
        .selectExpr("*", "team_a AS typed_a", "team_b AS typed_b")
    )
    rejected = checkpoint(
        predict_with_lookups(
            distinct_requests,
            build_team_index(teams),
            build_team_profiles(team_seasons, model),
            model,
            default_season,
        )
        .filter("status != 'ok'")
        .selectExpr(
            "request_id",
            "season",
            "status",
            "team_a_id",
            "team_b_id",
            "CASE status WHEN 'unknown_team_a' THEN typed_a WHEN 'unknown_team_b' THEN typed_b END AS team_text",
        )
    )
    suggestions = checkpoint(
        suggest_for_unresolved_names(rejected, teams).selectExpr(
            "team_text", "matches.suggested_name AS hints"
        )
    )
    feature_columns = sorted(
        {name.removeprefix(DIFF_PREFIX) for name in model.features}
    )
    missing_features = team_seasons.selectExpr(
        *TEAM_SEASON_KEY,
        f"{matching_labels({name: f'{feature_value(name)} IS NULL' for name in feature_columns})} AS gaps",
    )
    absent_ids_sql = "sort_array(array_compact(array(if(a_gaps IS NULL, team_a_id, NULL), if(b_gaps IS NULL, team_b_id, NULL))))"
    return (
        join_lookup(
            join_lookup_on_keys(rejected, suggestions, ["team_text"]),
            missing_features,
            TEAM_PAIR_PREFIXES,
            within=["season"],
        )
        .selectExpr(
            "request_id",
            "season",
            "status",
            "team_text",
            "coalesce(hints, array()) AS suggestions",
            f"if(status = 'no_season', {absent_ids_sql}, array()) AS absent_team_ids",
            "if(status = 'missing_feature', sort_array(array_union(a_gaps, b_gaps)), array()) AS missing_features",
        )
        .selectExpr("* EXCEPT (team_text)", f"{_REJECTION_MESSAGE_SQL} AS message")
    )


_REJECTION_MESSAGE_SQL = """CASE
    WHEN status = 'same_team' THEN 'Both sides are the same team.'
    WHEN status = 'no_season' THEN format_string(
        'No games in %d for team %s.', season, concat_ws(' or ', cast(absent_team_ids AS array<string>))
    )
    WHEN status = 'missing_feature' THEN format_string('The model needs %s.', concat_ws(', ', missing_features))
    WHEN team_text IS NULL THEN 'A team is not given.'
    WHEN size(suggestions) = 0 THEN format_string('No team matches "%s".', team_text)
    ELSE format_string('No team matches "%s". Closest: %s.', team_text, concat_ws('; ', suggestions))
END"""
