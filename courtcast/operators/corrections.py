"""Game corrections: resolve the latest per game, apply upserts and deletes, and build the version history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.games import HAS_BOTH_TEAM_IDS, GAME_KEY, TEAM_PAIR_EXPRS
from courtcast.functions.sql import exprs, first_matching_label
from courtcast.scaling.lookup import skew_safe_anti_join
from courtcast.scaling.ordered import in_chunks
from courtcast.schemas import GAME_COLUMNS

IS_KNOWN_CHANGE_KIND = "change_kind IN ('put', 'void')"
IS_VALID_CORRECTION = f"{IS_KNOWN_CHANGE_KIND} AND {HAS_BOTH_TEAM_IDS}"

# The corrected game outcome. All columns are null for a void.
OUTCOME_EXPRS = [
    f"if(change_kind = 'put', {source}, NULL) AS {name}"
    for source, name in (
        ("w_team_id", "winner_id"),
        ("w_score", "w_score"),
        ("l_score", "l_score"),
    )
]


def filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Keep the puts and voids that have both team ids, adding `team_a_id` and `team_b_id`."""
    return corrections.filter(IS_VALID_CORRECTION).selectExpr("*", *TEAM_PAIR_EXPRS)


def ignored_corrections(corrections: DataFrame) -> DataFrame:
    """Return the deduplicated invalid corrections, each with the `reason` it is ignored."""
    reason_expr = first_matching_label(
        {"null_team": IS_KNOWN_CHANGE_KIND}, "unknown_kind"
    )
    return (
        corrections.filter(f"({IS_VALID_CORRECTION}) IS NOT TRUE")
        .distinct()
        .selectExpr("*", f"{reason_expr} AS reason")
    )


def latest_per_game(rows: DataFrame) -> DataFrame:
    """Return the latest row for each game by `issued_at`, breaking ties by the highest `correction_id`.

    Aggregating makes duplicates and arrival order irrelevant and avoids skew from heavily corrected games.
    """
    non_key_columns = [name for name in rows.columns if name not in GAME_KEY]
    return (
        rows.groupBy(GAME_KEY)
        .agg(
            *exprs(
                f"max_by(struct({', '.join(non_key_columns)}), struct(issued_at, correction_id)) AS latest"
            )
        )
        .select(*GAME_KEY, "latest.*")
    )


def apply_resolved_corrections(
    games: DataFrame, resolved_corrections: DataFrame
) -> DataFrame:
    """Delete all existing rows for each corrected game, then insert one row per put with its `correction_id`."""
    unchanged_games = skew_safe_anti_join(
        games.selectExpr("*", *TEAM_PAIR_EXPRS), resolved_corrections, GAME_KEY
    ).drop("team_a_id", "team_b_id")
    upserts = resolved_corrections.filter("change_kind = 'put'").select(
        *GAME_COLUMNS, "correction_id"
    )
    return unchanged_games.unionByName(upserts, allowMissingColumns=True)


def build_version_history(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per valid correction, numbered per game and valid until the next is issued.

    A game can have arbitrarily many corrections, so they are sorted in chunks. One-row summaries per game and chunk
    carry the version offset, previous winner and next issue time across chunk boundaries.
    """
    versions = in_chunks(
        filter_valid_corrections(corrections)
        .selectExpr(
            "correction_id", *GAME_KEY, "change_kind", *OUTCOME_EXPRS, "issued_at"
        )
        .distinct(),
        [*GAME_KEY, "issued_at", "correction_id"],
    )
    game_window = f"OVER (PARTITION BY {', '.join(GAME_KEY)} ORDER BY chunk)"
    chunk_window = f"OVER (PARTITION BY {', '.join(GAME_KEY)}, chunk ORDER BY issued_at, correction_id)"
    chunk_boundaries = (
        versions.groupBy(*GAME_KEY, "chunk")
        .agg(
            *exprs(
                "count(*) AS versions",
                "min(issued_at) AS opens_at",
                "max_by(winner_id, struct(issued_at, correction_id)) AS closing_winner_id",
            )
        )
        .selectExpr(
            *GAME_KEY,
            "chunk",
            f"sum(versions) {game_window} - versions AS versions_before",
            f"lag(closing_winner_id) {game_window} AS winner_before",
            f"lead(opens_at) {game_window} AS closes_at",
        )
    )
    previous_winner_expr = f"if(row_number() {chunk_window} = 1, winner_before, lag(winner_id) {chunk_window})"
    valid_to_expr = f"coalesce(lead(issued_at) {chunk_window}, closes_at)"
    return versions.join(chunk_boundaries, [*GAME_KEY, "chunk"]).selectExpr(
        "correction_id",
        *GAME_KEY,
        f"int(versions_before + row_number() {chunk_window}) AS version_no",
        "change_kind",
        "winner_id",
        "w_score",
        "l_score",
        "issued_at AS valid_from",
        f"{valid_to_expr} AS valid_to",
        f"{valid_to_expr} IS NULL AS is_current",
        f"(winner_id != {previous_winner_expr}) IS TRUE AS overturned",
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each corrected game that was valid at `as_of`."""
    return history.filter(
        (F.col("valid_from") <= as_of)
        & (F.col("is_current") | (F.col("valid_to") > as_of))
    )
