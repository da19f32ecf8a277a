"""SQL expressions over game rows. Winner columns are prefixed with `w_` and loser columns with `l_`."""

HAS_BOTH_TEAM_IDS = "w_team_id IS NOT NULL AND l_team_id IS NOT NULL"
HAS_DISTINCT_TEAMS = "w_team_id != l_team_id"

# Team A is always the lower id, giving each pair a canonical order regardless of who won. Without the null check,
# `least` and `greatest` would skip a null id and pair the other team with itself.
TEAM_A = f"if({HAS_BOTH_TEAM_IDS}, least(w_team_id, l_team_id), NULL)"
TEAM_B = f"if({HAS_BOTH_TEAM_IDS}, greatest(w_team_id, l_team_id), NULL)"
TEAM_PAIR_EXPRS = [f"{TEAM_A} AS team_a_id", f"{TEAM_B} AS team_b_id"]
TEAM_A_WIN = "int(w_team_id <= l_team_id)"

WINNER_MARGIN = "(bigint(w_score) - l_score)"
TEAM_A_MARGIN = f"if(w_team_id <= l_team_id, {WINNER_MARGIN}, -{WINNER_MARGIN})"
WINNER_AT_HOME = "(CASE w_loc WHEN 'H' THEN 1 WHEN 'A' THEN -1 ELSE 0 END)"

# Games have no id column, so this composite key identifies them. Select `TEAM_PAIR_EXPRS` before using it.
GAME_KEY = ["season", "day_num", "team_a_id", "team_b_id"]


def flip_location(location: str) -> str:
    """Return the opponent's location: home and away are swapped, neutral is unchanged, other values become null."""
    return f"CASE {location} WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END"


def seed_number(seed_code: str) -> str:
    """Extract the first number in a seed code (X16a gives 16), or null if it is missing or overflows an int."""
    return f"try_cast(regexp_extract({seed_code}, '[0-9]+', 0) AS int)"
