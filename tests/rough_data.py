"""Copy a data directory, injecting nulls, skewed keys and extreme values. All added data is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from courtcast.schemas import TABLES

INT_MAX = 2**31 - 1

# Non-nullable columns, excluded from null injection. Model bundles are left unchanged.
NON_NULL_COLUMNS = {
    "seasons": ("season",),
    "teams": ("line_no", "team_id"),
    "regular_games": ("season", "day_num"),
    "tourney_games": ("season", "day_num"),
    "tourney_entries": ("league_id", "season", "team_id"),
    "rankings": ("season", "ranking_day_num", "system_name", "team_id"),
    "holdout_games": (
        "line_no",
        "league_id",
        "season",
        "round_name",
        "w_team_id",
        "l_team_id",
    ),
    "matchup_requests": ("request_id", "requested_at"),
    "result_files": ("file_id", "file_name", "delivered_at"),
    "game_corrections": (
        "correction_id",
        "issued_at",
        "change_kind",
        "season",
        "day_num",
    ),
}


def write_dirty_copy(source: Path, target: Path) -> None:
    source_tables = {
        name: pq.read_table(source / f"{name}.parquet")
        for name in TABLES
        if name != "team_features"
    }
    tables = {name: table.to_pylist() for name, table in source_tables.items()}
    for name, non_null_cols in NON_NULL_COLUMNS.items():
        tables[name] = [_inject_nulls(row, non_null_cols) for row in tables[name]]
    _add_hot_keys(tables)
    _add_extreme_values(tables)
    for name, rows in tables.items():
        random.Random(name).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_tables[name].schema),
            target / f"{name}.parquet",
        )


def _inject_nulls(row: dict, non_null_cols: tuple[str, ...]) -> dict:
    # Seed from the row's contents so that duplicate rows stay identical.
    rng = random.Random(str(row))
    return {
        name: None if name not in non_null_cols and rng.random() < 0.003 else value
        for name, value in row.items()
    }


def _add_hot_keys(tables: dict[str, list[dict]]) -> None:
    tables["regular_games"] += [
        tables["regular_games"][0] | {"w_team_id": 77, "l_team_id": 1000}
    ] * 3_000
    tables["tourney_games"] += tables["tourney_games"][:40]
    tables["rankings"] += [tables["rankings"][0]] * 5_000
    request = tables["matchup_requests"][0]
    correction = tables["game_corrections"][0]
    tables["matchup_requests"] += [request] * 500 + [
        request | {"request_id": 10**6 + i} for i in range(1_500)
    ]
    for i in range(300):
        teams = {"w_team_id": 1101 + i % 3 % 2, "l_team_id": 1102 - i % 3 % 2}
        kind = "void" if i % 7 == 0 else "put"
        tables["game_corrections"].append(
            correction | teams | {"correction_id": 10**6 + i, "change_kind": kind}
        )
    tables["holdout_games"] += [
        tables["holdout_games"][5] | {"line_no": 10**6 + i} for i in range(60)
    ]


def _add_extreme_values(tables: dict[str, list[dict]]) -> None:
    game = tables["regular_games"][1] | {
        "season": 2015,
        "w_team_id": 2**62 + 1,
        "l_team_id": -5,
    }
    tables["regular_games"] += [
        game
        | {
            "w_score": INT_MAX,
            "l_score": -INT_MAX,
            "w_or": INT_MAX,
            "w_dr": INT_MAX,
            "w_fgm": INT_MAX,
            "w_pf": None,
        },
        game | {"season": 2016, "day_num": INT_MAX},
        game | {"season": 2016, "day_num": -3},
        game | {"season": 2016, "l_team_id": 2**62 + 1},
        game | {"season": 2016, "w_team_id": None, "l_team_id": None},
    ]
    ranking = tables["rankings"][0] | {"system_name": "odd'one ", "team_id": -5}
    tables["rankings"] += [
        ranking | {"ranking_day_num": -INT_MAX - 1, "ordinal_rank": INT_MAX},
        ranking | {"ranking_day_num": 5, "ordinal_rank": -INT_MAX - 1},
    ]
    tables["seasons"][0]["day_zero"] = "02/30/2016"
    tables["seasons"][1]["day_zero"] = "1/5/2017"
    names = [
        'Two\nlines, "quoted"',
        "Carriage\r\nreturn",
        "",
        "NA",
        " back\\slash ",
        "#hash",
        "0042",
    ]
    for team, name in zip(tables["teams"][10:], names):
        team["team_name"] = name
    team_inputs = [*names, "0" * 40 + "1101", "9" * 30, "+1101", "1101\n", "   "]
    request = tables["matchup_requests"][1]
    tables["matchup_requests"] += [
        request | {"request_id": -i, "team_a": text}
        for i, text in enumerate(team_inputs)
    ]
