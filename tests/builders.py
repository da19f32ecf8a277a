"""Builders for small input tables. All names and figures are synthetic test data."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from courtcast.models.scorers import Term, WinModel
from courtcast.schemas import STATS, TABLES
from courtcast.sources.local import create_local_dataframe

# Box scores, in the order of STATS, that add up to 72 and 61 points.
WINNER_STATS = (26, 54, 7, 18, 13, 17, 11, 24, 16, 10, 6, 4, 15)
LOSER_STATS = (22, 56, 6, 22, 11, 15, 9, 20, 12, 14, 5, 2, 18)

# The intercept is nonzero so that tests detect teams scored in the wrong order.
RECORD_MODEL = WinModel(
    0.2,
    (Term("diff_win_pct", 0.1, 0.5, 1.5), Term("diff_seed_number", 0.0, 4.0, -0.4)),
    2025,
    100,
)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of input table `name`, filling missing columns with nulls."""
    schema = TABLES[name]
    return create_local_dataframe(
        spark,
        [[row.get(column) for column in schema.types] for row in rows],
        schema.ddl,
    )


def write_tables(spark: SparkSession, output_dir: Path, **tables: list[dict]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            table(spark, name, rows).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_game(
    winner: int | None,
    loser: int | None,
    day: int = 10,
    season: int = 2026,
    **overrides,
) -> dict:
    result = {
        "season": season,
        "day_num": day,
        "w_team_id": winner,
        "w_score": 72,
        "l_team_id": loser,
        "l_score": 61,
    }
    stats = {
        f"{side}_{stat}": n
        for side, box_score in (("w", WINNER_STATS), ("l", LOSER_STATS))
        for stat, n in zip(STATS, box_score)
    }
    return result | {"w_loc": "N", "num_ot": 0} | stats | overrides


def make_entry(
    team_id: int, seed_code: str | None, season: int = 2026, league_id: int = 1
) -> dict:
    return {
        "season": season,
        "team_id": team_id,
        "seed_code": seed_code,
        "league_id": league_id,
    }


def make_teams(*teams: tuple[int, str | None], league_id: int = 1) -> list[dict]:
    return [
        {"line_no": i, "team_id": team_id, "team_name": name, "league_id": league_id}
        for i, (team_id, name) in enumerate(teams)
    ]


def make_timestamp(hours: float) -> datetime:
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_correction(
    correction_id: int, hours: float, change_kind: str, values: dict
) -> dict:
    return {
        "correction_id": correction_id,
        "issued_at": make_timestamp(hours),
        "change_kind": change_kind,
    } | values


def build_matchup_request(
    request_id: int,
    team_a: str | None,
    team_b: str | None,
    season: int | None = None,
    hours: float = 0,
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": make_timestamp(hours),
        "season": season,
        "team_a": team_a,
        "team_b": team_b,
    }


def delivery(file_id: int, csv_text: str | None, hours: float = 0) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"file_{file_id}.csv",
        "delivered_at": make_timestamp(hours),
        "csv_text": csv_text,
    }


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting only `columns` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
