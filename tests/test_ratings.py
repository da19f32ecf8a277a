"""Dense reference implementations for testing ratings on single-block and multi-block seasons."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from courtcast.scaling.components import connected_components
from courtcast.sources.local import create_local_dataframe
from tests.builders import make_game, table, to_sorted_tuples


def group_by_season(games: pd.DataFrame):
    """Yield each season, its games, its team IDs, and the winner and loser indices into those IDs."""
    for season, season_games in games.groupby("season"):
        team_ids, indices = np.unique(
            season_games[["w_team_id", "l_team_id"]].to_numpy().T, return_inverse=True
        )
        yield int(season), season_games, team_ids, *indices.reshape(2, -1)


def records(**columns) -> list[dict]:
    return pd.DataFrame(columns).to_dict("records")


def reference_elo(games: pd.DataFrame) -> list[dict]:
    ratings, rows = defaultdict(lambda: 1500.0), []
    for (season, week), week_games in games.groupby(["season", games["day_num"] // 7]):
        residuals = defaultdict(list)
        for winner, loser in zip(week_games["w_team_id"], week_games["l_team_id"]):
            for team, opponent, outcome in ((winner, loser, 1), (loser, winner, 0)):
                residuals[team].append(
                    outcome
                    - 1
                    / (
                        1
                        + 10
                        ** ((ratings[season, opponent] - ratings[season, team]) / 400)
                    )
                )
        for team, team_residuals in residuals.items():
            n = len(team_residuals)
            ratings[season, team] += min(20, 200 / n) * sum(team_residuals)
            rows.append(
                {
                    "season": int(season),
                    "team_id": team,
                    "week_no": int(week),
                    "games": n,
                    "rating": ratings[season, team],
                }
            )
    return rows


def reference_adjusted_scoring(games: pd.DataFrame) -> list[dict]:
    rows = []
    for season, season_games, team_ids, winner, loser in group_by_season(
        games.dropna(subset=["w_score", "l_score"])
    ):
        n = len(team_ids)
        home_sign = (season_games["w_loc"] == "H").astype(int) - (
            season_games["w_loc"] == "A"
        )
        points = np.r_[season_games["w_score"], season_games["l_score"]].astype(float)
        columns = np.c_[
            np.r_[winner, loser], n + np.r_[loser, winner], np.full(len(points), 2 * n)
        ]
        entries = np.c_[
            np.ones(len(points)), -np.ones(len(points)), np.r_[home_sign, -home_sign]
        ]
        normal_matrix = np.eye(2 * n + 1)
        rhs = np.zeros(2 * n + 1)
        mean = points.mean()
        np.add.at(
            normal_matrix,
            (columns[:, :, None], columns[:, None]),
            entries[:, :, None] * entries[:, None],
        )
        np.add.at(rhs, columns, entries * (points - mean)[:, None])
        coefficients = np.linalg.solve(normal_matrix, rhs)
        rows += records(
            season=season,
            team_id=team_ids,
            games=np.bincount(columns[:, 0]),
            adjusted_offense=mean + coefficients[:n],
            adjusted_defense=mean - coefficients[n:-1],
            home_points=mean + coefficients[-1],
        )
    return rows


def reference_strengths(games: pd.DataFrame) -> list[dict]:
    rows = []
    for season, _, team_ids, winner, loser in group_by_season(games):
        n = len(team_ids)
        log_strength = np.zeros(len(team_ids))
        for _ in range(100):
            loss_prob = 1 / (1 + np.exp(log_strength[winner] - log_strength[loser]))
            gradient = (
                np.bincount(winner, loss_prob, n)
                - np.bincount(loser, loss_prob, n)
                - log_strength
            )
            if np.abs(gradient).max() < 1e-10:
                break
            edge_weights = np.zeros((n, n))
            np.add.at(
                edge_weights,
                (np.r_[winner, loser], np.r_[loser, winner]),
                np.tile(loss_prob * (1 - loss_prob), 2),
            )
            log_strength += np.linalg.solve(
                np.diag(edge_weights.sum(axis=1) + 1) - edge_weights, gradient
            )
        wins = np.bincount(winner, minlength=n)
        rows += records(
            season=season,
            team_id=team_ids,
            games=wins + np.bincount(loser, minlength=n),
            wins=wins,
            strength=np.exp(log_strength),
        )
    return rows


def reference_pagerank(games: pd.DataFrame) -> list[dict]:
    rows = []
    for season, _, team_ids, winner, loser in group_by_season(games):
        n = len(team_ids)
        win_matrix = np.zeros((len(team_ids), len(team_ids)), dtype=int)
        np.add.at(win_matrix, (winner, loser), 1)
        losses = win_matrix.sum(axis=0)
        transition_matrix = np.where(
            losses > 0, win_matrix / np.maximum(losses, 1), 1 / n
        )
        score = np.linalg.solve(
            np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)
        )
        rows += records(
            season=season,
            team_id=team_ids,
            wins=win_matrix.sum(axis=1),
            losses=losses,
            score=score,
        )
    return rows


@pytest.fixture(scope="module")
def hub_games() -> list[dict]:
    """Generate three sparsely connected leagues where team 0 loses a third of all games, plus a tiny prior season."""
    rng = np.random.default_rng(1)
    games = [make_game(1, 2, season=2025)]
    for _ in range(900):
        winner = int(rng.integers(1, 61))
        loser = int(
            rng.choice(
                [0, rng.integers(1, 61), (winner - 1) // 20 * 20 + rng.integers(1, 21)],
                p=[0.33, 0.03, 0.64],
            )
        )
        overrides = {
            "w_score": int(rng.integers(62, 99)),
            "w_loc": str(rng.choice(list("HHAN"))),
        }
        games += (
            [make_game(winner, loser, int(rng.integers(28)), **overrides)]
            if winner != loser
            else []
        )
    return games


def reference_connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in list(parent)}


def test_connected_components_handles_long_chains_and_hub_across_batches(spark):
    nodes = np.random.default_rng(2).permutation(900).tolist()
    edges = [(nodes[i], nodes[i + 1]) for i in range(600) if i % 200] + [
        (nodes[-1], node) for node in nodes[650:-1]
    ]
    graph = create_local_dataframe(
        spark, [(1, *edge) for edge in edges], "graph int, a bigint, b bigint"
    )
    assert dict(
        to_sorted_tuples(
            connected_components(graph, edges_per_batch=64), "node", "component"
        )
    ) == reference_connected_components(edges)
