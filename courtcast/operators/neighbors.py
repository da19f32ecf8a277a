"""Approximate nearest neighbor search for the past tournament teams most similar to each team in a given season.

Candidates are indexed in a hierarchical k-means tree. Each query first descends greedily to one leaf to get an upper
bound on its neighbor distances (`reach`). A second pass then probes the branches within that search radius.
Each tree level is a table, so nothing that grows with the data is collected to the driver. Scratch tables are used
because checkpoints retain their plan's size estimate, whose digit count would multiply each step and exhaust memory.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from courtcast.functions.sql import double, exprs, quoted
from courtcast.operators.matchups import team_features
from courtcast.scaling.moments import compute_moments_by_stratum
from courtcast.scaling.reduce import NumericRows
from courtcast.scaling.tiles import JoinSide, tiled_apply
from courtcast.sources.local import create_local_dataframe
from courtcast.sources.workspace import ScratchTables

# Minimum leaf size. A query is shuffled once per leaf it probes, so leaf size grows with the number of candidates.
LEAF_SIZE = 200
MAX_BRANCHES = 64
KMEANS_ITERATIONS = 2
POINTS_PER_TILE = 2_000
CANDIDATES_PER_TILE = 16_000
# Probe a branch if the hyperplane separating it from the nearest branch is within this fraction of the search radius.
# A value of 1 makes the search exact. Few neighbors lie beyond a farther hyperplane: they must be directly behind it.
HYPERPLANE_PRUNING_FACTOR = 0.5

_DISTANCES_PER_BATCH = 250_000
_CANDIDATE_KEY = ["similar_season", "similar_team_id"]
_CANDIDATE_KEY_SQL = ", ".join(_CANDIDATE_KEY)
_RESULT_SCHEMA = "team_id bigint, neighbor_no int, similar_season int, similar_team_id bigint, distance double"


def find_similar_past_teams(
    team_seasons: DataFrame, season: int, count: int = 5, leaf_size: int | None = None
) -> DataFrame:
    """Return the nearest past teams and their exact distances for each team in `season` with complete features.

    Distance is Euclidean, with each feature scaled by its standard deviation among the past teams.
    """
    features = team_features(team_seasons)
    complete_teams = team_seasons.dropna(subset=features)
    past_teams = complete_teams.where(f"season < {int(season)}")
    moments = compute_moments_by_stratum(NumericRows(past_teams, "0", features)).get(0)
    if moments is None:
        return create_local_dataframe(team_seasons.sparkSession, [], _RESULT_SCHEMA)
    standardized_exprs = (
        f"({quoted(name)} - {double(mean)}) / {double(std)}"
        for name, mean, std in zip(features, moments.mean, moments.spread)
    )
    point_expr = f"array({', '.join(standardized_exprs)}) AS point"
    queries = complete_teams.where(f"season = {int(season)}").selectExpr(
        "team_id", point_expr, "0L AS cell"
    )
    candidates = past_teams.selectExpr(
        "season AS similar_season",
        "team_id AS similar_team_id",
        point_expr,
        "0L AS cell",
    )
    num_leaves = math.ceil(
        moments.count / (leaf_size or max(LEAF_SIZE, 2 * math.sqrt(moments.count)))
    )
    scratch = ScratchTables(team_seasons.sparkSession, "neighbors")
    levels, candidates = _build_tree(candidates, num_leaves, len(features), scratch)

    def traverse_tree(probes: DataFrame) -> DataFrame:
        for centers in levels:
            join_sides = JoinSide(probes, "team_id", POINTS_PER_TILE), JoinSide(
                centers, "branch", 2 * MAX_BRANCHES
            )
            schema = "team_id bigint, point array<double>, reach double, cell bigint"
            probes = scratch.write(
                tiled_apply(*join_sides, ["cell"], _select_branches_to_probe, schema),
                replacing=probes,
            )
        return probes

    initial_probes = traverse_tree(queries.selectExpr("*", "0D AS reach"))
    search_radii = (
        _find_nearest_neighbors(
            initial_probes.selectExpr("* EXCEPT (reach)", "double('inf') AS reach"),
            candidates,
            count,
        )
        .groupBy("team_id")
        .agg(
            *exprs(
                f"if(count(*) = {int(count)}, max(distance), double('inf')) AS reach"
            )
        )
    )
    return _find_nearest_neighbors(
        traverse_tree(scratch.write(queries.join(search_radii, "team_id"))),
        candidates,
        count,
    )


def _build_tree(
    candidates: DataFrame, num_leaves: int, num_dimensions: int, scratch: ScratchTables
) -> tuple[list[DataFrame], DataFrame]:
    """Return the branch centers and radii for each tree level, and the candidates with their assigned leaf `cell`."""
    depth = max(1, math.ceil(math.log(num_leaves, MAX_BRANCHES)))
    branching_factor = math.ceil(num_leaves ** (1 / depth))
    mean_expr = f"array({', '.join(f'avg(point[{axis}])' for axis in range(num_dimensions))}) AS point"
    schema = "similar_season int, similar_team_id bigint, point array<double>, cell bigint, branch bigint, gap double"
    levels = []
    for level in range(depth):
        initial_branch_expr = f"cell * {branching_factor} + pmod(hash({level}, {_CANDIDATE_KEY_SQL}), {branching_factor}) AS branch"
        assignments = candidates.selectExpr("*", initial_branch_expr)
        for center_expr in [
            f"min_by(point, xxhash64({_CANDIDATE_KEY_SQL})) AS point",
            *[mean_expr] * KMEANS_ITERATIONS,
        ]:
            centers = scratch.write(
                assignments.groupBy("cell", "branch").agg(*exprs(center_expr))
            )
            join_sides = JoinSide(
                candidates, _CANDIDATE_KEY_SQL, POINTS_PER_TILE
            ), JoinSide(centers, "branch", 2 * MAX_BRANCHES)
            assignments = tiled_apply(
                *join_sides, ["cell"], _assign_nearest_branch, schema
            )
        assignments = scratch.write(assignments)
        # The inner join drops centers with no assigned points, so no branch is empty.
        levels.append(
            scratch.write(
                centers.join(
                    assignments.groupBy("branch").agg(*exprs("max(gap) AS radius")),
                    "branch",
                )
            )
        )
        candidates = assignments.selectExpr(*_CANDIDATE_KEY, "point", "branch AS cell")
    return levels, candidates


def _assign_nearest_branch(points: pd.DataFrame, centers: pd.DataFrame) -> pd.DataFrame:
    centers = centers.sort_values("branch")
    sq_distances = _squared_distances(
        np.stack(points["point"]), np.stack(centers["point"])
    )
    return points[[*_CANDIDATE_KEY, "point", "cell"]].assign(
        branch=centers["branch"].to_numpy()[sq_distances.argmin(axis=1)],
        gap=np.sqrt(sq_distances.min(axis=1)),
    )


def _select_branches_to_probe(
    probes: pd.DataFrame, centers: pd.DataFrame
) -> pd.DataFrame:
    """Select each probe's nearest branch, plus any others not pruned by the radius or hyperplane bound."""
    centers = centers.sort_values("branch")
    center_points = np.stack(centers["point"])
    search_radii = probes["reach"].to_numpy()[:, None]
    sq_distances = _squared_distances(np.stack(probes["point"]), center_points)
    nearest_idx = sq_distances.argmin(axis=1)
    center_distances = np.sqrt(_squared_distances(center_points, center_points))[
        nearest_idx
    ]
    hyperplane_distances = (
        sq_distances - sq_distances.min(axis=1, keepdims=True)
    ) / np.maximum(2 * center_distances, 1e-12)
    should_probe = (
        np.sqrt(sq_distances) - centers["radius"].to_numpy() < search_radii
    ) & (hyperplane_distances < HYPERPLANE_PRUNING_FACTOR * search_radii)
    should_probe[np.arange(len(probes)), nearest_idx] = True
    probe_idx, branch_idx = np.nonzero(should_probe)
    return (
        probes[["team_id", "point", "reach"]]
        .iloc[probe_idx]
        .assign(cell=centers["branch"].to_numpy()[branch_idx])
    )


def _find_nearest_neighbors(
    probes: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return the `count` nearest candidates for each `team_id` across all its probed cells, ranked from 1."""
    join_sides = JoinSide(probes, "team_id", POINTS_PER_TILE), JoinSide(
        candidates, _CANDIDATE_KEY_SQL, CANDIDATES_PER_TILE
    )
    schema = (
        "team_id bigint, similar_season int, similar_team_id bigint, distance double"
    )
    return (
        tiled_apply(
            *join_sides, ["cell"], partial(_find_nearest_in_tile, count=count), schema
        )
        .selectExpr(
            "team_id",
            f"row_number() OVER (PARTITION BY team_id ORDER BY distance, {_CANDIDATE_KEY_SQL}) AS neighbor_no",
            *_CANDIDATE_KEY,
            "distance",
        )
        .where(f"neighbor_no <= {int(count)}")
    )


def _find_nearest_in_tile(
    probes: pd.DataFrame, others: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Return each probe's nearest candidates within its search radius, the upper bound set by its first leaf."""
    others = others.sort_values(_CANDIDATE_KEY)
    points = np.stack(probes["point"])
    candidate_points = np.stack(others["point"])
    k = min(count, len(others))
    batch_size = max(_DISTANCES_PER_BATCH // len(others), 1)
    # One matrix product gives squared distances minus the probe's squared norm. The tolerance covers rounding error.
    left = np.c_[points, np.ones(len(points))]
    right = np.c_[-2 * candidate_points, (candidate_points**2).sum(axis=1)].T
    sq_norms = (points**2).sum(axis=1)
    sq_radii = probes["reach"].to_numpy() ** 2
    thresholds = sq_radii - sq_norms + 1e-9 * (1 + sq_radii + sq_norms)
    index_pairs = []
    for start in range(0, len(points), batch_size):
        partial_sq_distances = left[start : start + batch_size] @ right
        rows_in_range = np.flatnonzero(
            partial_sq_distances.min(axis=1) <= thresholds[start : start + batch_size]
        )
        row_idx = rows_in_range.repeat(k)
        col_idx = np.argpartition(partial_sq_distances[rows_in_range], k - 1, axis=1)[
            :, :k
        ].ravel()
        index_pairs.append(
            np.c_[start + row_idx, col_idx][
                partial_sq_distances[row_idx, col_idx] <= thresholds[start + row_idx]
            ]
        )
    probe_idx, candidate_idx = np.concatenate(index_pairs).T
    return (
        others[_CANDIDATE_KEY]
        .iloc[candidate_idx]
        .assign(
            team_id=probes["team_id"].to_numpy()[probe_idx],
            distance=np.linalg.norm(
                points[probe_idx] - candidate_points[candidate_idx], axis=1
            ),
        )
    )


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + (others**2).sum(axis=1),
        0,
    )
