"""K-means clustering of playing styles from shooting, rebounding and steal statistics.

K-means needs many restarts to give reliable results, especially when the data has outliers. All restarts are
initialized, updated and evaluated on the full table, and they share each pass over it.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from courtcast.functions.sql import double
from courtcast.operators.team_seasons import compute_team_season_stats
from courtcast.scaling.reduce import NumericRows, Summaries
from courtcast.schemas import TEAM_SEASON_KEY
from courtcast.sources.workspace import checkpoint

STYLE_MEASURES = {
    "z_shots": "total_field_goals_attempted / games",
    "z_threes": "try_divide(total_three_pointers_attempted, total_field_goals_attempted)",
    "z_boards": "avg_offensive_rebounds",
    "z_steals": "avg_steals",
}
NUM_RESTARTS = 20
# A restart has converged when at most this fraction of teams is reassigned. A restart that does not have the lowest
# cost is pruned when an iteration reduces its cost by less than this fraction.
TOLERANCE = 0.001
MAX_PASSES = 1_000

# Squared distances below this are floating-point error from computing a mean.
_SAME_POINT_TOLERANCE = 1e-20

ArraysByRestart = dict[int, np.ndarray]


def cluster_playing_styles(games: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each team-season's standardized measures, cluster (1 is the largest) and distance to its centroid."""
    measures = checkpoint(
        compute_team_season_stats(games)
        .selectExpr(
            *TEAM_SEASON_KEY,
            *(f"{expr} AS {name}" for name, expr in STYLE_MEASURES.items()),
        )
        .dropna()
    )
    scaling_exprs = (
        f"array(avg({name}), if(min({name}) = max({name}), 1, stddev_pop({name})))"
        for name in STYLE_MEASURES
    )
    row_count, *scaling = measures.selectExpr("count(*)", *scaling_exprs).first()
    if not row_count:
        return measures.selectExpr("*", "1 AS cluster_no", "0D AS distance")
    z_score_exprs = (
        f"({name} - {double(mean)}) / {double(std)} AS {name}"
        for name, (mean, std) in zip(STYLE_MEASURES, scaling)
    )
    points = measures.selectExpr(*TEAM_SEASON_KEY, *z_score_exprs)

    centers, sizes, means = _fit_best_clustering(
        NumericRows(points, "xxhash64(season, team_id)", STYLE_MEASURES), num_clusters
    )
    cluster_numbers = np.argsort(np.lexsort((*means.round(6).T, -sizes))) + 1
    distances_expr = _distances_sql(centers)
    nearest_cluster_expr = f"int(array_position({distances_expr}, array_min({distances_expr})) - 1) AS cluster"
    return points.selectExpr("*", nearest_cluster_expr).selectExpr(
        *points.columns,
        f"array({', '.join(map(str, cluster_numbers))})[cluster] AS cluster_no",
        f"sqrt({_distances_sql(means)}[cluster]) AS distance",
    )


def _distances_sql(centers: np.ndarray) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {double(x)}, 2)" for name, x in zip(STYLE_MEASURES, center)
        )
        for center in centers
    )
    return f"array({', '.join(distance_exprs)})"


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (num_centers, num_points)."""
    return sum(
        (values - coordinates[:, None]) ** 2
        for values, coordinates in zip(points.T, centers.T)
    )


def _fit_best_clustering(
    rows: NumericRows, num_clusters: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the centers used for assignment, cluster sizes and cluster means of the lowest-cost restart."""
    active_centers = _add_missing_centers(
        rows,
        dict.fromkeys(range(NUM_RESTARTS), np.empty((0, len(rows.columns)))),
        num_clusters,
    )
    num_clusters, previous_centers, costs, converged = (
        len(active_centers[0]),
        {},
        dict.fromkeys(active_centers, np.inf),
        {},
    )
    for _ in range(MAX_PASSES):
        cluster_stats = _compute_cluster_stats(rows, active_centers, previous_centers)
        costs, previous_costs = (
            costs
            | {restart: stats[:, 2].sum() for restart, stats in cluster_stats.items()},
            costs,
        )
        previous_centers = active_centers
        active_centers = {}
        for restart, stats in cluster_stats.items():
            stats = stats[stats[:, 0] > 0]
            sizes = stats[:, 0]
            num_reassigned = stats[:, 1].sum()
            means = stats[:, 3:] / stats[:, :1]
            if len(sizes) == num_clusters and num_reassigned <= TOLERANCE * sizes.sum():
                converged[restart] = previous_centers[restart], sizes, means
            elif (
                costs[restart] == min(costs.values())
                or costs[restart] < (1 - TOLERANCE) * previous_costs[restart]
            ):
                active_centers[restart] = means
        if not active_centers:
            return converged[
                min(converged, key=lambda restart: (costs[restart], restart))
            ]
        active_centers = _add_missing_centers(rows, active_centers, num_clusters)
    raise RuntimeError(f"The playing styles did not settle in {MAX_PASSES} passes")


def _compute_cluster_stats(
    rows: NumericRows,
    active_centers: ArraysByRestart,
    previous_centers: ArraysByRestart,
) -> ArraysByRestart:
    """Compute size, newly assigned point count, cost and coordinate sums per restart and cluster in one pass."""

    def summarize_batch(_: np.ndarray, points: np.ndarray) -> Summaries:
        for restart, centers in active_centers.items():
            distances = _squared_distances(points, centers)
            labels = distances.argmin(axis=0)
            previous_labels = (
                _squared_distances(points, previous_centers[restart]).argmin(axis=0)
                if restart in previous_centers
                else -1
            )
            point_stats = (
                np.ones(len(points)),
                labels != previous_labels,
                distances.min(axis=0),
                *points.T,
            )
            yield restart, np.column_stack(
                [np.bincount(labels, values, len(centers)) for values in point_stats]
            ).ravel()

    return {
        restart: stats.reshape(len(active_centers[restart]), -1)
        for restart, stats in rows.reduce(summarize_batch).items()
    }


def _add_missing_centers(
    rows: NumericRows, starts: ArraysByRestart, num_clusters: int
) -> ArraysByRestart:
    """Add one center per pass until each restart has `num_clusters` centers or every distinct point is a center."""
    while incomplete_restarts := {
        restart: centers
        for restart, centers in starts.items()
        if len(centers) < num_clusters
    }:
        new_centers = _draw_centers(rows, incomplete_restarts)
        if not new_centers:
            break
        starts = starts | {
            restart: np.vstack([starts[restart], point])
            for restart, point in new_centers.items()
        }
    return starts


def _draw_centers(rows: NumericRows, starts: ArraysByRestart) -> ArraysByRestart:
    """Sample one point per restart, weighted by squared distance to the nearest center (k-means++).

    The point with the largest ratio of weight to an exponential variate is selected. The variate is derived from a
    hash of the team-season, so the sample is deterministic regardless of partitioning.
    """

    def sample_candidates(keys: np.ndarray, points: np.ndarray) -> Summaries:
        for restart, centers in starts.items():
            weights = (
                _squared_distances(points, centers).min(axis=0)
                if len(centers)
                else np.ones(len(points))
            )
            uniform_samples = (
                (pd.util.hash_array(keys + restart + NUM_RESTARTS * len(centers)) >> 12)
                + 0.5
            ) / 2**52
            priorities = np.where(
                weights > _SAME_POINT_TOLERANCE, weights / -np.log(uniform_samples), 0
            )
            if priorities.any():
                yield restart, np.r_[priorities.max(), points[priorities.argmax()]]

    best_candidates = rows.reduce(
        sample_candidates, lambda left, right: max(left, right, key=tuple)
    )
    return {restart: candidate[1:] for restart, candidate in best_candidates.items()}
