"""Consensus, accuracy and pairwise agreement of external ranking systems.

Null ranks are ignored. If a team is ranked more than once in a release, its best (lowest) rank is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.games import HAS_BOTH_TEAM_IDS, HAS_DISTINCT_TEAMS
from courtcast.functions.sql import exprs
from courtcast.operators.team_games import unpivot_non_null_teams
from courtcast.scaling.lookup import (
    WINNER_LOSER_PREFIXES,
    join_lookup,
    join_partitioned_lookup,
)
from courtcast.scaling.sizes import estimate_partition_count, checkpoint_for_sizing
from courtcast.schemas import LAST_DAY_BEFORE_TOURNAMENT, TEAM_SEASON_KEY
from courtcast.sources.workspace import partitioned_checkpoint

RANKING_KEY = ["season", "system_name", "team_id"]
_GAME_KEY = ["season", "day_num", "w_team_id", "l_team_id"]
_RELEASE_WINDOW = "OVER (PARTITION BY season, system_name, team_id ORDER BY day_num)"


def latest_rank(day_column: str, rank_column: str) -> str:
    """Return a SQL aggregate expression for the best rank on the latest day.

    Both ints are packed into one bigint ordering key, since a struct would force sort-based instead of hash aggregation.
    """
    return f"max_by({rank_column}, shiftleft(bigint({day_column}), 32) + ({2**31 - 1}L - {rank_column}))"


def deduplicate_rankings(rankings: DataFrame) -> DataFrame:
    """Keep the best `rank` per season, system, team and release day (`day_num`)."""
    return (
        rankings.filter("ordinal_rank IS NOT NULL")
        .groupBy(*RANKING_KEY, *exprs("ranking_day_num AS day_num"))
        .agg(*exprs("min(ordinal_rank) AS rank"))
    )


def final_ranks(
    rankings: DataFrame, cutoff_day: int = LAST_DAY_BEFORE_TOURNAMENT
) -> DataFrame:
    """Return the latest pre-tournament `rank` per season, system and team."""
    return (
        rankings.filter(
            f"ordinal_rank IS NOT NULL AND ranking_day_num <= {int(cutoff_day)}"
        )
        .groupBy(RANKING_KEY)
        .agg(*exprs(f"{latest_rank('ranking_day_num', 'ordinal_rank')} AS rank"))
    )


def compute_consensus_ranks(rankings: DataFrame) -> DataFrame:
    """Compute the mean, median and spread of final ranks per team-season, weighting systems equally."""
    return (
        final_ranks(rankings)
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            *exprs(
                "count(*) AS systems",
                "avg(rank) AS mean_rank",
                "median(rank) AS median_rank",
                "min(rank) AS best_rank",
                "max(rank) AS worst_rank",
                "stddev_pop(rank) AS rank_deviation",
            )
        )
    )


def consensus_timelines(rankings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Build a `timeline` per team-season with the system count and mean rank after each release day.

    Each release is converted to a delta in the team's rank total, so a running sum replaces a per-system lookup.
    The array has at most one entry per calendar day. The output is partitioned by season and team, into `tasks`
    partitions if given.
    """
    cumulative_window = "OVER (PARTITION BY season, team_id ORDER BY day_num)"
    return (
        # Both windows and all three aggregations reuse this partitioning, so there is only one shuffle.
        deduplicate_rankings(
            rankings.repartition(
                tasks or estimate_partition_count(rankings), *TEAM_SEASON_KEY
            )
        )
        .selectExpr(
            *TEAM_SEASON_KEY,
            "day_num",
            "rank",
            f"lag(rank) {_RELEASE_WINDOW} AS previous",
        )
        .groupBy(*TEAM_SEASON_KEY, "day_num")
        .agg(
            *exprs(
                "sum(bigint(rank) - coalesce(previous, 0)) AS change",
                "count_if(previous IS NULL) AS newcomers",
            )
        )
        .selectExpr(
            "*",
            f"sum(newcomers) {cumulative_window} AS systems",
            f"sum(change) {cumulative_window} AS rank_sum",
        )
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(day_num, systems, rank_sum / systems AS mean_rank))) AS timeline"
            )
        )
    )


def compute_pregame_ranks(games: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return each distinct game with both teams' mean rank across each system's latest release before game day.

    This as-of join avoids a games-by-releases fan-out: each side looks up one timeline and selects one entry.
    The timelines keep their original partitioning, and the games are shuffled to match once per side.
    """
    game_keys = checkpoint_for_sizing(games.filter(HAS_BOTH_TEAM_IDS).select(_GAME_KEY))
    # Releases on or after the last game day cannot precede any game, so filter them out.
    last_game_day = game_keys.agg(F.max("day_num")).first()[0]
    release_day = F.col("ranking_day_num")
    eligible_rankings = rankings.filter(
        release_day.isNull() | (release_day < last_game_day)
    )
    # Both tables must be co-partitioned, but no task holds releases and games at once, so the larger count suffices.
    tasks = max(estimate_partition_count(rankings), estimate_partition_count(games, 2))
    timelines = partitioned_checkpoint(
        consensus_timelines(eligible_rankings, tasks).selectExpr(
            *TEAM_SEASON_KEY,
            "timeline.day_num AS days",
            "timeline.systems AS systems",
            "timeline.mean_rank AS mean_ranks",
        )
    )

    def with_ranks(df: DataFrame, side: str, distinct: bool = False) -> DataFrame:
        return (
            join_partitioned_lookup(
                df,
                timelines,
                f"{side}_team_id",
                within=["season"],
                tasks=tasks,
                distinct=distinct,
            )
            .selectExpr("*", "size(filter(days, day -> day < day_num)) - 1 AS latest")
            .selectExpr(
                *df.columns,
                f"coalesce(get(systems, latest), 0) AS {side}_systems",
                f"get(mean_ranks, latest) AS {side}_mean_rank",
            )
        )

    with_winner_ranks = checkpoint_for_sizing(with_ranks(game_keys, "w", distinct=True))
    return with_ranks(with_winner_ranks, "l").selectExpr(
        "*", "w_mean_rank > l_mean_rank AS upset"
    )


def compute_system_accuracy(games: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute how often each system's latest pregame ranks favored the winner, and rank the systems per season."""
    game_counts = (
        games.filter(HAS_DISTINCT_TEAMS)
        .groupBy(_GAME_KEY)
        .agg(*exprs("count(*) AS reports"))
    )
    game_days = (
        unpivot_non_null_teams(games.filter(HAS_DISTINCT_TEAMS), "day_num")
        .groupBy(TEAM_SEASON_KEY)
        .agg(*exprs("collect_set(day_num) AS days"))
    )
    ranks = rankings.filter("ordinal_rank IS NOT NULL")
    tasks = estimate_partition_count(rankings)
    pregame_ranks = (
        join_lookup(
            ranks,
            game_days,
            {"team_id": ""},
            within=["season"],
            how="inner",
            tasks=tasks,
        )
        .selectExpr("*", "explode(days) AS day_num")
        .filter("ranking_day_num < day_num")
        # Unless a team key is skewed, both aggregations reuse the join's partitioning.
        .groupBy(*RANKING_KEY, "day_num")
        .agg(*exprs(f"{latest_rank('ranking_day_num', 'ordinal_rank')} AS rank"))
        .groupBy(*TEAM_SEASON_KEY, "day_num")
        .agg(
            *exprs("map_from_entries(collect_list(struct(system_name, rank))) AS ranks")
        )
    )
    return (
        join_lookup(
            checkpoint_for_sizing(game_counts),
            pregame_ranks,
            WINNER_LOSER_PREFIXES,
            within=["season", "day_num"],
            how="inner",
            tasks=tasks,
        )
        .selectExpr(
            "season",
            "reports",
            "l_ranks",
            "explode_outer(w_ranks) AS (system_name, w_rank)",
        )
        .selectExpr("*", "l_ranks[system_name] AS l_rank")
        .filter("l_rank IS NOT NULL")
        .groupBy("season", "system_name")
        .agg(
            *exprs(
                "sum(reports) AS games",
                "sum(if(w_rank < l_rank, reports, 0)) AS correct",
                "sum(if(w_rank = l_rank, reports, 0)) AS tied",
            )
        )
        .selectExpr("*", "(correct + tied / 2) / games AS accuracy")
        .selectExpr(
            "*", "rank() OVER (PARTITION BY season ORDER BY accuracy DESC) AS place"
        )
    )


def compute_system_agreement(rankings: DataFrame) -> DataFrame:
    """Compute the mean absolute difference and correlation of shared teams' final ranks per season and system pair.

    A team has one final rank per system, so its array stays small regardless of table size. Pairs are generated
    and partially aggregated within each partition, so a task shuffles only one row per season and system pair.
    """
    return (
        final_ranks(rankings)
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(system_name, double(rank) AS rank))) AS ranks"
            )
        )
        .selectExpr("season", "ranks", "posexplode(ranks) AS (place, b)")
        .selectExpr("season", "b", "explode(slice(ranks, 1, place)) AS a")
        .groupBy(
            "season", *exprs("a.system_name AS system_a", "b.system_name AS system_b")
        )
        .agg(
            *exprs(
                "count(*) AS shared_teams",
                "avg(abs(a.rank - b.rank)) AS mean_abs_gap",
                "try_divide(covar_pop(a.rank, b.rank), sqrt(var_pop(a.rank) * var_pop(b.rank))) AS correlation",
            )
        )
    )


def find_top_rank_gains(rankings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest gains between a team's consecutive ranks, per season and system.

    Spark applies the limit on `place` in each task before the shuffle, so a large system does not cause skew.
    """
    gain_window = (
        "OVER (PARTITION BY season, system_name ORDER BY climb DESC, to_day, team_id)"
    )
    return (
        deduplicate_rankings(rankings)
        .selectExpr(
            *RANKING_KEY,
            f"lag(day_num) {_RELEASE_WINDOW} AS from_day",
            "day_num AS to_day",
            f"lag(rank) {_RELEASE_WINDOW} AS from_rank",
            "rank AS to_rank",
        )
        .selectExpr("*", "bigint(from_rank) - to_rank AS climb")
        .filter("climb > 0")
        .selectExpr(
            "season",
            "system_name",
            f"row_number() {gain_window} AS place",
            "* EXCEPT (season, system_name)",
        )
        .filter(f"place <= {int(top_n)}")
    )
