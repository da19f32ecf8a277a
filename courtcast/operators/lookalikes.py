"""Fuzzy matching of team names using MinHash locality-sensitive hashing (LSH) over character trigrams."""

from pyspark.sql import DataFrame

from courtcast.functions.sql import double, exprs
from courtcast.functions.text import casefold
from courtcast.operators.teams import deduplicate_teams
from courtcast.scaling.lookup import join_lookup_on_keys
from courtcast.scaling.sizes import estimate_partition_count, checkpoint_for_sizing
from courtcast.scaling.tiles import JoinSide, tiled_join
from courtcast.sources.workspace import checkpoint

# Two names become a candidate pair if all hashes in any band match. This selects 99.3% of pairs with similarity 0.7
# and 0.3% of pairs with similarity 0.2, roughly the score from sharing one word such as "College".
BANDS = 40
HASHES_PER_BAND = 6
# Splitting a bucket shuffles one row per trigram of each name, which costs about this many sketch comparisons per name.
CROWDED_BUCKET = 5_000

# A name's sketch: its trigram count and a bitmap of two 64-bit words, in which each trigram sets one bit.
_SKETCH_AGGREGATES = {
    "grams": "count(*)",
    "low": "bit_or(if(gram < 0, shiftleft(1L, int(gram & 63)), 0L))",
    "high": "bit_or(if(gram < 0, 0L, shiftleft(1L, int(gram & 63))))",
}


def _trigrams(name: str) -> str:
    return f"array_distinct(regexp_extract_all({name}, '(?s)(?=(...)).', 1))"


def find_similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """Find pairs `name_a` < `name_b` of distinct `folded` names with exact Jaccard `similarity` >= `threshold`."""
    buckets = _split_skewed_buckets(_find_shared_buckets(names), threshold)
    side_a, side_b = (
        JoinSide(
            buckets.selectExpr(
                "bucket",
                f"folded AS {name}",
                *(f"{column} AS {name}_{column}" for column in _SKETCH_AGGREGATES),
            ),
            name,
        )
        for name in ("name_a", "name_b")
    )
    trigram_args = f"{_trigrams('name_a')}, {_trigrams('name_b')}"
    # Each differing sketch bit implies a trigram that only one name has, which gives an upper bound on similarity.
    # This prunes the many pairs that share only a common word during the join, before they are shuffled or scored.
    hamming_distance_expr = (
        "(bit_count(name_a_low ^ name_b_low) + bit_count(name_a_high ^ name_b_high))"
    )
    upper_bound_expr = f"(name_a_grams + name_b_grams - {hamming_distance_expr}) / (name_a_grams + name_b_grams + {hamming_distance_expr})"
    return (
        tiled_join(side_a, side_b, ["bucket"])
        .filter(f"{upper_bound_expr} >= {double(threshold)} AND name_a < name_b")
        .select("name_a", "name_b")
        .distinct()
        .selectExpr(
            "*",
            f"size(array_intersect({trigram_args})) / size(array_union({trigram_args})) AS similarity",
        )
        .filter(f"similarity >= {double(threshold)}")
    )


def _find_shared_buckets(names: DataFrame) -> DataFrame:
    """Return each name's sketch, LSH `bucket` and bucket size (`names`) per band, excluding singleton buckets."""
    minhash_args = ", ".join(
        f"min(xxhash64(gram, band, {i}))" for i in range(HASHES_PER_BAND)
    )
    buckets = checkpoint(
        # All trigrams of a name stay in the same partition, so the aggregation needs no further shuffle.
        names.repartition(estimate_partition_count(names, BANDS), "folded")
        .selectExpr("folded", f"explode({_trigrams('folded')}) AS gram")
        .selectExpr("folded", "xxhash64(gram) AS gram")
        .selectExpr("*", f"explode(sequence(1, {BANDS})) AS band")
        .groupBy("folded", "band")
        .agg(
            *exprs(
                f"xxhash64(band, {minhash_args}) AS bucket",
                *(
                    f"{agg_expr} AS {name}"
                    for name, agg_expr in _SKETCH_AGGREGATES.items()
                ),
            )
        )
        .drop("band")
    )
    bucket_sizes = checkpoint_for_sizing(
        buckets.groupBy("bucket").agg(*exprs("count(*) AS names")).filter("names > 1")
    )
    return checkpoint(join_lookup_on_keys(buckets, bucket_sizes, ["bucket"], "inner"))


def _split_skewed_buckets(buckets: DataFrame, threshold: float) -> DataFrame:
    """Split buckets skewed by a common word using prefix filtering, without losing any matching pair.

    Two names that meet the threshold must share a trigram that is among each name's rarest within the bucket
    (Bayardo, Ma and Srikant, 2007), so each name is assigned to one sub-bucket per such trigram.
    """
    skewed_buckets = buckets.filter(f"names > {CROWDED_BUCKET}")
    if skewed_buckets.isEmpty():
        return buckets
    trigrams = skewed_buckets.selectExpr(
        "folded",
        *_SKETCH_AGGREGATES,
        "bucket",
        f"explode({_trigrams('folded')}) AS gram",
    )
    sub_buckets = (
        join_lookup_on_keys(
            trigrams, trigrams.groupBy("bucket", "gram").count(), ["bucket", "gram"]
        )
        .selectExpr(
            "*",
            "cume_dist() OVER (PARTITION BY bucket, folded ORDER BY count DESC, gram) AS as_common",
        )
        .filter(f"as_common >= {double(threshold)} AND count > 1")
        .selectExpr("folded", *_SKETCH_AGGREGATES, "xxhash64(bucket, gram) AS bucket")
    )
    return checkpoint(
        buckets.filter(f"names <= {CROWDED_BUCKET}")
        .drop("names")
        .unionByName(sub_buckets)
    )


def find_similar_team_names(teams: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find team pairs whose first listed names, case-folded, have a trigram Jaccard similarity of at least `threshold`.

    The LSH search runs on distinct names. Teams with identical names are always paired, independently of the search.
    """
    team_names = checkpoint(
        deduplicate_teams(teams, "team_name")
        .selectExpr("team_id", f"{casefold('team_name')} AS folded")
        .filter("length(folded) >= 3")
    )
    name_counts = checkpoint(team_names.groupBy("folded").count())
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "folded AS name_a", "folded AS name_b", "1D AS similarity"
    )
    name_pairs = checkpoint(
        find_similar_names(name_counts, threshold).unionByName(exact_matches)
    )
    teams_a, teams_b = (
        team_names.selectExpr(f"folded AS name_{side}", f"team_id AS id_{side}")
        for side in "ab"
    )
    pairs_with_team_a = checkpoint(
        tiled_join(
            JoinSide(teams_a, "id_a"), JoinSide(name_pairs, "name_b"), ["name_a"]
        )
    )
    return (
        tiled_join(
            JoinSide(pairs_with_team_a, "id_a"), JoinSide(teams_b, "id_b"), ["name_b"]
        )
        .filter("name_a != name_b OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS team_a_id",
            "greatest(id_a, id_b) AS team_b_id",
            "similarity",
        )
    )
