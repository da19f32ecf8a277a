"""Model diagnostics: comparison, calibration, feature contributions and confidence intervals."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.metrics import per_game_metric_exprs, logistic
from courtcast.functions.sql import double, exprs, string, uniform
from courtcast.models.scorers import WinModel
from courtcast.operators.matchups import DIFF_PREFIX, feature_value
from courtcast.scaling.lookup import TEAM_PAIR_PREFIXES, join_lookup
from courtcast.scaling.ordered import sum_before
from courtcast.schemas import TEAM_SEASON_KEY
from courtcast.sources.local import create_local_dataframe
from courtcast.sources.workspace import checkpoint

# Poisson(1) CDF, P(X <= k), truncated where the tail probability falls below double precision.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))


def compare_models(
    games: DataFrame, team_seasons: DataFrame, models: Mapping[str, WinModel]
) -> DataFrame:
    """Compute each model's accuracy, log loss, Brier score and AUC on the labeled games it has features for."""
    model_names = create_local_dataframe(
        games.sparkSession, [(name,) for name in models], "model_name string"
    )
    metric_exprs = per_game_metric_exprs()
    # Pre-aggregate games by probability. Probabilities equal to nine decimal places count as ties for AUC.
    totals_by_probability = (
        _score_with_models(games, team_seasons, models)
        .groupBy("model_name", *exprs("round(predicted_probability, 9) AS level"))
        .agg(
            *exprs(
                "count(*) AS games",
                "sum(team_a_win) AS wins",
                *(f"sum({expr}) AS {name}" for name, expr in metric_exprs.items()),
            )
        )
        .selectExpr("*", "games - wins AS losses")
    )
    metrics = (
        sum_before(
            totals_by_probability,
            ["model_name"],
            "level",
            "losses",
            chunk="floor(level * 1000)",
        )
        .groupBy("model_name")
        .agg(
            *exprs(
                "sum(games) AS games",
                "bigint(sum(accuracy)) AS correct",
                *(f"sum({name}) / sum(games) AS {name}" for name in metric_exprs),
                "try_divide(sum(wins * (sum_before + losses / 2)), double(sum(wins)) * sum(losses)) AS auc",
            )
        )
    )
    return model_names.join(metrics, "model_name", "left").fillna(
        {"games": 0, "correct": 0}
    )


def _score_with_models(
    games: DataFrame, team_seasons: DataFrame, models: Mapping[str, WinModel]
) -> DataFrame:
    """Return one row per scorable (game, model) pair. All models share a single lookup per team."""
    if not models:
        return create_local_dataframe(
            games.sparkSession,
            [],
            "team_a_win int, model_name string, predicted_probability double",
        )
    profiles = team_seasons.selectExpr(
        *TEAM_SEASON_KEY,
        *(
            f"{model.team_profile()} AS profile_{i}"
            for i, model in enumerate(models.values())
        ),
    )
    probability_by_model = F.map_from_arrays(
        F.lit(list(models)),
        F.array(
            *(
                model.probability(f"a_profile_{i}", f"b_profile_{i}")
                for i, model in enumerate(models.values())
            )
        ),
    )
    return (
        join_lookup(games, profiles, TEAM_PAIR_PREFIXES, within=["season"])
        .select(
            "team_a_win",
            F.explode(probability_by_model).alias(
                "model_name", "predicted_probability"
            ),
        )
        .filter("predicted_probability IS NOT NULL")
    )


def find_prediction_changes(
    before: DataFrame, after: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return holdout games whose probability changed by more than `tolerance` or that only one evaluation scored."""

    def select_with_suffix(predictions: DataFrame, suffix: str) -> DataFrame:
        return predictions.selectExpr(
            *join_keys,
            f"predicted_probability AS probability_{suffix}",
            f"predicted_winner_id AS winner_id_{suffix}",
        )

    join_keys = ["line_no", "team_a_id", "team_b_id", "actual_winner_id"]
    return (
        select_with_suffix(before, "before")
        .join(select_with_suffix(after, "after"), join_keys, "full")
        .filter(
            f"(abs(probability_after - probability_before) <= {double(tolerance)}) IS NOT TRUE"
        )
        .selectExpr("*", "NOT winner_id_before <=> winner_id_after AS pick_changed")
    )


def _bin_predictions(
    predictions: DataFrame, num_bins: int, bin_column: str
) -> DataFrame:
    return predictions.groupBy(
        *exprs(
            f"int(least(floor({num_bins} * predicted_probability), {num_bins - 1})) AS {bin_column}"
        )
    ).agg(
        *exprs(
            "count(*) AS games",
            "sum(team_a_win) AS team_a_wins",
            "avg(predicted_probability) AS mean_probability",
        )
    )


def calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed win rates in equal-width probability bins, including empty bins."""
    all_bins = create_local_dataframe(
        predictions.sparkSession,
        [(bin_no,) for bin_no in range(num_bins)],
        "bin_no int",
    )
    return (
        all_bins.join(
            _bin_predictions(predictions, num_bins, "bin_no"), "bin_no", "left"
        )
        .selectExpr("*", "team_a_wins / games AS observed_rate")
        .selectExpr(
            "*",
            "sum(games * abs(observed_rate - mean_probability)) OVER () / sum(games) OVER () AS calibration_error",
        )
        .fillna({"games": 0, "team_a_wins": 0})
    )


def fit_isotonic_calibration(
    matchups: DataFrame, model: WinModel, num_buckets: int = 1000
) -> DataFrame:
    """Fit a non-decreasing least-squares mapping from predicted probability buckets to observed win rates."""
    scored = matchups.selectExpr(
        "team_a_win", f"{logistic(model.log_odds())} AS predicted_probability"
    )
    win_rates = checkpoint(
        _bin_predictions(scored, num_buckets, "bucket_no").selectExpr(
            "*", "double(bucket_no) AS position", "team_a_wins / games AS rate"
        )
    )
    regression = IsotonicRegression(
        featuresCol="position",
        labelCol="rate",
        weightCol="games",
        predictionCol="calibrated_probability",
    )
    return regression.fit(win_rates).transform(win_rates).drop("position", "rate")


def get_top_contributions(
    predictions: DataFrame, team_seasons: DataFrame, model: WinModel, count: int = 3
) -> DataFrame:
    """Return each game's top `count` terms by absolute log-odds contribution, with the team each one favors."""
    value_exprs = ", ".join(
        feature_value(name.removeprefix(DIFF_PREFIX)) for name in model.features
    )
    profiles = team_seasons.selectExpr(
        *TEAM_SEASON_KEY, f"array({value_exprs}) AS profile"
    )
    feature_names = f"array({', '.join(map(string, model.features))})"
    centers, spreads, weights = (
        f"array({', '.join(double(getattr(term, field)) for term in model.terms)})"
        for field in ("center", "spread", "weight")
    )
    return (
        join_lookup(
            predictions.select("line_no", "season", "team_a_id", "team_b_id"),
            profiles,
            TEAM_PAIR_PREFIXES,
            within=["season"],
        )
        .selectExpr(
            "*", "zip_with(a_profile, b_profile, (a, b) -> a - b) AS differences"
        )
        .selectExpr(
            "*",
            f"transform(differences, (d, i) -> {weights}[i] * (d - {centers}[i]) / {spreads}[i]) AS parts",
        )
        .selectExpr(
            "*",
            "sort_array(transform(parts, (part, i) -> struct(-abs(part), i AS term))).term AS ranked",
        )
        .selectExpr("*", f"posexplode(slice(ranked, 1, {int(count)})) AS (place, term)")
        .selectExpr(
            "line_no",
            "place + 1 AS reason_no",
            f"{feature_names}[term] AS feature",
            "differences[term] AS difference",
            "parts[term] AS contribution",
            "CASE WHEN parts[term] > 0 THEN team_a_id WHEN parts[term] < 0 THEN team_b_id END AS favors_team_id",
        )
    )


def compute_bootstrap_intervals(
    predictions: DataFrame, num_resamples: int = 1000, confidence: float = 0.95
) -> DataFrame:
    """Compute percentile bootstrap confidence intervals for accuracy, log loss and Brier score.

    Each game gets a Poisson(1) weight per resample, derived from a hash of its line number. This needs no
    global count, gives deterministic bounds, and shuffles only one row per task and resample.
    Resample 0 gives every game a weight of 1 and yields the point estimate.
    """
    metric_exprs = per_game_metric_exprs()
    poisson_cases = " ".join(
        f"WHEN draw < {double(cumulative_probability)} THEN {k}"
        for k, cumulative_probability in enumerate(_POISSON_CDF)
    )
    resample_means = (
        predictions.selectExpr(
            "line_no", *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
        )
        .selectExpr("*", f"explode(sequence(0, {int(num_resamples)})) AS resample")
        .selectExpr("*", f"{uniform('line_no', 'resample')} AS draw")
        .selectExpr(
            "*",
            f"CASE WHEN resample = 0 THEN 1 {poisson_cases} ELSE {len(_POISSON_CDF)} END AS copies",
        )
        .groupBy("resample")
        .agg(
            *exprs(
                "count(*) AS games",
                *(
                    f"try_divide(sum(copies * {name}), sum(copies)) AS {name}"
                    for name in metric_exprs
                ),
            )
        )
    )
    tail_probability = (1 - confidence) / 2

    def build_interval_expr(name: str) -> str:
        return f"""struct(
            {string(name)} AS metric,
            coalesce(max(games), 0) AS games,
            max({name}) FILTER (WHERE resample = 0) AS estimate,
            percentile({name}, {double(tail_probability)}) FILTER (WHERE resample > 0) AS lower_bound,
            percentile({name}, {double(1 - tail_probability)}) FILTER (WHERE resample > 0) AS upper_bound
        )"""

    return resample_means.selectExpr(
        f"array({', '.join(map(build_interval_expr, metric_exprs))}) AS intervals"
    ).selectExpr("inline(intervals)")
