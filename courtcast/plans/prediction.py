"""The prediction job: resolve the requested teams, look up their features and apply a model."""

from pyspark.sql import DataFrame, Row, SparkSession

from courtcast.functions.metrics import is_predicted_winner
from courtcast.models.bundles import ACTIVE_MODEL_NAME, get_validated_model
from courtcast.models.scorers import BetterRecordBaseline, CustomScorer, Scorer
from courtcast.operators.prediction import (
    predict_requests,
    explain_rejections,
    filter_to_requested_seasons,
)
from courtcast.operators.team_seasons import FEATURES
from courtcast.plans.features import TEAM_SEASON_FEATURES_SQL, build_team_seasons
from courtcast.plans.names import RESOLVED_NAMES_SQL
from courtcast.schemas import CURRENT_SEASON
from courtcast.sources.catalog import Catalog
from courtcast.sources.local import create_local_dataframe
from courtcast.sources.workspace import checkpoint


def resolve_model(catalog: Catalog, model: Scorer | str = ACTIVE_MODEL_NAME) -> Scorer:
    """Return a scorer unchanged, or load and validate the named model from the catalog's model bundles."""
    return (
        get_validated_model(catalog["model_bundles"], model)
        if isinstance(model, str)
        else model
    )


def run_prediction_job(
    spark: SparkSession,
    data_dir: str,
    requests: DataFrame | None = None,
    model: Scorer | str = ACTIVE_MODEL_NAME,
    default_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Score the given requests, defaulting to the `matchup_requests` table in `data_dir`.

    Features are built from the raw tables for the requested seasons only.
    """
    catalog = Catalog(spark, data_dir)
    scorer = resolve_model(catalog, model)
    teams, games, _ = catalog.tables("teams", "regular_games", "tourney_entries")
    requests = catalog["matchup_requests"] if requests is None else requests
    team_seasons = build_team_seasons(
        catalog, games=filter_to_requested_seasons(games, requests, default_season)
    )
    return predict_requests(requests, teams, team_seasons, scorer, default_season)


def predict_one(
    spark: SparkSession,
    data_dir: str,
    team_a: str | int,
    team_b: str | int,
    season: int = CURRENT_SEASON,
    model: Scorer | str = ACTIVE_MODEL_NAME,
) -> Row:
    """Predict a single matchup from two team names or IDs, using only the given season's games.

    Raises ValueError with the reason if the request is rejected.
    """
    catalog = Catalog(spark, data_dir)
    scorer = resolve_model(catalog, model)
    request = create_local_dataframe(
        spark,
        [(1, season, str(team_a), str(team_b))],
        "request_id bigint, season int, team_a string, team_b string",
    )
    inputs = (
        request,
        catalog["teams"],
        checkpoint(build_team_seasons(catalog, season)),
        scorer,
    )
    prediction = predict_requests(*inputs).first()
    if prediction.status != "ok":
        raise ValueError(explain_rejections(*inputs).first().message)
    return prediction


def predict_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's prediction, or a rejection status, for each request."""
    return run_prediction_job(spark, data_dir)


def explain_refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each rejected request by listing similar team names, teams without games, or missing features."""
    catalog = Catalog(spark, data_dir)
    model = resolve_model(catalog)
    return explain_rejections(
        *catalog.tables("matchup_requests", "teams"),
        checkpoint(build_team_seasons(catalog)),
        model,
    )


def score_with_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests with a custom scorer, using the better-record baseline as an example."""
    model = CustomScorer(BetterRecordBaseline(), BetterRecordBaseline.features)
    return (
        run_prediction_job(spark, data_dir, model=model)
        .filter("status = 'ok'")
        .selectExpr(
            "request_id",
            "season",
            "team_a_id",
            "team_b_id",
            "team_a_probability",
            f"if({is_predicted_winner('team_a_probability')}, team_a_id, team_b_id) AS predicted_winner_id",
        )
    )


def pair_terms_sql(pairs: str) -> str:
    """Build SQL for each stored model's term contributions per distinct (season, lower_id, higher_id) in `pairs`."""
    return f"""
        WITH cells AS (
            UNPIVOT (
                SELECT season, team_id, {", ".join(f"{name}::DOUBLE AS diff_{name}" for name in FEATURES)}
                FROM ({TEAM_SEASON_FEATURES_SQL})
            ) ON COLUMNS('^diff_') INTO NAME feature VALUE x
        ),
        model_terms AS (
            SELECT model_name, intercept, len(terms) AS term_count, unnest(terms, recursive := true),
                   generate_subscripts(terms, 1) AS term_no
            FROM model_bundles
        )
        SELECT p.*, t.*, a.x - b.x AS difference, weight * (difference - center) / spread AS contribution
        FROM (SELECT DISTINCT season, lower_id, higher_id FROM {pairs}) p
        JOIN cells a ON a.season = p.season AND a.team_id = lower_id
        JOIN cells b ON b.season = p.season AND b.team_id = higher_id AND b.feature = a.feature
        JOIN model_terms t ON t.feature = a.feature
    """


def pair_probabilities_sql(pairs: str) -> str:
    """Build SQL for the lower-ID team's win probability `p` under each stored model.

    A model is skipped for any pair that is missing one of its features.
    """
    return f"""
        SELECT model_name, season, lower_id, higher_id, 1 / (1 + exp(-(intercept + sum(contribution)))) AS p
        FROM ({pair_terms_sql(pairs)})
        GROUP BY model_name, season, lower_id, higher_id, intercept, term_count HAVING count(*) = term_count
    """


_RESOLVED_REQUESTS_SQL = f"""
    WITH resolved AS ({RESOLVED_NAMES_SQL})
    SELECT DISTINCT request_id, coalesce(season, {CURRENT_SEASON}) AS season,
           a.team_id AS team_a_id, a.team_name AS team_a_name, b.team_id AS team_b_id, b.team_name AS team_b_name,
           least(a.team_id, b.team_id) AS lower_id, greatest(a.team_id, b.team_id) AS higher_id
    FROM matchup_requests LEFT JOIN resolved a ON a.team_text = team_a LEFT JOIN resolved b ON b.team_text = team_b
"""

PREDICTIONS_SQL = f"""
    WITH asked AS ({_RESOLVED_REQUESTS_SQL}),
    played AS ({TEAM_SEASON_FEATURES_SQL}),
    scored AS (SELECT * FROM ({pair_probabilities_sql("asked")}) WHERE model_name = '{ACTIVE_MODEL_NAME}')
    SELECT request_id, asked.season,
           CASE WHEN team_a_id IS NULL THEN 'unknown_team_a' WHEN team_b_id IS NULL THEN 'unknown_team_b'
                WHEN team_a_id = team_b_id THEN 'same_team' WHEN a.games IS NULL OR b.games IS NULL THEN 'no_season'
                WHEN p IS NULL THEN 'missing_feature' ELSE 'ok' END AS status,
           team_a_id, team_a_name, team_b_id, team_b_name,
           CASE WHEN status = 'ok' THEN if(team_a_id < team_b_id, p, 1 - p) END AS team_a_probability,
           1 - team_a_probability AS team_b_probability,
           CASE WHEN status = 'ok' THEN if(team_a_probability >= 0.5, team_a_name, team_b_name) END AS predicted_winner
    FROM asked LEFT JOIN scored USING (season, lower_id, higher_id)
    LEFT JOIN played a ON a.season = asked.season AND a.team_id = team_a_id
    LEFT JOIN played b ON b.season = asked.season AND b.team_id = team_b_id
"""

BETTER_RECORD_PREDICTIONS_SQL = f"""
    WITH seeded AS (SELECT * FROM ({TEAM_SEASON_FEATURES_SQL}) WHERE seed_number IS NOT NULL)
    SELECT request_id, r.season, team_a_id, team_b_id,
           if((a.win_pct > b.win_pct) = (team_a_id < team_b_id), 0.75, 0.25)::DOUBLE AS team_a_probability,
           if(team_a_probability >= 0.5, team_a_id, team_b_id) AS predicted_winner_id
    FROM ({_RESOLVED_REQUESTS_SQL}) r
    JOIN seeded a ON a.season = r.season AND a.team_id = lower_id
    JOIN seeded b ON b.season = r.season AND b.team_id = higher_id
    WHERE team_a_id != team_b_id
"""
