"""Win model persistence. Each bundle is one row with a model's terms and the metadata needed for prediction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from courtcast.functions.sql import first_matching_label, string
from courtcast.models.scorers import Term, WinModel
from courtcast.operators.matchups import DIFF_PREFIX
from courtcast.operators.team_seasons import FEATURES
from courtcast.schemas import CURRENT_SEASON, TABLES, require_columns
from courtcast.sources.local import create_local_dataframe
from courtcast.sources.published import PublishedTable

ACTIVE_MODEL_NAME = "baseline"
BUNDLE_TABLE = TABLES["model_bundles"]


def with_validation_status(
    bundles: DataFrame,
    holdout_season: int = CURRENT_SEASON,
    known_features: Sequence[str] | None = FEATURES,
) -> DataFrame:
    """Validate each bundle, adding `status`, `term_count`, `unknown_features` and `holdout_safe`.

    Pass `known_features=None` to accept any feature.
    """
    require_columns(bundles, BUNDLE_TABLE.required, "model_bundles")

    def is_finite(expr: str) -> str:
        return f"coalesce(abs({expr}) < double('inf'), false)"

    valid_term_expr = " AND ".join(
        [
            "t.feature IS NOT NULL",
            *(is_finite(f"t.{field}") for field in ("center", "spread", "weight")),
            "t.spread > 0",
        ]
    )
    known_features_expr = (
        f"array({', '.join(string(DIFF_PREFIX + name) for name in known_features)})"
        if known_features
        else "terms.feature"
    )
    unknown_features_expr = (
        f"array_except(array_compact(terms.feature), {known_features_expr})"
    )
    status_expr = first_matching_label(
        {
            "missing_metadata": "trained_through_season IS NULL OR intercept IS NULL OR term_count = 0",
            "bad_term": f"NOT ({is_finite('intercept')} AND forall(terms, t -> {valid_term_expr}))",
            "unknown_feature": "size(unknown_features) > 0",
        },
        "ok",
    )
    return bundles.selectExpr(
        "*",
        "coalesce(array_size(terms), 0) AS term_count",
        f"coalesce(sort_array({unknown_features_expr}), array()) AS unknown_features",
        f"{status_expr} AS status",
        f"status = 'ok' AND trained_through_season < {int(holdout_season)} AS holdout_safe",
    )


def model_from_row(bundle: Row) -> WinModel:
    fields = bundle.asDict()
    return WinModel(
        intercept=bundle.intercept,
        terms=tuple(
            Term(term.feature, term.center, term.spread, term.weight)
            for term in bundle.terms
        ),
        trained_through_season=bundle.trained_through_season,
        training_rows=fields.get("training_rows"),
        target_column=fields.get("target_column"),
    )


def get_validated_model(
    bundles: DataFrame,
    name: str = ACTIVE_MODEL_NAME,
    known_features: Sequence[str] | None = FEATURES,
) -> WinModel:
    """Return the named model from a bundle table. Raises ValueError if it is missing or invalid."""
    bundle = (
        with_validation_status(bundles, known_features=known_features)
        .filter(f"model_name = {string(name)}")
        .first()
    )
    if bundle is None:
        raise ValueError(f"There is no stored model named {name!r}")
    if bundle.status != "ok":
        raise ValueError(
            f"Stored model {name!r} cannot be used: {' '.join([bundle.status, *bundle.unknown_features])}"
        )
    return model_from_row(bundle)


def model_table(spark: SparkSession, path: str) -> PublishedTable:
    return PublishedTable(spark, path, "json")


def model_to_row(model: WinModel, name: str) -> tuple:
    """Serialize a model to a bundle table row."""
    terms = [term._asdict() for term in model.terms]
    return (
        name,
        model.trained_through_season,
        model.training_rows,
        model.target_column,
        model.intercept,
        terms,
    )


def save_model(
    spark: SparkSession, model: WinModel, path: str, name: str = ACTIVE_MODEL_NAME
) -> None:
    """Save a model as JSON, overwriting any existing model at `path`."""
    model_table(spark, path).replace(
        create_local_dataframe(spark, [model_to_row(model, name)], BUNDLE_TABLE.ddl)
    )


def load_model(
    spark: SparkSession, path: str, name: str = ACTIVE_MODEL_NAME
) -> WinModel:
    """Load a model written by `save_model`. Fails if the model or its metadata is missing.

    A trained model may use additional features, so feature availability is checked at scoring time instead.
    """
    return get_validated_model(
        model_table(spark, path).read(), name, known_features=None
    )


def explode_terms(bundles: DataFrame) -> DataFrame:
    """Return one row per term, with a 1-based `feature_no` and the model's metadata."""
    metadata_columns = (
        "intercept",
        "training_rows",
        "trained_through_season",
        "target_column",
    )
    return bundles.selectExpr(
        "posexplode(terms) AS (place, term)", *metadata_columns
    ).selectExpr(
        "term.feature",
        "place + 1 AS feature_no",
        "term.center",
        "term.spread",
        "term.weight",
        *metadata_columns,
    )
