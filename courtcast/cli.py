"""Command-line interface with one subcommand per job. Folders may be any URI that Spark can access."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from courtcast import plans
from courtcast.models.bundles import ACTIVE_MODEL_NAME, load_model
from courtcast.models.scorers import Scorer
from courtcast.plans import (
    evaluation,
    features,
    full_run,
    loading,
    prediction,
    streams,
    training,
    upkeep,
)
from courtcast.schemas import CURRENT_SEASON, TOURNAMENT_GAMES
from courtcast.session import build_session
from courtcast.sources.catalog import read_table
from courtcast.sources.published import PublishedTable
from courtcast.sources.stored import StoredTable

Options = argparse.Namespace

ARGUMENTS = {
    "--data": {"required": True, "help": "folder of input tables, as Parquet or CSV"},
    "--out": {"required": True, "help": "folder for the job's outputs"},
    "--strict": {
        "action": "store_true",
        "help": "fail on findings instead of reporting them",
    },
    "--rankings": {"action": "store_true", "help": "load the rankings too"},
    "--season": {"type": int, "default": CURRENT_SEASON},
    "--test-seasons": {"type": int, "nargs": "+", "help": "default: the five latest"},
    "--matchups": {
        "help": "Parquet or CSV training table of your own; default: that of the build job"
    },
    "--model": {
        "help": f"folder of a trained model; default: '{ACTIVE_MODEL_NAME}' of the data folder's bundles"
    },
    "--requests": {"required": True, "help": "Parquet or CSV table of requests"},
    "--results": {"required": True, "help": "Parquet or CSV table of held-out results"},
    "--games": {
        "type": int,
        "default": TOURNAMENT_GAMES,
        "help": "games expected per league",
    },
    "--landing": {"required": True, "help": "folder in which Parquet files arrive"},
    "--follow": {
        "action": "store_true",
        "help": "keep running instead of stopping once caught up",
    },
    "team_a": {"help": "team name or id"},
    "team_b": {"help": "team name or id"},
    "stream": {"choices": list(streams.STREAMS)},
    "query": {"help": "name of a ready-made query, as listed in the README"},
}
COMMAND_REGISTRY: dict[Callable[[SparkSession, Options], None], Sequence[str]] = {}


def register_command(*arg_names: str) -> Callable:
    def decorator(handler: Callable) -> Callable:
        COMMAND_REGISTRY[handler] = ("--data", *arg_names)
        return handler

    return decorator


@register_command("--rankings", "--strict")
def check(spark: SparkSession, options: Options) -> None:
    """Load and validate the raw tables, and summarize them."""
    _show_summaries(
        loading.run_setup_check(
            spark,
            options.data,
            include_rankings=options.rankings,
            strict=options.strict,
        )
    )


@register_command("--out")
def profile(spark: SparkSession, options: Options) -> None:
    """Validate and profile the integer columns of the raw tables."""
    profile_table = PublishedTable(spark, f"{options.out}/column_profile", "csv")
    profile_table.replace(loading.run_column_profile(spark, options.data))
    _print_table_locations(profile_table)


@register_command("--out", "--strict")
def build(spark: SparkSession, options: Options) -> None:
    """Build the team-season features and the training matchups."""
    store = features.run_feature_job(
        spark, options.data, f"{options.out}/features", strict=options.strict
    )
    _print_table_locations(store.team_seasons, store.matchups, store.unusable_games)


@register_command("--out", "--test-seasons", "--matchups")
def train(spark: SparkSession, options: Options) -> None:
    """Backtest the win model, then fit and store it."""
    if options.matchups:
        _show_summaries(
            training.train_on_file(
                spark, options.matchups, options.out, options.test_seasons
            )
        )
    else:
        output_dirs = (
            f"{options.out}/{name}" for name in ("features", "model", "report")
        )
        _show_summaries(
            training.run_training_job(
                spark, options.data, *output_dirs, options.test_seasons
            )
        )


@register_command("team_a", "team_b", "--season", "--model")
def predict(spark: SparkSession, options: Options) -> None:
    """Predict one game."""
    result = prediction.predict_one(
        spark,
        options.data,
        options.team_a,
        options.team_b,
        options.season,
        _model(spark, options),
    )
    print(f"{result.team_a_name}: {result.team_a_probability:.1%}")
    print(f"{result.team_b_name}: {result.team_b_probability:.1%}")
    print(f"Pick for {result.season}: {result.predicted_winner}")


@register_command("--requests", "--out", "--season", "--model")
def answer(spark: SparkSession, options: Options) -> None:
    """Run batch prediction on a table of requests."""
    requests_df = read_table(spark, options.requests, "matchup_requests")
    predictions_table = PublishedTable(spark, f"{options.out}/answers")
    predictions_table.replace(
        prediction.run_prediction_job(
            spark, options.data, requests_df, _model(spark, options), options.season
        )
    )
    _print_table_locations(predictions_table)


@register_command("--results", "--out", "--season", "--model", "--games", "--strict")
def evaluate(spark: SparkSession, options: Options) -> None:
    """Evaluate a model on held-out results."""
    eval_report = evaluation.run_evaluation_job(
        spark,
        options.data,
        options.results,
        f"{options.out}/report",
        _model(spark, options),
        options.season,
        expected_games=options.games,
        strict=options.strict,
    )
    _show_summaries(
        eval_report.summary.read(),
        eval_report.round_metrics.read().orderBy("round_order"),
    )
    _print_table_locations(eval_report.predictions, eval_report.quarantine)


@register_command("--out", "--season")
def run(spark: SparkSession, options: Options) -> None:
    """Load, build, train and evaluate, resuming after the last finished stage."""
    _show_summaries(
        full_run.run_all_stages(spark, options.data, options.out, options.season)
    )


@register_command("--out")
def append(spark: SparkSession, options: Options) -> None:
    """Append new games from delivered files to the games table."""
    _print_table_locations(
        upkeep.run_delivery_job(spark, options.data, f"{options.out}/store").games
    )


@register_command("--out")
def correct(spark: SparkSession, options: Options) -> None:
    """Merge corrections into the stored games and refresh their features."""
    store = upkeep.run_refresh_job(spark, options.data, f"{options.out}/store")
    _print_table_locations(store.games, store.team_seasons)


@register_command("stream", "--landing", "--out", "--follow")
def stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the files that have landed since its last run."""
    job = streams.open_stream(
        spark, options.stream, options.data, f"{options.out}/streams/{options.stream}"
    )
    if options.follow:
        job.start(options.landing).awaitTermination()
    else:
        job.catch_up(options.landing)


@register_command("query", "--out")
def report(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and write its result."""
    queries = discover_queries()
    if options.query not in queries:
        raise ValueError(
            f"Unknown query {options.query!r}; choose from {', '.join(sorted(queries))}"
        )
    result_table = PublishedTable(spark, f"{options.out}/{options.query}")
    result_table.replace(queries[options.query](spark, options.data))
    _print_table_locations(result_table)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `courtcast.plans` with the signature `(spark, data_dir)`, keyed by name."""
    modules = (
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _model(spark: SparkSession, options: Options) -> Scorer | str:
    return load_model(spark, options.model) if options.model else ACTIVE_MODEL_NAME


def _show_summaries(*summaries: DataFrame) -> None:
    for summary in summaries:
        summary.show(truncate=False)


def _print_table_locations(*tables: StoredTable) -> None:
    for table in tables:
        print(f"{table.read().count():,} rows in", *table.folders(), sep="\n  ")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for handler, arg_names in COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    options = parser.parse_args(argv)
    try:
        options.action(SparkSession.getActiveSession() or build_session(), options)
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"courtcast: {exc}\n")
