"""The resumable end-to-end pipeline, from raw tables to the holdout report."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.models import bundles
from courtcast.models.training import fit_final_model
from courtcast.plans.evaluation import HoldoutReport, write_evaluation
from courtcast.plans.features import FeatureStore, build_features
from courtcast.plans.loading import validate_team_ids
from courtcast.schemas import CURRENT_SEASON
from courtcast.sources.catalog import CORE_TABLES, Catalog
from courtcast.sources.receipts import CompletionMarkers
from courtcast.sources.workspace import create_scratch_dir

STAGES = ("load", "features", "training", "evaluation")


class FullPipeline:
    """A pipeline whose stages share state only through files in `output_dir`, so any process can resume a run."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        holdout_season: int = CURRENT_SEASON,
    ):
        self.spark = spark
        self.holdout_season = holdout_season
        self.catalog = Catalog(spark, data_dir)
        self.features = FeatureStore(spark, f"{output_dir}/features")
        self.model_dir = f"{output_dir}/model"
        self.report = HoldoutReport(spark, f"{output_dir}/report")
        self._receipts = CompletionMarkers(spark, f"{output_dir}/receipts")

    def run(self, through: str = STAGES[-1]) -> list[str]:
        """Run the stages up to and including `through`, and return the names of those executed.

        A stage is skipped if it already completed with the same inputs and season, and its outputs are unchanged.
        """
        stage_funcs = dict(
            zip(STAGES, (self._load, self._build_features, self._train, self._evaluate))
        )
        executed_stages = []
        for stage in STAGES[: STAGES.index(through) + 1]:
            inputs = self._inputs(stage)
            if [stage, inputs, self._outputs(stage)] not in self._receipts:
                stage_funcs[stage]()
                self._receipts.add([stage, inputs, self._outputs(stage)])
                executed_stages.append(stage)
        return executed_stages

    def outcome(self) -> DataFrame:
        """Return a one-row summary of the completed run, read from its report and model."""
        model = bundles.load_model(self.spark, self.model_dir)
        return self.report.summary.read().selectExpr(
            "* EXCEPT (model_trained_through)",
            f"{self.report.quarantine.read().count()}L AS quarantined_games",
            f"{model.training_rows}L AS training_rows",
            "model_trained_through",
        )

    def _inputs(self, stage: str) -> list:
        if stage == "training":
            return self._outputs("features")
        if stage == "evaluation":
            results_version = self.catalog.version("holdout_games")
            return [
                self.holdout_season,
                results_version,
                self._outputs("features"),
                self._outputs("training"),
            ]
        return [self.catalog.version(name) for name in (*CORE_TABLES, "team_features")]

    def _outputs(self, stage: str) -> list:
        tables_by_stage = {
            "load": [self.features.unknown_team_ids],
            "features": self.features.built_tables,
            "training": [bundles.model_table(self.spark, self.model_dir)],
            "evaluation": self.report.tables,
        }
        return [table.contents() for table in tables_by_stage[stage]]

    def _load(self) -> None:
        self.catalog.tables(*CORE_TABLES, "holdout_games")
        validate_team_ids(self.catalog, self.features.unknown_team_ids)

    def _build_features(self) -> None:
        build_features(self.catalog, self.features)

    def _train(self) -> None:
        bundles.save_model(
            self.spark, fit_final_model(self.features.matchups.read()), self.model_dir
        )

    def _evaluate(self) -> None:
        model = bundles.load_model(self.spark, self.model_dir)
        results, teams = self.catalog.tables("holdout_games", "teams")
        write_evaluation(
            results,
            teams,
            self.features.team_seasons.read(),
            model,
            self.report,
            season=self.holdout_season,
        )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    holdout_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Load, build features, train and evaluate, reusing the outputs of completed stages in `output_dir`."""
    pipeline = FullPipeline(spark, data_dir, output_dir, holdout_season)
    pipeline.run()
    return pipeline.outcome()


def full_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run through the feature stage, resume with a new pipeline instance, and return the run summary."""
    output_dir = create_scratch_dir(spark, "run")
    FullPipeline(spark, data_dir, output_dir).run(through="features")
    return run_all_stages(spark, data_dir, output_dir)
