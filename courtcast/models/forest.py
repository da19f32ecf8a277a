"""A random forest as a challenger to the logistic win model."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from courtcast.functions.sql import quoted
from courtcast.models.backtest import IDENTITY_COLUMNS
from courtcast.models.training import Fold, TrainingTable
from courtcast.operators.matchups import LABEL_COLUMN
from courtcast.operators.tables import union_by_name
from courtcast.scaling.concurrent import map_concurrently
from courtcast.sources.workspace import checkpoint

# Individual games are noisy, so shallow trees with a large minimum leaf size give the best probability estimates.
FOREST_PARAMS = {
    "numTrees": 50,
    "maxDepth": 5,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "onethird",
    "seed": 7,
}
ROWS_PER_PARTITION = 50_000


def forest_predictions(table: TrainingTable, folds: Sequence[Fold]) -> DataFrame:
    """Predict team A's win probability for each fold's test games with a random forest trained on earlier seasons."""
    identity_columns = [name for name in IDENTITY_COLUMNS if name in table.rows.columns]
    # Round off floating-point noise, which depends on summation order and could change a tree split.
    rounded = table.rows.selectExpr(
        *identity_columns,
        *(f"rint({name} * 1e9) AS {name}" for name in map(quoted, table.features)),
    )
    assembled = (
        VectorAssembler(inputCols=table.features, outputCol="features")
        .transform(rounded)
        .select(*identity_columns, "features")
    )

    def predict(fold: Fold) -> DataFrame:
        # The forest's random sampling depends on partitioning, so partitions must depend only on the fold's own rows.
        num_partitions = math.ceil(fold.training_rows / ROWS_PER_PARTITION)
        training_data = checkpoint(
            fold.training(assembled)
            .repartition(num_partitions, *identity_columns)
            .sortWithinPartitions(identity_columns)
        )
        forest = RandomForestClassifier(labelCol=LABEL_COLUMN, **FOREST_PARAMS).fit(
            training_data
        )
        probability = vector_to_array("probability")[1].alias("predicted_probability")
        return forest.transform(fold.test(assembled)).select(
            *identity_columns, probability
        )

    return union_by_name(map_concurrently(assembled.sparkSession, predict, folds))
