"""K-fold cross-validation grouped by launch. Rows within a launch are correlated, so a random split inflates scores."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.learning.models import ResidualModel, Settings
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.ordering import with_row_index
from orbitgauge.session import map_concurrently
from orbitgauge.sources.scratch import materialize


def with_launch_folds(
    df: DataFrame, launches_df: DataFrame, num_folds: int
) -> DataFrame:
    """Add ``fold`` by assigning the launches present in ``df`` round-robin in ``launch_position`` order."""
    matched_launches_df = launches_df.join(
        df.select("launch_id").distinct(), "launch_id"
    )
    folds_df = with_row_index(matched_launches_df, ["launch_position"]).selectExpr(
        "launch_id", f"int(row_index % {num_folds}) AS fold"
    )
    return materialize(LookupTable(folds_df).join(df, ["launch_id"], spread_by="epoch"))


def predict_out_of_fold(
    df: DataFrame, num_folds: int, labels: Sequence[str], settings: Settings
) -> DataFrame:
    """Add ``predicted`` and ``baseline_length``, both fitted only on the other folds; null if those are empty."""

    def predict_fold(fold: int) -> DataFrame:
        validation_df = df.filter(F.col("fold") == fold)
        train_df = df.filter(F.col("fold") != fold)
        baseline = train_df.agg(F.avg("overallcovariance")).first()[0]
        if baseline is None or validation_df.isEmpty():
            predictions_df = validation_df.withColumn(
                "predicted", F.lit(None).cast("array<double>")
            )
        else:
            predictions_df = ResidualModel.fit(train_df, labels, settings).predict(
                validation_df
            )
        return predictions_df.withColumn(
            "baseline_length", F.lit(baseline).cast("double")
        )

    return materialize(
        reduce(
            DataFrame.union,
            map_concurrently(df.sparkSession, predict_fold, range(num_folds)),
        )
    )
