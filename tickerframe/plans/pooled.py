"""Train, save and apply a single random forest pooled across all tickers."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.models.forest import DEFAULT_FOREST, ForestSettings
from tickerframe.models.pooled_forest import (
    fit_pooled_forest,
    get_pooled_importances,
    predict_pooled,
)
from tickerframe.operators.samples import is_training_row, build_next_close_samples
from tickerframe.operators.scoring import mae
from tickerframe.sources.stored_table import store

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = "model_path string, n_samples bigint, train_mae double, importances map<string, double>"
_PREDICTION_SCHEMA = (
    "ticker string, target_date date, origin_date date, actual double, predicted double"
)


@dataclass(frozen=True)
class PooledForest:
    """Training results. ``summary`` is a single row with the model path and training metrics."""

    summary: DataFrame
    predictions: DataFrame


def train_pooled_forest(
    split_df: DataFrame, output: str, settings: ForestSettings = DEFAULT_FOREST
) -> PooledForest:
    """Train on all tickers' training samples and predict their test periods.

    Both result DataFrames are empty if there are no training samples.
    """
    spark = split_df.sparkSession
    samples = store(build_next_close_samples(split_df), f"{output}/samples")
    train_df = samples.filter(is_training_row())
    test_df = samples.filter(~is_training_row())
    if train_df.isEmpty():
        return PooledForest(
            spark.createDataFrame([], _SUMMARY_SCHEMA),
            spark.createDataFrame([], _PREDICTION_SCHEMA),
        )

    model = fit_pooled_forest(samples, settings)
    model_path = f"{output}/model-{uuid.uuid4().hex[:12]}"
    model.save(model_path)

    importances = get_pooled_importances(model)
    summary = predict_pooled(model, train_df).agg(
        F.lit(model_path).alias("model_path"),
        F.count("*").alias("n_samples"),
        mae().alias("train_mae"),
        F.map_from_arrays(
            F.lit(list(importances)), F.lit(list(importances.values()))
        ).alias("importances"),
    )
    summary = store(summary, f"{output}/summary")
    logger.info(
        "Stored %s: %d samples, training MAE %.4f, importances %s", *summary.first()
    )
    return PooledForest(summary, predict_pooled(model, test_df).drop("split_name"))
