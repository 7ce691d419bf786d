"""Train a model on earlier seasons, save it, and evaluate it on held-out later seasons."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldhouse.sources.files import Folder

logger = logging.getLogger(__name__)

FIRST_HELD_OUT_SEASON = 2023


def build_classifier() -> LogisticRegression:
    return LogisticRegression(family="binomial", regParam=0.001, tol=1e-8)


def positive_probability() -> Column:
    """Return the probability of label 1 predicted by a :func:`build_classifier` model."""
    return vector_to_array(col("probability"))[1]


def fit_and_save(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    model_dir: str,
) -> PipelineModel:
    """Fit a pipeline on the feature columns and save it for :func:`load_model`."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(training_df)
    model.save(f"{model_dir}/model")
    return model


def load_model(model_dir: str) -> PipelineModel:
    """Load a saved model, which can score any DataFrame that has its feature columns.

    Unlike a freshly fitted model, a loaded one holds no reference to the session. Spark 4.1 cannot
    serialize the session for a task once any job in it has observed metrics.
    """
    return PipelineModel.load(f"{model_dir}/model")


def predict_held_out(
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    model_dir: str,
    first_held_out_season: int,
    neutral_labels: Sequence[float] = (0.0, 1.0),
) -> DataFrame:
    """Split the examples by ``year``, train to predict ``label``, and score the held-out rows.

    One synthetic example with all-zero features per neutral label acts as a weak prior. It keeps
    the fit well defined when the training seasons are empty or have no variation.
    """
    is_held_out = col("year") >= first_held_out_season
    labels_sql = ", ".join(f"{label}D" for label in neutral_labels)
    zero_features_sql = ", ".join(f"0D AS {name}" for name in feature_cols)
    prior_df = examples_df.sparkSession.sql(
        f"SELECT {zero_features_sql}, explode(array({labels_sql})) AS label"
    )
    training_df = (
        examples_df.filter(~is_held_out)
        .select(*feature_cols, "label")
        .unionByName(prior_df)
    )
    fit_and_save(training_df, feature_cols, estimator, model_dir)
    return load_model(model_dir).transform(examples_df.filter(is_held_out))


def report_model_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, object]
) -> None:
    """Log a model's evaluation metrics and write them to ``quality.json`` in ``model_dir``."""
    logger.info("Quality of the model in %s: %s", model_dir, metrics)
    Folder(spark, model_dir).write_text("quality.json", json.dumps(metrics, indent=1))
