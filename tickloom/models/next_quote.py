"""Market-wide linear models that predict a symbol's next quote from gold-layer features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import log_return
from tickloom.models.examples import (
    FEATURES,
    Evaluation,
    evaluate,
    filter_split,
    build_next_quote_examples,
)

# Keeps the log loss finite where a probability has rounded to 0 or 1.
_LOG_LOSS_EPSILON = 1e-15


def next_return_regression(quotes: DataFrame, folder: str) -> Evaluation:
    """Predict the next log return by least squares and save the model to a new ``folder``."""
    target = F.col("target")
    examples = build_next_quote_examples(quotes).withColumn(
        "target", log_return(F.col("future_close"), F.col("close"))
    )
    if filter_split(examples, "train").isEmpty():
        scored = examples.withColumn("prediction", F.lit(None).cast("double"))
    else:
        regression = LinearRegression(labelCol="target", solver="normal")
        scored = _fit_and_save(regression, examples, folder).transform(examples)
    return evaluate(
        scored.select("symbol", "event_time", "split", "target", "prediction"),
        folder,
        test_rows=F.count("*"),
        rmse=F.sqrt(F.avg((target - F.col("prediction")) ** 2)),
        rmse_of_zero=F.sqrt(F.avg(target**2)),
    )


def direction_classifier(quotes: DataFrame, folder: str) -> Evaluation:
    """Predict whether the next price is higher and save the model to a new ``folder``."""
    examples = (
        build_next_quote_examples(quotes)
        .withColumn("went_up", F.col("future_close") > F.col("close"))
        .withColumn("label", F.col("went_up").cast("double"))
    )
    base_rate = filter_split(examples, "train").agg(F.avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        scored = examples.withColumn("up_probability", F.lit(None).cast("double"))
    else:
        model = _fit_and_save(
            LogisticRegression(family="binomial", tol=1e-5), examples, folder
        )
        scored = model.transform(examples).withColumn(
            "up_probability", vector_to_array("probability")[1]
        )
    return evaluate(
        scored.select("symbol", "event_time", "split", "went_up", "up_probability"),
        folder,
        test_rows=F.count("*"),
        log_loss=_log_loss(F.col("up_probability")),
        log_loss_of_base_rate=_log_loss(F.lit(base_rate).cast("double")),
    )


def load_model(folder: str) -> PipelineModel:
    """Load the saved scaler and model pipeline, which scores any DataFrame with ``FEATURES``."""
    return PipelineModel.load(f"{folder}/model")


def _fit_and_save(
    estimator: Predictor, examples: DataFrame, folder: str
) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        estimator,
    ]
    Pipeline(stages=stages).fit(filter_split(examples, "train")).save(f"{folder}/model")
    return load_model(folder)


def _log_loss(up_probability: Column) -> Column:
    likelihood = F.when(F.col("went_up"), up_probability).otherwise(1 - up_probability)
    return -F.avg(F.ln(likelihood + _LOG_LOSS_EPSILON))
