"""Step classification from combined trainer and phone readings, or from phone readings alone.

Both models are logistic regressions. Their only phone feature is the acceleration magnitude, which does
not depend on the phone's orientation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, rint, when

from stridelake.functions.sensors import AXES, has_finite_axes, has_valid_distance
from stridelake.operators.joins import join_readings
from stridelake.operators.rows import present
from stridelake.plans.zones import trusted_motion
from stridelake.sources import files
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialize, materialized

READING_KEYS = ["user_", "timestamp_"]

# Features are SQL expressions saved with the model. They are capped to limit the influence of outliers (impacts,
# an empty room), and rounded to the sensors' precision to bound their cardinality.
PHONE_FEATURES = {
    "intensity": "rint(least(sqrt(x * x + y * y + z * z), 16) * 100) / 100"
}
TRAINER_FEATURES = {"clearance": "least(distancefromobject, 600)"}


def _join_labels(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the annotated readings, with `label` set to 1 if any annotation marks a step and 0 otherwise."""
    resolved_labels = (
        labels.filter(col("isstep").isin(0, 1))
        .groupBy(*READING_KEYS)
        .agg(F.max("isstep").alias("label"))
    )
    # Materialize first: Spark splits a skewed join only if no aggregate feeds it directly.
    return join_readings(readings, materialize(resolved_labels), READING_KEYS)


def train_step_model(
    lake: Lake,
    readings: DataFrame,
    labels: DataFrame,
    features: Mapping[str, str],
    cutoff: int,
) -> str | None:
    """Fit a model to the labelled readings before `cutoff`, save it to the lake and return its path.

    Returns None unless the training data contains both classes. The readings are scanned once and counted per
    combination of feature values; the fit iterates over those counts, using balanced class weights.
    """
    is_training = col("timestamp_") < cutoff
    columns = ", ".join(f"{sql} AS {name}" for name, sql in features.items())
    featurizer = SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
    examples = featurizer.transform(
        _join_labels(readings.filter(is_training), labels.filter(is_training))
    )
    with materialized(examples.groupBy(*features, "label").count()) as counts:
        class_sizes = dict(counts.groupBy("label").agg(F.sum("count")).collect())
        if len(class_sizes) < 2:
            return None
        class_fraction = when(col("label") == 1, class_sizes[1]).otherwise(
            class_sizes[0]
        ) / sum(class_sizes.values())
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LogisticRegression(weightCol="weight", regParam=1e-4),
        ]
        fitted = Pipeline(stages=stages).fit(
            counts.withColumn("weight", col("count") / class_fraction)
        )
    path = files.new_folder_path(lake.path("_models"), "steps")
    PipelineModel([featurizer, *fitted.stages]).write().session(lake.spark).save(path)
    return path


def load_step_model(spark: SparkSession, path: str | None) -> PipelineModel | None:
    """Load the model saved by `train_step_model`, or return None if no model was trained."""
    return None if path is None else PipelineModel.read().session(spark).load(path)


def score_steps(readings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `step_probability` and `predicted_step`. Both are 0 if `model` is None.

    The model's weights are applied as a single column expression to avoid building a vector for every reading.
    """
    if model is None:
        scored = readings.withColumn("step_probability", lit(0.0))
    else:
        featurizer, assembler, regression = model.stages
        weights = zip(
            assembler.getInputCols(), regression.coefficients.toArray().tolist()
        )
        log_odds = sum(
            (col(name) * weight for name, weight in weights), lit(regression.intercept)
        )
        # Round off the last digits, which vary with the order in which task results were summed during training.
        probability = rint(1e6 / (1 + exp(-log_odds))) / 1e6
        scored = featurizer.transform(readings).select(
            *readings.columns, probability.alias("step_probability")
        )
    return scored.withColumn(
        "predicted_step", (col("step_probability") >= 0.5).cast("int")
    )


def recall_by_class(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the example count and recall for each `label` in the scored readings."""
    is_correct = (col("predicted_step") == col("label")).cast("int")
    by_label = _join_labels(scored, labels).groupBy("label")
    return by_label.agg(count("*").alias("examples"), avg(is_correct).alias("recall"))


def filter_scorable_motion(motion: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the trusted phone readings that have a timestamp and three finite axes."""
    return trusted_motion(
        motion.filter(present("timestamp_") & has_finite_axes()), customers
    )


def classify_later_steps(
    lake: Lake, matches: DataFrame, labels: DataFrame, cutoff: int
) -> DataFrame:
    """Train on the distinct, valid matches before `cutoff`, and score the rest with the saved model.

    The scores are saved as step_predictions and their recall on the held-out labels as step_recall.
    If no model can be trained, no rows are scored.
    """
    column_mapping = {
        "accelerometer_user": "user_",
        "accelerometer_timestamp": "timestamp_",
    }
    examples = (
        matches.filter(has_valid_distance() & has_finite_axes())
        .withColumnsRenamed(column_mapping)
        .select(*READING_KEYS, "distancefromobject", *AXES)
        .distinct()
    )
    path = train_step_model(
        lake, examples, labels, PHONE_FEATURES | TRAINER_FEATURES, cutoff
    )
    is_held_out = col("timestamp_") >= cutoff
    held_out = examples.filter(is_held_out & lit(path is not None))
    predictions = lake.save(
        "step_predictions", score_steps(held_out, load_step_model(lake.spark, path))
    )
    lake.save("step_recall", recall_by_class(predictions, labels.filter(is_held_out)))
    return predictions
