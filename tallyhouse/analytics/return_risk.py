"""Logistic regression model that predicts line item returns."""

from datetime import date
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.analytics import MAX_ITERATIONS
from tallyhouse.models.star import Star
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.operators.joins import skew_join
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.warehouse import Warehouse

# Table that stores the path of the current model.
MODEL_TABLE = "return_risk_model"
# Line items shipped before this date are used for training; those shipped on or after are scored.
SCORING_START_DATE = date(2025, 1, 1)

_FEATURE_COLUMNS = ["discount", "arrival", "ship_mode", "material"]


def build_line_features(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Build one feature row per staged line item, with ``is_returned`` null if unknown."""
    materials = parts.groupBy("part_key").agg(
        expr("min(substring_index(upper(trim(type)), ' ', -1)) AS material")
    )
    return skew_join(lines, materials, "part_key", "left").selectExpr(
        "order_key",
        "line_number",
        "nullif(return_flag, 'unknown') = 'returned' AS is_returned",
        # Negative discounts and discounts of 100% or more are data entry errors.
        "double(if(discount_percentage BETWEEN 0 AND 0.99, discount_percentage, 0)) AS discount",
        "CASE WHEN receipt_date > commit_date THEN 'late'"
        " WHEN receipt_date <= commit_date THEN 'on time' ELSE 'unknown' END AS arrival",
        "upper(trim(ship_mode)) AS ship_mode",
        "material",
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit the model on line items with a known return status.

    Rows with identical features and label are aggregated into one weighted example. This gives the
    same fit with a single pass over the line items, instead of one per optimizer iteration.
    """
    examples = (
        features.where("is_returned IS NOT NULL")
        .groupBy(*_FEATURE_COLUMNS, expr("double(is_returned) AS label"))
        .agg(expr("double(count(*)) AS weight"))
    )
    # A pseudocount of 0.5 per class keeps the fit well defined when one class is missing.
    prior_schema = dict.fromkeys(["label", "weight"], "double")
    prior = create_literal_df(features.sparkSession, [(0, 0.5), (1, 0.5)], prior_schema)
    stages = [
        FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=4096
        ),
        LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=MAX_ITERATIONS),
    ]
    with Scratch(features.sparkSession) as scratch:
        return Pipeline(stages=stages).fit(scratch.save(union_all([examples, prior])))


def save_model(model: PipelineModel, warehouse: Warehouse) -> None:
    """Save the model to a new directory, and only then update the current model pointer."""
    model_path = f"{warehouse.location}/{MODEL_TABLE}/models/{uuid4().hex}"
    model.save(model_path)
    pointer = create_literal_df(warehouse.spark, [(model_path,)], {"folder": "string"})
    warehouse.table(MODEL_TABLE).replace(pointer)


def score(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Predict each line item's ``return_probability`` using the warehouse's current model."""
    model = PipelineModel.load(warehouse.table(MODEL_TABLE).read().first().folder)
    probability = vector_to_array("probability")[1].alias("return_probability")
    return model.transform(features).select(
        "order_key", "line_number", "is_returned", probability
    )


def return_risk_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = SCORING_START_DATE,
) -> DataFrame:
    """Train and save a model on items shipped before the cutoff, then score those shipped since."""
    star = Star.open(spark, source)
    warehouse = Warehouse(spark, target)
    lines = star["stg_line_items"]
    parts = star["stg_parts"]
    ship_date = col("ship_date")
    save_model(
        train(build_line_features(lines.where(ship_date < cutoff), parts)), warehouse
    )
    return score(
        build_line_features(lines.where(ship_date >= cutoff), parts), warehouse
    )
