"""Customer tier migration and k-means segmentation based on order history."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, expr, lit

from tallyhouse.analytics import MAX_ITERATIONS
from tallyhouse.models.star import Star
from tallyhouse.sources.reader import Sources
from tallyhouse.storage.scratch import Scratch
from tallyhouse.timeline import EXTRACTED_ON, LAST_LOAD

NUM_SEGMENTS = 5

_FEATURES = (
    "ln(1 + recency_days)",
    "ln(order_count)",
    "ln(1 + greatest(double(total_value), 0))",
)


def tier_migration(
    spark: SparkSession, source: str, last_load: int = LAST_LOAD
) -> DataFrame:
    """Return customers whose tier after the incremental loads differs from the initial extract."""
    sources = Sources(spark, source)
    old_df = Star(sources)["int_customer_tier"].toDF(
        "customer_key", "old_value", "old_tier"
    )
    new_df = Star(sources.after_load(last_load))["int_customer_tier"]
    return (
        old_df.join(
            new_df.toDF("customer_key", "new_value", "new_tier"), "customer_key", "full"
        )
        .where("old_tier IS DISTINCT FROM new_tier")
        .selectExpr("customer_key", "old_tier", "new_tier", "old_value", "new_value")
    )


def compute_customer_rfm(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer, ignoring undated orders."""
    return (
        orders.where("customer_key IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_key")
        .agg(
            expr(
                f"greatest(datediff(DATE '{as_of}', max(order_date)), 0) AS recency_days"
            ),
            expr("count(*) AS order_count"),
            expr("CAST(coalesce(sum(total_price), 0) AS decimal(24,2)) AS total_value"),
        )
    )


def with_segments(rfm_df: DataFrame) -> DataFrame:
    """Add the k-means ``segment`` of each customer. Segment 1 has the highest monetary value."""
    with Scratch(rfm_df.sparkSession) as scratch:
        checkpointed_df = scratch.save(rfm_df)
        features = _standardize_features(checkpointed_df)
        if not features:
            return rfm_df.withColumn("segment", lit(1))
        vector = array_to_vector(array(*features))
        # The block solver fails when there are fewer distinct customers than segments.
        kmeans = KMeans(k=NUM_SEGMENTS, solver="row", maxIter=MAX_ITERATIONS, seed=1)
        model = kmeans.fit(checkpointed_df.select(vector.alias("features")))

    center_values = [center[-1] for center in model.clusterCenters()]
    ranked_ids = sorted(
        range(len(center_values)), key=lambda cluster: -center_values[cluster]
    )
    segment = (
        array_position(lit(ranked_ids), col("prediction")).cast("int").alias("segment")
    )
    return model.transform(rfm_df.withColumn("features", vector)).select(
        *rfm_df.columns, segment
    )


def _standardize_features(rfm_df: DataFrame) -> list[Column]:
    """Return a z-score column per feature (0 if constant), or an empty list for empty input."""
    stats = rfm_df.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in _FEATURES)
    ).first()
    return [
        (expr(feature) - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, stats, strict=True)
        if mean is not None
    ]


def customer_segments(
    spark: SparkSession, source: str, as_of: date = EXTRACTED_ON
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return with_segments(
        compute_customer_rfm(Star.open(spark, source)["stg_orders"], as_of)
    )
