"""K-means clustering, as an alternative to rule-based segmentation."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.rfm import build_rfm_profiles
from tillroll.learning.regression import log_scale
from tillroll.model import Model
from tillroll.sources.scratch import materialize_with_metrics


def with_clusters(
    df: DataFrame,
    features: Sequence[Column],
    output_col: str,
    num_clusters: int,
    seed: int,
) -> DataFrame:
    """Fit k-means on ``features`` and add each row's 1-based cluster ID as ``output_col``."""
    if df.isEmpty():
        return df.withColumn(output_col, F.lit(1).cast("long"))
    features_df = df.withColumn("_point", array_to_vector(F.array(*features)))
    # The block solver can fail when there are fewer distinct points than clusters.
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol=output_col,
        k=num_clusters,
        seed=seed,
        maxIter=40,
        tol=0.005,
        solver="row",
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .withColumn(output_col, F.col(output_col).cast("long") + 1)
        .drop("_point")
    )


def customer_clusters(model: Model, num_clusters: int = 5, seed: int = 42) -> DataFrame:
    """Cluster customers by log-transformed, standardized recency, frequency and monetary value."""
    rfm_columns = ("days_since_last_order", "frequency", "monetary")
    customers, stats = materialize_with_metrics(
        build_rfm_profiles(model).select("customer_id", *rfm_columns),
        **{f"{name}_mean": F.avg(log_scale(name)) for name in rfm_columns},
        **{f"{name}_spread": F.stddev_pop(log_scale(name)) for name in rfm_columns},
    )
    features = [
        (
            (log_scale(name) - stats[f"{name}_mean"]) / stddev
            if (stddev := stats[f"{name}_spread"])
            else F.lit(0.0)
        )
        for name in rfm_columns
    ]
    return with_clusters(customers, features, "cluster_id", num_clusters, seed)
