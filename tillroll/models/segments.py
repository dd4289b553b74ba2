"""Customer segmentation using k-means on recency, order count and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.customers import rfm_metrics

_RFM_COLUMNS = ("recency_days", "total_orders", "total_spent")


def segment_customers(
    clean: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each known customer a ``segment``, numbered from 0 by ascending centroid spend.

    Features are log-transformed and standardised so that neither their scale nor a single
    outlier dominates the clustering.
    """
    customers = rfm_metrics(clean)
    features = _standardised_log_features(customers)
    if not features:
        return customers.withColumn("segment", F.lit(0))

    train_df = customers.withColumn("features", array_to_vector(F.array(*features)))
    model = KMeans(k=num_segments, seed=seed, tol=0.01, maxIter=50).fit(train_df)
    centroid_spends = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(train_df).select(
        *customers.columns, segment.cast("int").alias("segment")
    )


def _standardised_log_features(customers: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed RFM metric, skipping constant metrics."""
    log_cols = [F.log1p(metric) for metric in _RFM_COLUMNS]
    stats = (
        F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
        for col in log_cols
    )
    return [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(
            log_cols, customers.agg(*stats).first()
        )
        if has_variance
    ]
