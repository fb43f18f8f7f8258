"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.sources.storage import materialize

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Add a k-means ``segment`` column, numbered in ascending order of centroid spend.

    Features are log-transformed and standardized so that a few very large customers do not
    dominate the clustering.
    """
    customers = materialize(customers)
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    stats = customers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", lit(0))

    scaled_features = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    )
    with_features = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(with_features)

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int") - 1
    return model.transform(with_features).select(
        *customers.columns, segment.alias("segment")
    )
