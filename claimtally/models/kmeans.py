"""K-means clustering that selects the best of several initializations.

Error profiles are mostly near zero with a few outliers, so a single run often converges to a poor local optimum.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, broadcast, col, expr, lit

from claimtally.concurrency import run_concurrently

NUM_INITIALIZATIONS = 12
# Lloyd's algorithm always converges, but MLlib requires an iteration limit.
_MAX_ITERATIONS = 2**31 - 1


def assign_clusters(df: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """Cluster the array column ``point``, adding ``cluster_id`` and the ``distance`` to the cluster's centroid.

    Each run uses all points and continues to convergence. The lowest-cost model is selected from those with the most
    non-empty clusters (``k``, unless there are fewer distinct points). ``df`` is scanned repeatedly, so it should be
    materialized.
    """
    if df.isEmpty():
        return df.selectExpr("*", "0 as cluster_id", "0D as distance")
    points = df.withColumn("features", array_to_vector("point"))
    estimators = (
        KMeans(k=k, seed=seed + run, initSteps=k, maxIter=_MAX_ITERATIONS)
        for run in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        df.sparkSession, *(partial(estimator.fit, points) for estimator in estimators)
    )
    best_model = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )

    predictions = best_model.transform(points)
    non_empty_ids = [
        cluster_id
        for cluster_id, size in enumerate(best_model.summary.clusterSizes)
        if size
    ]
    # Safe to broadcast: there are at most k centroids.
    centroids = predictions.groupBy("prediction").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_distance = "aggregate(zip_with(point, mean, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"
    return predictions.join(broadcast(centroids), "prediction").select(
        *df.columns,
        (array_position(lit(non_empty_ids), col("prediction")) - 1)
        .cast("int")
        .alias("cluster_id"),
        expr(f"sqrt({squared_distance})").alias("distance"),
    )
