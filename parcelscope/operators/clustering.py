"""K-means clustering on standardised columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.scaling import ScalingStats
from parcelscope.sources.scratch import checkpoint

SEED = 42
MAX_ITERATIONS = 100
# K-means has converged once no centroid moves more than this many standard deviations.
TOLERANCE = 0.005
# A poor initialisation can leave a cluster empty, so retry with a new seed and more initialisation steps.
MAX_ATTEMPTS = 5


def assign_clusters(
    df: DataFrame, columns: Sequence[str], num_clusters: int, output_col: str
) -> DataFrame:
    """Add a cluster ID, numbered from 1 in ascending order of the centroids' coordinate sums.

    With fewer than ``num_clusters`` distinct points, each point forms its own cluster. Clusters are never
    empty: a ``RuntimeError`` is raised if every attempt produces an empty cluster.
    """
    df = checkpoint(df)
    num_clusters = df.select(*columns).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return df.withColumn(output_col, F.lit(1))

    scaled_cols = ScalingStats.fit(df, columns).columns().values()
    points_df = df.withColumn("point", array_to_vector(F.array(*scaled_cols)))
    kmeans = KMeans(
        featuresCol="point",
        predictionCol=output_col,
        k=num_clusters,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    for attempt in range(MAX_ATTEMPTS):
        model = kmeans.setSeed(SEED + attempt).setInitSteps(2 + attempt).fit(points_df)
        if len(model.clusterCenters()) == num_clusters and all(
            model.summary.clusterSizes
        ):
            break
    else:
        raise RuntimeError(
            f"K-means left one of {num_clusters} clusters empty in each of {MAX_ATTEMPTS} attempts"
        )

    centroids = model.clusterCenters()
    sorted_indexes = sorted(
        range(len(centroids)), key=lambda index: centroids[index].sum()
    )
    cluster_ids = F.lit(
        [sorted_indexes.index(index) + 1 for index in range(len(centroids))]
    )
    return (
        model.transform(points_df)
        .withColumn(output_col, cluster_ids[F.col(output_col)])
        .drop("point")
    )
