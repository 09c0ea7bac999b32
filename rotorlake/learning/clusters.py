"""Unsupervised clustering of turbines by vibration signature."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.numeric import all_finite, total, varies
from rotorlake.learning.features import SEED, build_assembler, laid_out_for_fitting
from rotorlake.plans.layers import read_silver
from rotorlake.schemas import CHANNELS
from rotorlake.session import truncate_lineage

NUM_CLUSTERS = 4

_MAX_INIT_ATTEMPTS = 5
_MAX_ITERATIONS = 200

# K-means converges once no centroid moves by this fraction of the largest per-channel IQR.
_CONVERGENCE_TOLERANCE = 1e-4


def _with_cluster_no(signatures_df: DataFrame, clusters: int) -> DataFrame:
    """Add `cluster_no` using k-means, retrying with a new seed if any cluster is empty."""
    iqrs = [
        F.percentile_approx(c, 0.75) - F.percentile_approx(c, 0.25) for c in CHANNELS
    ]
    max_iqr, has_variance = signatures_df.agg(
        F.greatest(*iqrs), F.greatest(*map(varies, CHANNELS))
    ).first()
    if not has_variance:
        return signatures_df.withColumn("cluster_no", F.lit(0))

    def count_nonempty(model: KMeansModel) -> int:
        return sum(size > 0 for size in model.summary.clusterSizes)

    kmeans = KMeans(
        k=clusters,
        initSteps=clusters,
        maxIter=_MAX_ITERATIONS,
        tol=max_iqr * _CONVERGENCE_TOLERANCE,
    )
    models = []
    with laid_out_for_fitting(signatures_df, ["id"]) as (train_df, _):
        for seed in range(SEED, SEED + _MAX_INIT_ATTEMPTS):
            models.append(
                kmeans.setSeed(seed).fit(build_assembler().transform(train_df))
            )
            if count_nonempty(models[-1]) == clusters:
                break
    best_model = max(models, key=count_nonempty)
    if count_nonempty(best_model) < clusters:
        warnings.warn(
            f"only {count_nonempty(best_model)} of {clusters} clusters have members",
            stacklevel=2,
        )
    return best_model.setPredictionCol("cluster_no").transform(
        build_assembler().transform(signatures_df)
    )


def vibration_clusters(
    spark: SparkSession, data_dir: str, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Run k-means on channel means and return each turbine's cluster and centroid distance."""
    signatures_df = truncate_lineage(
        read_silver(spark, data_dir)
        .filter(all_finite(CHANNELS))
        .groupBy("id")
        .agg(
            F.count("*").alias("readings"),
            *[F.avg(name).alias(name) for name in CHANNELS],
        )
    )
    clustered_df = _with_cluster_no(signatures_df, clusters)
    centroids_df = clustered_df.groupBy("cluster_no").agg(
        F.array(*map(F.avg, CHANNELS)).alias("centre")
    )
    offsets = [F.col(name) - F.col("centre")[i] for i, name in enumerate(CHANNELS)]
    distance = F.sqrt(total(offset * offset for offset in offsets))
    # `centroids_df` has one row per cluster, so it is small enough to broadcast.
    return clustered_df.join(F.broadcast(centroids_df), "cluster_no").select(
        "id", "readings", "cluster_no", distance.alias("distance")
    )
