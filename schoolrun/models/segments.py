"""Cluster companies by their distribution of incident causes for peer comparison."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit

from schoolrun.catalog import query
from schoolrun.functions.incidents import (
    MECHANICAL,
    TRAFFIC,
    has_company,
    has_long_delay,
    has_valid_delay,
    indicator,
)
from schoolrun.operators.records import deduplicate_records
from schoolrun.scratch import job_folder, materialize
from schoolrun.sinks.summary import publish_summary
from schoolrun.sources import tables

SHARE_COLUMNS = ("mechanical_share", "traffic_share", "long_share")

_SEEDS = range(10)


def compute_cause_shares(records: DataFrame, min_records: int = 10) -> DataFrame:
    """Each company's shares of mechanical problems, heavy traffic and long delays."""
    valid_df = records.filter(has_valid_delay() & has_company())
    conditions = (
        col("reason") == MECHANICAL,
        col("reason") == TRAFFIC,
        has_long_delay(),
    )
    share_exprs = (
        avg(indicator(condition)).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions)
    )
    return (
        deduplicate_records(valid_df, "company", "reason", "delay_min")
        .groupBy("company")
        .agg(*share_exprs, count("*").alias("records"))
        .filter(col("records") >= min_records)
        .drop("records")
    )


def segment_companies(
    records: DataFrame, output: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster companies by cause shares with k-means and write each cluster's centroid and size."""
    shares_df = materialize(compute_cause_shares(records))
    num_clusters = (
        shares_df.select(*SHARE_COLUMNS).distinct().limit(num_clusters).count()
    )
    if num_clusters > 1:
        features_df = shares_df.withColumn(
            "features", array_to_vector(array(*SHARE_COLUMNS))
        )
        clustered_df = (
            _fit_until_converged(features_df, num_clusters)
            .transform(features_df)
            .drop("features")
        )
    else:
        clustered_df = shares_df.withColumn("segment", lit(0))
    centroids_df = clustered_df.groupBy("segment").agg(
        count("*").alias("companies"),
        *(avg(name).alias(name) for name in SHARE_COLUMNS),
    )
    publish_summary(centroids_df, output)
    return clustered_df


def _fit_until_converged(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if it fails to converge or a cluster is empty."""
    kmeans = KMeans(k=num_clusters, predictionCol="segment", tol=1e-4, maxIter=500)
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).setInitSteps(2 + seed).fit(features_df)
        converged = model.summary.numIter < kmeans.getMaxIter()
        if (
            converged
            and sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
        ):
            return model
    raise ArithmeticError(
        f"k-means did not settle on full segments from {len(_SEEDS)} starts"
    )


@query
def company_cause_segments(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Cluster companies into four segments by their shares of incident causes and long delays."""
    return segment_companies(tables.archive(spark, data_dir), job_folder(spark, store))
