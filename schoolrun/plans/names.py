"""Entity resolution for misspelled and missing company names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, countDistinct, when

from schoolrun.catalog import query
from schoolrun.functions.incidents import has_company, has_valid_delay, in_service_hours
from schoolrun.functions.scoring import STANDARD_RULE, ScoreRule, points_to_score
from schoolrun.functions.text import fingerprint, normalize_name
from schoolrun.functions.times import WEEKLY
from schoolrun.operators.graph import linked_components
from schoolrun.operators.groups import with_group_aggregates
from schoolrun.operators.ranking import most_frequent
from schoolrun.operators.reports import TOP_COMPANIES, TopCompanies
from schoolrun.operators.similarity import one_edit_links
from schoolrun.operators.windows import WINDOW_KEYS, add_up
from schoolrun.scratch import materialize
from schoolrun.sources import tables


def cluster_company_names(records: DataFrame) -> DataFrame:
    """Cluster company names into connected components, linking names at edit distance one.

    Case, spaces, commas and periods are ignored. Each cluster is named after the spelling with
    the most records.
    """
    name_counts = materialize(
        records.filter(has_company())
        .groupBy("company")
        .agg(countDistinct("record_id").alias("incidents"))
        .withColumn("text", normalize_name("company"))
        .filter(col("text") != "")
        .withColumn("node", fingerprint("text"))
    )
    # Repartition explicitly: each name yields dozens of links, so input size understates the work.
    num_partitions = records.sparkSession.sparkContext.defaultParallelism
    nodes = (
        name_counts.select("node", "text")
        .distinct()
        .repartition(num_partitions, "node")
    )
    components = linked_components(one_edit_links(nodes))
    cluster_members = name_counts.join(components, "node", "left").select(
        "company", "incidents", coalesce("component", "node").alias("cluster")
    )
    return with_group_aggregates(
        cluster_members,
        ["cluster"],
        cluster_name=most_frequent(col("company"), col("incidents")),
        cluster_size=F.count("*"),
    ).drop("cluster")


def leaders_by_cluster(
    records: DataFrame, report: TopCompanies = TOP_COMPANIES, window_hours: int = WEEKLY
) -> DataFrame:
    """Return the top companies per window, scoring each name cluster as one company."""
    clusters = materialize(
        cluster_company_names(records).select("company", "cluster_name")
    )
    canonical_totals = (
        report.totals(records, [window_hours])
        .join(clusters, "company", "left")
        .withColumn("company", coalesce("cluster_name", "company"))
        .drop("cluster_name")
    )
    return report.results(add_up(canonical_totals, [*WINDOW_KEYS, "company"]))


def unscored_by_sender(
    incidents: DataFrame, rule: ScoreRule = STANDARD_RULE
) -> DataFrame:
    """Return each sender's most frequent company and the score of its unattributed incidents."""
    count = col("incidents")
    points = col("points")
    is_unattributed = ~has_company()
    unattributed_points = F.sum(when(is_unattributed, points).otherwise(0))
    return (
        incidents.filter(
            has_valid_delay() & in_service_hours() & col("sender").isNotNull()
        )
        .groupBy("sender", "company")
        .agg(
            F.count("*").alias("incidents"),
            F.sum(rule.incident_points()).alias("points"),
        )
        .groupBy("sender")
        .agg(
            most_frequent(col("company"), count).alias("usual_company"),
            F.sum(count).alias("incidents"),
            F.sum(when(is_unattributed, count).otherwise(0)).alias("without_company"),
            points_to_score(unattributed_points).alias("missed_score"),
            (unattributed_points / F.sum(points)).alias("missed_share"),
        )
    )


@query
def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the likely spelling variants that currently split one company's score."""
    return cluster_company_names(tables.archive(spark, data_dir))


@query
def top_companies_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's weekly top five companies after merging spelling variants."""
    return leaders_by_cluster(tables.archive(spark, data_dir))


@query
def unattributed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disruption score per sender that a blank company field leaves unattributed."""
    incidents = tables.feed_incidents(spark, data_dir, "sender", *TOP_COMPANIES.inputs)
    return unscored_by_sender(incidents)
