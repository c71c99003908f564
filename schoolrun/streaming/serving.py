"""Incrementally updated serving tables that include open windows and late-arriving incidents.

Windows never close here, so totals are kept in the tables rather than in Spark's state store.
Each micro-batch reads and writes only the keys that it changes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_micros, when

from schoolrun.catalog import query
from schoolrun.functions.incidents import has_company
from schoolrun.functions.scoring import points_to_score
from schoolrun.functions.times import DAILY, WEEKLY, week_start, window_start
from schoolrun.operators.ranking import top_k
from schoolrun.operators.reports import BOROUGH_DELAY, TOP_COMPANIES, TopCompanies
from schoolrun.operators.triage import group_incidents, validate_messages
from schoolrun.operators.windows import add_up, sum_measures
from schoolrun.scratch import cached, job_folder
from schoolrun.sinks.table import Table
from schoolrun.sources import tables
from schoolrun.streaming.run import Run

# With this many counters per window, the undercount is at most 1/401 of the window's total.
MAX_COUNTERS = 400

_SCORES_SCHEMA = (
    "window_start timestamp, company string, week date, incidents bigint, points bigint, "
    "last_arrived_at timestamp"
)
_AVERAGES_SCHEMA = (
    "window_start timestamp, borough string, week date, from_export bigint, from_feed bigint, "
    "delay_sum bigint"
)
_COUNTERS_SCHEMA = "window_start timestamp, company string, week date, incidents bigint"


def _window_keys(
    hours: int, key: str, time_col: str = "occurred_at"
) -> list[Column | str]:
    start = window_start(hours, time_col)
    return [start, key, week_start(start)]


def start_score_table(
    messages: DataFrame,
    run: Run,
    hours: int = WEEKLY,
    report: TopCompanies = TOP_COMPANIES,
) -> Table:
    """Start a query that upserts each company's points per window."""
    run.fix("company_scores", hours=hours, rule=report.rule)
    key_cols = ["company", "window_start"]
    scores = run.table(
        "company_scores", _SCORES_SCHEMA, partition_by="week", key=key_cols
    )

    def merge_scores(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "company", "week").agg(
            F.sum("incidents").alias("incidents"),
            F.sum("points").alias("points"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return group_incidents(
            batch_df, report.counted(), *_window_keys(hours, "company")
        ).agg(
            F.count("*").alias("incidents"),
            F.sum(report.rule.incident_points()).alias("points"),
            F.max("arrived_at").alias("last_arrived_at"),
        )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        scores.upsert(updates, merge_scores, position=batch_id)

    validated = validate_messages(messages, "arrived_at", *report.inputs)
    run.handle_incidents(
        validated, "company_scores", upsert_batch, condense=aggregate_batch
    )
    return scores


def current_scores(scores: DataFrame) -> DataFrame:
    """Return the score table with points converted to scores."""
    score = points_to_score(col("points")).alias("score")
    return scores.select(
        "window_start", "company", "incidents", score, "last_arrived_at"
    )


def exported_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported incidents, decoding only the columns needed for the backfill."""
    return tables.export_incidents(spark, data_dir, *BOROUGH_DELAY.inputs)


def start_backfilled_averages(
    exported: DataFrame, messages: DataFrame, run: Run, hours: int = WEEKLY
) -> Table:
    """Backfill borough totals from the export once, then update them from the feed.

    The export's last day may be incomplete, so the feed takes over at the start of that day. This
    cutover is committed with the totals and is preserved on restart, even if the export has grown.
    """
    run.fix("borough_totals", hours=hours)
    key_cols = ["borough", "window_start"]
    totals = run.table(
        "borough_totals", _AVERAGES_SCHEMA, partition_by="week", key=key_cols
    )
    if not totals.exists():
        _backfill(totals, exported, hours)
    predicate = BOROUGH_DELAY.counted()
    if (cutover := totals.notes["cutover"]) is not None:
        predicate &= unix_micros("occurred_at") >= cutover

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        measures = {
            "from_export": lit(0),
            "from_feed": lit(1),
            "delay_sum": col("delay_min"),
        }
        grouped = group_incidents(batch_df, predicate, *_window_keys(hours, "borough"))
        return grouped.agg(*sum_measures(measures))

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        merge_totals = partial(add_up, keys=["window_start", "borough", "week"])
        totals.upsert(updates, merge_totals, position=batch_id)

    validated = validate_messages(messages, *BOROUGH_DELAY.inputs)
    run.handle_incidents(
        validated, "borough_totals", upsert_batch, condense=aggregate_batch
    )
    return totals


def _backfill(totals: Table, exported: DataFrame, hours: int) -> None:
    """Write the history and cutover, deriving both from daily totals to scan the export once."""
    day = window_start(DAILY).alias("day")
    grouped = exported.groupBy(day, "borough", BOROUGH_DELAY.counted().alias("counted"))
    measures = {
        "from_export": col("incidents"),
        "from_feed": lit(0),
        "delay_sum": col("delay_sum"),
    }
    with cached(grouped.agg(*sum_measures(BOROUGH_DELAY.measures()))) as daily_totals:
        cutover = daily_totals.agg(unix_micros(F.max("day"))).first()[0]
        full_days = daily_totals.filter(
            col("counted") & (unix_micros("day") < lit(cutover))
        )
        history = full_days.groupBy(_window_keys(hours, "borough", "day")).agg(
            *sum_measures(measures)
        )
        totals.replace(history, cutover=cutover)


def current_averages(totals: DataFrame) -> DataFrame:
    """Compute average delays from the backfilled borough totals."""
    average = col("delay_sum") / (col("from_export") + col("from_feed"))
    return totals.withColumn("avg_delay_min", average).drop("week", "delay_sum")


def start_company_counters(
    messages: DataFrame, run: Run, hours: int = WEEKLY, counters: int = MAX_COUNTERS
) -> Table:
    """Maintain a bounded set of company counters per window. A null company holds the total."""
    run.fix("company_counters", hours=hours, counters=counters)
    summaries = run.table("company_counters", _COUNTERS_SCHEMA, partition_by="week")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        grouped = group_incidents(
            batch_df, has_company(), *_window_keys(hours, "company")
        )
        return grouped.agg(F.count("*").alias("incidents"))

    def merge_batch(counts: DataFrame, batch_id: int) -> None:
        updates = counts.withColumn("company", explode(array("company", lit(None))))
        summaries.merge(
            updates, partial(_merge_counters, counters=counters), position=batch_id
        )

    validated = validate_messages(messages, "occurred_at", "company")
    run.handle_incidents(
        validated, "company_counters", merge_batch, condense=aggregate_batch
    )
    return summaries


def _merge_counters(rows: DataFrame, counters: int) -> DataFrame:
    """Merge Misra-Gries summaries as in Agarwal et al., "Mergeable summaries" (2012).

    Sum the counts, then subtract the largest evicted count from every company's counter.
    """
    count, rank = col("incidents"), col("rank")
    # The window total takes rank 1, so the first evicted counter has rank counters + 2.
    eviction_rank = counters + 2
    summed = add_up(rows, ["window_start", "company", "week"])
    ranked = top_k(summed, ["window_start"], [count.desc(), "company"], eviction_rank)
    evicted_count = when(rank == eviction_rank, count).otherwise(0)
    decrement = F.max(evicted_count).over(Window.partitionBy("window_start"))
    adjusted = ranked.withColumn(
        "incidents", when(rank == 1, count).otherwise(count - decrement)
    )
    return adjusted.filter(count > 0).drop("rank")


def frequent_companies(
    summaries: DataFrame, share: float = 0.02, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return all companies with at least ``share`` of their window's incidents.

    The result may include false positives just below that threshold.
    """
    total = (
        F.max("incidents")
        .over(Window.partitionBy("window_start"))
        .alias("window_incidents")
    )
    min_count = col("window_incidents") * (share - 1 / (counters + 1))
    return summaries.select("window_start", "company", "incidents", total).filter(
        has_company() & (col("incidents") >= min_count)
    )


@query
def company_score_upsert_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Every company's weekly score in a serving table that late reports keep amending."""
    with Run(spark, job_folder(spark, store)) as run:
        scores = start_score_table(tables.feed_stream(spark, data_dir), run)
    return current_scores(scores.read())


@query
def backfill_then_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return weekly borough averages from the export and feed, counting their overlap once."""
    exported = exported_delays(spark, data_dir)
    with Run(spark, job_folder(spark, store)) as run:
        totals = start_backfilled_averages(
            exported, tables.feed_stream(spark, data_dir), run
        )
    return current_averages(totals.read())


@query
def frequent_companies_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find the companies with at least 2% of a week's incidents, using bounded memory."""
    with Run(spark, job_folder(spark, store)) as run:
        summaries = start_company_counters(tables.feed_stream(spark, data_dir), run)
    return frequent_companies(summaries.read())
