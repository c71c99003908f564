"""Bus company performance: scores over time and analysis of scoring fairness."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    countDistinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullif,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from schoolrun.catalog import query
from schoolrun.functions.incidents import (
    LONG_DELAY_MIN,
    has_borough,
    has_company,
    has_known_delay,
    has_long_delay,
    indicator,
)
from schoolrun.functions.scoring import (
    CAUSES,
    POINTS_PER_UNIT,
    ScoreRule,
    points_to_score,
)
from schoolrun.functions.times import (
    HOUR,
    MINUTE,
    THIRTY_DAYS,
    WEEKLY,
    elapsed,
    parse_time,
    shift_time,
    utc_date,
    window_start,
)
from schoolrun.operators.effects import fit_effects, aggregate_cells
from schoolrun.operators.groups import with_group_aggregates
from schoolrun.operators.ranking import rank_all, top_k
from schoolrun.operators.records import deduplicate_records
from schoolrun.operators.reports import TOP_COMPANIES, TopCompanies
from schoolrun.scratch import materialize
from schoolrun.sources import tables

# Maximum time from incident to notification for the notification to count as prompt.
PROMPT_NOTIFICATION_THRESHOLD = 15 * MINUTE

_WEIGHT_COLUMNS = tuple(f"{cause}_weight" for cause in CAUSES)


def scorecard(
    incidents: DataFrame,
    report: TopCompanies = TOP_COMPANIES,
    window_hours: int = WEEKLY,
) -> DataFrame:
    """Compute cause counts, score, rank and previous-window rank per company and window."""
    scores = materialize(
        report.totals(incidents, [window_hours]).withColumns(report.figures())
    )
    window = Window.partitionBy("company").orderBy(unix_micros("window_start"))
    prev_rank = F.max("rank").over(
        window.rangeBetween(-window_hours * HOUR, -window_hours * HOUR)
    )
    return rank_all(scores, ["window_start"], "points", "company").select(
        "window_start",
        "company",
        *CAUSES,
        "score",
        "rank",
        prev_rank.alias("previous_rank"),
    )


def compare_rankings(
    report: TopCompanies, window_hours: int, **datasets: DataFrame
) -> DataFrame:
    """Compare company rankings across two or more named incident datasets.

    A company in a window's top k for any dataset gets ``<name>_rank`` and ``<name>_score``
    for every dataset. Both are null where the company has no eligible incidents.
    """
    labelled_dfs = (df.withColumn("basis", lit(name)) for name, df in datasets.items())
    points = materialize(
        reduce(DataFrame.unionByName, labelled_dfs)
        .filter(report.counted())
        .groupBy("basis", window_start(window_hours), "company")
        .agg(F.sum(report.rule.incident_points()).alias("points"))
    )
    return (
        rank_all(points, ["basis", "window_start"], "points", "company")
        .groupBy("window_start", "company")
        .pivot("basis", list(datasets))
        .agg(
            F.max("rank").alias("rank"),
            F.max(points_to_score(col("points"))).alias("score"),
        )
        .filter(least(*(f"{name}_rank" for name in datasets)) <= report.k)
    )


def monthly_statements(
    records: DataFrame, report: TopCompanies = TOP_COMPANIES
) -> DataFrame:
    """Compute each company's monthly score, score per bus, score share and cumulative score."""
    month_start = trunc(utc_date("occurred_at"), "month").alias("month_start")
    monthly = materialize(
        records.filter(report.counted())
        .groupBy("company", month_start)
        .agg(
            F.count("*").alias("incidents"),
            F.sum("delay_min").alias("delay_sum"),
            F.sum(report.rule.incident_points()).alias("points"),
            countDistinct(when(col("bus") != "", col("bus"))).alias("buses"),
        )
    )
    score = points_to_score(col("points"))
    cumulative_window = Window.partitionBy("company").orderBy("month_start")
    return with_group_aggregates(
        monthly, ["month_start"], month_points=F.sum("points")
    ).select(
        "company",
        "month_start",
        "incidents",
        "delay_sum",
        score.alias("score"),
        "buses",
        try_divide(score, "buses").alias("score_per_bus"),
        try_divide("points", "month_points").alias("score_share"),
        points_to_score(F.sum("points").over(cumulative_window)).alias("score_to_date"),
    )


def leader_streaks(
    incidents: DataFrame,
    report: TopCompanies = TOP_COMPANIES,
    window_hours: int = WEEKLY,
) -> DataFrame:
    """Find each company's streaks of consecutive windows in the top k."""
    row_number = F.row_number().over(
        Window.partitionBy("company").orderBy("window_start")
    )
    # Gaps and islands: subtracting one window per row gives a constant key within each streak.
    streak_key = shift_time("window_start", -row_number * (window_hours * HOUR))
    return (
        report.results(report.totals(incidents, [window_hours]))
        .withColumn("run", streak_key)
        .groupBy("company", "run")
        .agg(
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.count("*").alias("weeks"),
            F.min("rank").alias("best_rank"),
        )
        .drop("run")
    )


def leaders_by_scenario(
    incidents: DataFrame,
    thresholds: Sequence[int] = (15, 30, 60),
    window_hours: int = WEEKLY,
) -> DataFrame:
    """Count each company's top-five appearances per weighting and long-delay threshold.

    The weightings are all splits of ten points across the three causes, with at least one point
    each. Incidents are aggregated once, and only companies that can reach the top five are scored
    under every weighting.
    """

    def aggregate_causes(threshold: int) -> Column:
        counts = ScoreRule(long_over=threshold).cause_counts()
        totals = (F.sum(count).alias(cause) for cause, count in counts.items())
        return struct(lit(threshold).alias("long_over"), *totals)

    def explode_weights(max_weight: Column) -> Column:
        return explode(sequence(lit(1), max_weight))

    counts = materialize(
        incidents.filter(TOP_COMPANIES.counted())
        .groupBy(window_start(window_hours), "company")
        .agg(array(*map(aggregate_causes, thresholds)).alias("counts"))
        .select("window_start", "company", inline("counts"))
    )
    mechanical_weight, traffic_weight, _ = map(col, _WEIGHT_COLUMNS)
    scored = (
        _prune_candidates(counts, ["window_start", "long_over"], TOP_COMPANIES.k)
        .withColumn("mechanical_weight", explode_weights(lit(POINTS_PER_UNIT - 2)))
        .withColumn(
            "traffic_weight", explode_weights(POINTS_PER_UNIT - 1 - mechanical_weight)
        )
        .withColumn(
            "other_weight", POINTS_PER_UNIT - mechanical_weight - traffic_weight
        )
        .withColumn(
            "points",
            sum(col(w) * col(cause) for w, cause in zip(_WEIGHT_COLUMNS, CAUSES)),
        )
    )
    scenario_keys = [*_WEIGHT_COLUMNS, "long_over"]
    return (
        top_k(
            scored,
            [*scenario_keys, "window_start"],
            [desc("points"), "company"],
            TOP_COMPANIES.k,
        )
        .groupBy(*scenario_keys, "company")
        .agg(
            F.count("*").alias("top_five_weeks"),
            count_if(col("rank") == 1).alias("first_place_weeks"),
        )
    )


def _prune_candidates(counts: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Drop companies whose upper bound on points is below the lower bounds of ``k`` others."""
    remaining_weight = POINTS_PER_UNIT - len(CAUSES)
    base_points = sum(map(col, CAUSES))
    min_points = base_points + remaining_weight * least(*CAUSES)
    max_points = base_points + remaining_weight * greatest(*CAUSES)
    cutoffs = (
        top_k(counts, keys, [min_points.desc()], k)
        .groupBy(keys)
        .agg(F.min(min_points).alias("bar"))
    )
    return counts.join(cutoffs, keys).filter(max_points >= col("bar")).drop("bar")


def delays_near_threshold(
    records: DataFrame, threshold: int = LONG_DELAY_MIN, margin_min: int = 10
) -> DataFrame:
    """Count each company's delays just under and just over the threshold for double points.

    Reported delays are rounded, so all companies have more at or just under the threshold.
    ``z_score`` is a two-proportion z-test of a company's share against that of all other
    companies. Values above about 3 are unlikely to be due to chance.
    """
    in_margin = col("delay_min").between(
        threshold - margin_min + 1, threshold + margin_min
    )
    counts = materialize(
        deduplicate_records(
            records.filter(in_margin & has_company()), "company", "delay_min"
        )
        .groupBy("company")
        .agg(
            count_if(~has_long_delay(threshold)).alias("just_under"),
            count_if(has_long_delay(threshold)).alias("just_over"),
        )
    )
    n_under = col("just_under")
    n_near = col("just_under") + col("just_over")
    totals = counts.agg(
        struct(F.sum(n_under).alias("under"), F.sum(n_near).alias("near"))
    ).scalar()
    total_under = col("overall.under")
    total_near = col("overall.near")
    n_others = nullif(total_near - n_near, lit(0))
    share = n_under / n_near
    others_share = (total_under - n_under) / n_others
    pooled = total_under / total_near
    std_error = sqrt(pooled * (1 - pooled) * (1 / n_near + 1 / n_others))
    return counts.withColumn("overall", totals).select(
        *counts.columns,
        share.alias("under_share"),
        others_share.alias("others_under_share"),
        try_divide(share - others_share, std_error).alias("z_score"),
    )


def notification_stats(
    incidents: DataFrame, window_hours: int = THIRTY_DAYS
) -> DataFrame:
    """Compute notification rates and timeliness per company and window."""
    notified = {
        party: col(f"told_{party}") == "Y"
        for party in ("schools", "families", "office")
    }
    latency = elapsed("occurred_at", parse_time(col("informed_text")))
    return (
        incidents.filter(has_company())
        .groupBy("company", window_start(window_hours))
        .agg(
            F.count("*").alias("incidents"),
            *(
                avg(indicator(flag)).alias(f"{party}_told_share")
                for party, flag in notified.items()
            ),
            count_if(has_long_delay() & ~notified["families"]).alias(
                "long_delays_untold"
            ),
            avg(indicator(latency.between(0, PROMPT_NOTIFICATION_THRESHOLD))).alias(
                "prompt_share"
            ),
        )
    )


def adjusted_delays(records: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute each company's average delay, both unadjusted and adjusted for borough and reason.

    The regularization penalty shrinks companies with few records towards the overall mean.
    """
    factors = ["company", "borough", "reason"]
    eligible = records.filter(has_known_delay() & has_borough() & has_company())
    cells = aggregate_cells(
        deduplicate_records(eligible, *factors, "delay_min"), factors, col("delay_min")
    )
    model = fit_effects(cells, factors, penalty)
    adjusted = model.table.filter(col("factor") == "company").select(
        col("level").alias("company"),
        (col("effect") + model.mean).alias("adjusted_delay_min"),
    )
    unadjusted = cells.groupBy("company").agg(
        F.sum("records").alias("incidents"),
        (F.sum("total") / F.sum("records")).alias("avg_delay_min"),
    )
    return unadjusted.join(adjusted, "company")


@query
def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's weekly score and rank, with its rank the week before."""
    return scorecard(tables.archive(spark, data_dir))


@query
def company_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a statement per company and calendar month, for performance reviews."""
    return monthly_statements(tables.archive(spark, data_dir))


@query
def top_company_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive top-five weeks, to identify persistent poor performers."""
    return leader_streaks(tables.archive(spark, data_dir))


@query
def score_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly top five's sensitivity to cause weights and the long-delay threshold."""
    return leaders_by_scenario(tables.archive(spark, data_dir))


@query
def threshold_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each company's delays for suspicious bunching just under the long-delay threshold."""
    return delays_near_threshold(tables.archive(spark, data_dir))


@query
def notification_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how reliably and promptly each company notifies schools, families and the office."""
    notification_cols = [
        "told_schools",
        "told_families",
        "told_office",
        "informed_text",
    ]
    columns = ["occurred_at", "company", "delay_min", *notification_cols]
    return notification_stats(tables.feed_incidents(spark, data_dir, *columns))


@query
def adjusted_company_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's average delay, controlling for borough and reason."""
    return adjusted_delays(tables.archive(spark, data_dir))
