"""Test ML models for holdout accuracy and absence of data leakage."""

import itertools
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from schoolrun.models import (
    boroughs,
    breakdowns,
    completion,
    delays,
    forecast,
    regimes,
    segments,
)
from schoolrun.models.holdout import held_out
from schoolrun.sources import tables
from schoolrun.streaming.predictions import (
    long_delay_warning_stream,
    start_long_delay_warnings,
)
from schoolrun.streaming.run import Run
from tests import brute_force
from tests.compare import to_sorted_rows
from tests.samples import Inbox, at, line, message, record, records

NEWEST = at("2023-06-01T08:00")
OLD = NEWEST - timedelta(days=28)


@pytest.fixture
def archive(spark, data_dir):
    return tables.archive(spark, data_dir)


@pytest.fixture
def truth(archive):
    pdf = (
        archive.toArrow()
        .to_pandas()
        .drop_duplicates("record_id")
        .set_index("record_id")
    )
    pdf["day"] = pdf["occurred_at"].dt.date
    pdf["recent"] = pdf["day"] > pdf["day"].max() - timedelta(days=28)
    return pdf.sort_index()


def to_pandas_by_record_id(df):
    return df.toArrow().to_pandas().set_index("record_id").sort_index()


def read_stored_metrics(spark, output):
    rows = to_sorted_rows(spark.read.parquet(f"{output}/measures"))
    return {
        name: pytest.approx((model, baseline), rel=1e-3)
        for name, model, baseline, _ in rows
    }


def with_holdout_value(archive, column, value):
    return archive.withColumn(
        column, when(held_out(archive), value).otherwise(col(column))
    )


def test_imputed_delays_beat_median_baseline(spark, archive, truth, output):
    result = to_pandas_by_record_id(delays.impute_delays(archive, output))

    has_delay = truth["delay_min"].between(1, 720)
    assert list(result.index[result["subset"] == "missing"]) == list(
        truth.index[~has_delay]
    )
    test_delays = truth["delay_min"][has_delay & truth["recent"]]
    assert list(result.index[result["subset"] == "test"]) == list(test_delays.index)
    assert result["predicted_min"].between(1, 720).all()
    mae = (result["predicted_min"][test_delays.index] - test_delays).abs().mean()
    baseline = (
        (truth["delay_min"][has_delay & ~truth["recent"]].median() - test_delays)
        .abs()
        .mean()
    )
    assert mae <= 0.8 * baseline
    assert read_stored_metrics(spark, output) == {
        "mean_absolute_error": (mae, baseline)
    }

    inverted_delay = expr("if(delay_min BETWEEN 1 AND 720, 721 - delay_min, delay_min)")
    rerun_df = delays.impute_delays(
        with_holdout_value(archive, "delay_min", inverted_delay), output
    )
    pd.testing.assert_frame_equal(to_pandas_by_record_id(rerun_df), result)


def test_long_delay_classifier_beats_baseline(spark, archive, truth, output):
    result = to_pandas_by_record_id(delays.classify_long_delays(archive, output))

    labelled = truth[truth["delay_min"] > 0]
    is_long = result["is_long"]
    probability = result["probability"]
    assert is_long.equals(labelled["delay_min"][labelled["recent"]] > 30)
    assert probability.between(0, 1).all()
    auc = (probability.rank()[is_long].mean() - (is_long.sum() + 1) / 2) / (
        ~is_long
    ).sum()
    mse = ((probability - is_long) ** 2).mean()
    baseline = (
        ((labelled["delay_min"][~labelled["recent"]] > 30).mean() - is_long) ** 2
    ).mean()
    assert auc >= 0.8 and mse <= 0.8 * baseline
    assert read_stored_metrics(spark, output) == {
        "area_under_roc": (auc, 0.5),
        "mean_squared_error": (mse, baseline),
    }

    all_long_df = with_holdout_value(
        archive, "delay_min", expr("if(delay_min > 0, 99, delay_min)")
    )
    rerun = to_pandas_by_record_id(delays.classify_long_delays(all_long_df, output))
    pd.testing.assert_series_equal(rerun["probability"], probability)


def test_long_delay_warnings_generalize_to_another_year(spark, data_dir):
    warnings = to_sorted_rows(
        long_delay_warning_stream(spark, data_dir).select("message_id")
    )

    incidents = to_sorted_rows(
        tables.feed_incidents(spark, data_dir, "message_id", "delay_min")
    )
    is_long = pd.Series(
        {message_id: delay > 30 for message_id, delay in incidents if delay}
    )
    has_warning = is_long.index.isin([message_id for (message_id,) in warnings])
    assert len(set(warnings)) == len(warnings)
    assert is_long[has_warning].mean() > 0.6 and is_long[~has_warning].mean() < 0.3


def test_inferred_boroughs_match_route_baseline_accuracy(spark, archive, truth, output):
    result = to_pandas_by_record_id(boroughs.infer_boroughs(archive, output))

    has_borough = truth["borough"].str.strip(" ") != ""
    train = truth[has_borough & ~truth["recent"]]
    test = truth[has_borough & truth["recent"]]
    assert list(result.index[result["subset"] == "missing"]) == list(
        truth.index[~has_borough]
    )
    assert set(result["predicted_borough"]) <= set(train["borough"])
    mode_by_route = train.groupby("route")["borough"].agg(
        lambda values: values.mode()[0]
    )
    baseline_predictions = (
        test["route"].map(mode_by_route).fillna(train["borough"].mode()[0])
    )
    accuracy = (result["predicted_borough"][test.index] == test["borough"]).mean()
    baseline = (baseline_predictions == test["borough"]).mean()
    assert accuracy >= 0.99 * baseline
    assert read_stored_metrics(spark, output) == {"accuracy": (accuracy, baseline)}

    relabelled_df = with_holdout_value(
        archive, "borough", expr("if(trim(borough) = '', '', 'Elsewhere')")
    )
    pd.testing.assert_frame_equal(
        to_pandas_by_record_id(boroughs.infer_boroughs(relabelled_df, output)), result
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (delays.impute_delays, ("test", 10.0)),
        (delays.classify_long_delays, (True, 0.0)),
        (boroughs.infer_boroughs, ("test", "North")),
    ],
)
def test_model_trained_on_one_record_handles_unseen_categories(
    spark, output, job, expected
):
    unseen_values = {
        "borough": "Far",
        "reason": "",
        "company": None,
        "route": None,
        "bus": "",
    }
    unseen = record(NEWEST, delay_min=40, **unseen_values)
    assert to_sorted_rows(job(records(spark, [unseen]), output)) == []
    predictions_df = job(records(spark, [record(OLD), unseen, unseen]), output)
    assert to_sorted_rows(predictions_df) == [(unseen["record_id"], *expected)]


def make_two_cluster_records(occurred_at, each):
    """Build long-delay South and short-delay North records, with dirty values and a duplicate."""
    templates = [
        {"company": "SLOW", "route": "R2", "borough": "South", "delay_min": 60},
        {
            "company": "s.low",
            "route": None,
            "borough": "South",
            "delay_min": 60,
            "bus": "",
        },
        {
            "company": None,
            "route": "R1",
            "borough": "North",
            "delay_min": 10,
            "reason": "",
        },
    ]
    rows = [
        record(occurred_at, **template) for template in templates for _ in range(each)
    ]
    return rows + rows[:1]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (delays.impute_delays, "predicted_min", pytest.approx([60, 60, 10], rel=0.1)),
        (
            delays.classify_long_delays,
            "probability",
            pytest.approx([1, 1, 0], abs=0.05),
        ),
        (boroughs.infer_boroughs, "predicted_borough", ["South", "South", "North"]),
    ],
)
def test_model_predicts_synthetic_pattern_on_holdout(
    spark, output, job, column, expected
):
    rows = make_two_cluster_records(OLD, each=100) + make_two_cluster_records(
        NEWEST, each=1
    )
    assert (
        list(to_pandas_by_record_id(job(records(spark, rows), output))[column])
        == expected
    )


def test_imputes_missing_values_and_preserves_observed_values(spark, output):
    slow_fields = {"company": "SLOW", "route": "R2"}
    recent = [
        record(NEWEST, borough="South", delay_min=30, **slow_fields),
        record(NEWEST, borough="South", delay_min=0, **slow_fields),
        record(NEWEST, borough=" ", delay_min=90, **slow_fields),
        record(NEWEST, borough="", delay_min=-1, **slow_fields),
        record(NEWEST.replace(hour=2), borough="", delay_min=721, **slow_fields),
    ]
    df = records(spark, make_two_cluster_records(OLD, each=100) + recent * 2)

    *_, last_week = to_sorted_rows(completion.compute_imputed_averages(df, output))

    assert last_week == (
        at("2023-06-01"),
        "South",
        4,
        2,
        2,
        30.0,
        pytest.approx(60, rel=0.05),
    )


def test_short_archive_imputes_from_latest_records(spark, output):
    incomplete_record = record(NEWEST - timedelta(days=19), borough="", delay_min=-1)
    rows = [record(NEWEST, delay_min=20), incomplete_record]
    first_week, _ = to_sorted_rows(
        completion.compute_imputed_averages(records(spark, rows), output)
    )
    assert first_week == (at("2023-05-11"), "North", 1, 1, 1, None, 20.0)


def test_breakdown_backtest_meets_baseline_without_leakage(
    spark, archive, truth, output
):
    def predict_risks(df):
        result = breakdowns.predict_breakdowns(df, output).toArrow().to_pandas()
        return (
            group.set_index("bus").sort_index() for _, group in result.groupby("as_of")
        )

    backtest, current = predict_risks(archive)
    buses = truth[truth["bus"].fillna("") != ""]
    is_failure = buses["reason"] == "Mechanical Problem"
    failures = is_failure.groupby([buses["recent"], buses["bus"]]).sum()
    failed = failures[True].reindex(failures[False].index, fill_value=0) > 0
    assert dict(backtest["failed"]) == dict(failed)
    assert (
        list(current.index) == sorted(set(buses["bus"]))
        and current["failed"].isna().all()
    )

    def compute_auc(scores):
        return (scores.rank()[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()

    aucs = compute_auc(backtest["probability"]), compute_auc(failures[False])
    errors = ((backtest["probability"] - failed) ** 2).mean(), failed.var(ddof=0)
    assert aucs[0] >= aucs[1] - 0.03 and errors[0] <= 0.95 * errors[1]
    assert read_stored_metrics(spark, output) == {
        "area_under_roc": aucs,
        "mean_squared_error": errors,
    }

    rerun_backtest, rerun_current = predict_risks(
        with_holdout_value(archive, "reason", "Other")
    )
    np.testing.assert_allclose(
        rerun_backtest["probability"], backtest["probability"], atol=2e-6
    )
    assert rerun_current["probability"].mean() < current["probability"].mean()


def test_warning_stream_reuses_model_after_restart(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path)
    high_risk = line(company_text="Slow, Inc.", borough="South", delay_text="")
    other_payloads = [
        line(company_text="", reason=""),
        line(company_text="NEW", reason=""),
        None,
        "cut",
    ]
    for run_index, train_rows in enumerate(
        [make_two_cluster_records(OLD, each=100), []]
    ):
        inbox.deliver(
            [message(high_risk, message_id=-run_index), *map(message, other_payloads)]
        )
        with Run(spark, output) as run:
            warnings = start_long_delay_warnings(
                records(spark, train_rows), inbox.stream(), run
            )

    assert to_sorted_rows(warnings.read().select("message_id")) == [(-1,), (0,)]


def test_forecast_beats_daily_mean_baseline(spark, archive, truth, output):
    result = forecast.forecast_volumes(archive, output).toArrow().to_pandas()

    with_borough = truth[truth["borough"] != ""]
    last_day = truth["day"].max()
    training_days = (last_day - truth["day"].min()).days + 1 - 28
    means = (
        with_borough[~with_borough["recent"]].groupby("borough").size() / training_days
    )
    days = [last_day + timedelta(days=step) for step in range(-27, 8)]
    result = result.set_index(["borough", "forecast_on"], drop=False)
    assert sorted(result.index) == list(itertools.product(means.index, days))
    assert result["actual"].isna().equals(result["forecast_on"] > last_day)
    assert (result["predicted"] >= 0).all()

    backtest = result.dropna()
    counts = with_borough.groupby(["borough", "day"]).size()
    assert list(backtest["actual"]) == [counts.get(key, 0) for key in backtest.index]
    error = (backtest["predicted"] - backtest["actual"]).abs().sum()
    baseline = (backtest["borough"].map(means) - backtest["actual"]).abs().sum()
    assert error <= 0.8 * baseline
    assert read_stored_metrics(spark, output) == {
        "total_absolute_error": (error, baseline)
    }


def test_forecast_backtest_does_not_leak_holdout_data(spark, output):
    def run_backtest(rows):
        result_df = forecast.forecast_volumes(records(spark, rows), output).where(
            "actual IS NOT NULL"
        )
        return to_sorted_rows(result_df.drop("actual"))

    base_rows = [record(OLD), record(OLD), record(NEWEST, borough="Far")]
    assert run_backtest(base_rows) == run_backtest(
        base_rows + [record(NEWEST) for _ in range(50)]
    )
    assert {
        (borough, predicted) for borough, _, predicted in run_backtest(base_rows)
    } == {("North", 2.0)}


def test_segments_converge_with_low_within_cluster_variance(
    spark, archive, truth, output
):
    result = segments.segment_companies(archive, output).toArrow().to_pandas()
    result = result.set_index("company").sort_index()

    eligible = (
        truth[truth["delay_min"] >= 0]
        .groupby("company")
        .filter(lambda group: len(group) >= 10)
    )
    indicators = [
        eligible["reason"] == "Mechanical Problem",
        eligible["reason"] == "Heavy Traffic",
    ]
    features = (
        pd.concat([*indicators, eligible["delay_min"] > 30], axis=1)
        .groupby(eligible["company"])
        .mean()
    )
    np.testing.assert_allclose(result[list(segments.SHARE_COLUMNS)], features)

    centroids = features.groupby(result["segment"]).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(features)), result["segment"]]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    assert (assigned_distances**2).sum() <= 0.6 * features.var(ddof=0).sum() * len(
        features
    )
    stored = to_sorted_rows(spark.read.parquet(output))
    np.testing.assert_allclose([row[2:] for row in stored], centroids)
    assert [row[1] for row in stored] == list(result.groupby("segment").size())


@pytest.mark.parametrize("long_delays", [[0, 0], [0, 0, 5], [0, 1, 2, 2, 10]])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, output, long_delays):
    rows = [
        record(
            company=f"company {company_no}", delay_min=60 if index < long_count else 5
        )
        for company_no, long_count in enumerate(long_delays)
        for index in range(10)
    ]
    result_df = segments.segment_companies(records(spark, rows), output)
    pairs = set(to_sorted_rows(result_df.select("segment", "long_share")))
    assert sorted(segment for segment, _ in pairs) == list(range(len(set(long_delays))))


@pytest.mark.parametrize("seed", range(6))
def test_best_periods_minimizes_segmentation_cost(seed):
    rng = np.random.default_rng(seed)
    counts = rng.integers(1, 5, 12).astype(float)
    totals = counts * (rng.normal(size=12) + np.repeat(rng.normal(size=3) * 2, 4))

    def compute_cost(starts):
        explained = np.add.reduceat(totals, starts) ** 2 / np.add.reduceat(
            counts, starts
        )
        return 3.0 * len(starts) - explained.sum()

    candidates = [
        [0, *rest]
        for size in range(4)
        for rest in itertools.combinations(range(1, 12), size)
    ]
    feasible = [starts for starts in candidates if np.diff([*starts, 12]).min() >= 3]
    assert list(np.unique(regimes.best_periods(counts, totals, 3.0, 3))) == min(
        feasible, key=compute_cost
    )


def test_delay_regimes_have_minimum_cost_on_edge_case_archive(spark, awkward_data_dir):
    archive = tables.archive(spark, awkward_data_dir)
    pdf = archive.toArrow().to_pandas().drop_duplicates("record_id")
    pdf = pdf[pdf["delay_min"].between(1, 720) & (pdf["borough"] != "")]
    actual = to_sorted_rows(
        regimes.detect_delay_regimes(archive, min_days=5, strictness=0.2)
    )

    assert {row[0] for row in actual} == set(pdf["borough"]) and len(actual) > 16
    for borough, group in pdf.groupby("borough"):
        day, delay = group["occurred_at"].dt.date, group["delay_min"]
        penalty = 0.2 * delay.var(ddof=0) * np.log(len(delay))
        periods = [delay[day.between(*row[1:3])] for row in actual if row[0] == borough]
        cost = sum(period.var(ddof=0) * len(period) + penalty for period in periods)
        delays_by_day = [list(values) for _, values in delay.groupby(day)]
        assert sum(map(len, periods)) == len(delay)
        assert cost == pytest.approx(
            brute_force.least_cost_of_periods(delays_by_day, penalty, 5)
        )


def test_detects_temporary_delay_increase_as_regime(spark):
    rng = random.Random(5)
    days = [OLD + timedelta(days=2 * step) for step in range(60)]
    rows = [
        record(day, delay_min=(50 if 20 <= step < 35 else 20) + noise)
        for step, day in enumerate(days)
        for spread in [rng.randrange(9)]
        for noise in (-spread, spread)
    ]
    rows += [record(day, borough="Steady") for day in days]
    rows += [
        record(days[step], borough="Brief", delay_min=1 + step**2) for step in range(3)
    ]
    rows += [*rows[:9], record(OLD, delay_min=721), record(OLD, borough="")]

    dates = [day.date() for day in days]
    assert to_sorted_rows(regimes.detect_delay_regimes(records(spark, rows))) == [
        ("Brief", dates[0], dates[2], 3, 8 / 3),
        ("North", dates[0], dates[19], 40, 20.0),
        ("North", dates[20], dates[34], 30, 50.0),
        ("North", dates[35], dates[59], 50, 20.0),
        ("Steady", dates[0], dates[59], 60, 10.0),
    ]
