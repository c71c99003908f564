"""Test queries with no exact SQL equivalent against brute-force results or error bounds."""

import bisect
import itertools
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from schoolrun.operators.reports import TOP_COMPANIES
from schoolrun.plans import companies, fleet, names, sketches
from schoolrun.plans.reports import report_results
from schoolrun.sources import tables
from schoolrun.streaming.serving import frequent_companies_stream
from tests import brute_force
from tests.compare import assert_same_rows, to_sorted_rows
from tests.samples import at, record, records


@pytest.fixture(params=["awkward_data_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_archive_rows(spark, folder, *columns):
    return to_sorted_rows(tables.archive(spark, folder).select(*columns))


def get_window_start(timestamp, hours):
    return timestamp - (timestamp - at("1970-01-01")) % timedelta(hours=hours)


def expected_clusters(ids_and_names):
    counts = Counter(
        name for _, name in set(ids_and_names) if name and name.strip(" ,.")
    )
    normalized = {
        name: "".join(c.upper() if c.isascii() else c for c in name if c not in " ,.")
        for name in counts
    }
    edges = [
        (left, right)
        for left, right in itertools.combinations(counts, 2)
        if brute_force.within_one_edit(normalized[left], normalized[right])
    ]
    return sorted(
        (name, counts[name], min(group, key=lambda n: (-counts[n], n)), len(group))
        for group in brute_force.groups(counts, edges)
        for name in group
    )


def test_name_clusters(spark, folder):
    expected = expected_clusters(
        read_archive_rows(spark, folder, "record_id", "company")
    )
    assert to_sorted_rows(names.company_name_clusters(spark, folder)) == expected


def test_name_clusters_are_transitive_and_exclude_transpositions(spark):
    chain = ["K" * length for length in range(5, 14)]
    long_name = "LONG" * 100
    raw_names = [
        *chain,
        "ABCD",
        "BACD",
        "é.x",
        "Éx",
        "𝔸x",
        " .",
        None,
        long_name,
        long_name[:-1] + "X",
    ]
    rows = [record(company=name) for name in raw_names]

    actual = to_sorted_rows(names.cluster_company_names(records(spark, rows * 2)))

    assert actual == expected_clusters(
        [(row["record_id"], row["company"]) for row in rows]
    )
    assert Counter(size for *_, size in actual) == {9: 9, 3: 3, 2: 2, 1: 2}


def test_name_clusters_match_single_edit_anywhere_in_long_name(spark):
    long_name = "".join(str(number) for number in range(12_000))
    variants = [
        long_name,
        long_name[1:],
        long_name[:25_600] + "X" + long_name[25_600:],
        long_name[:-1] + "X",
    ]
    rows = [record(company=name) for name in [*variants, "XX" + long_name]]

    result_df = names.cluster_company_names(records(spark, rows)).select(
        "company", "cluster_size"
    )

    assert dict(to_sorted_rows(result_df)) == {
        **dict.fromkeys(variants, 4),
        "XX" + long_name: 1,
    }


def test_ranking_by_cluster_equals_ranking_renamed_records(spark, awkward_data_dir):
    rows = (
        tables.read_table(spark, awkward_data_dir, "incident_archive")
        .toArrow()
        .to_pylist()
    )
    clusters = expected_clusters([(row["record_id"], row["company"]) for row in rows])
    canonical = {name: cluster for name, _, cluster, _ in clusters}
    renamed = [
        {**row, "company": canonical.get(row["company"], row["company"])}
        for row in rows
    ]

    expected_df = report_results(records(spark, renamed), TOP_COMPANIES, [168])
    assert to_sorted_rows(
        names.top_companies_by_cluster(spark, awkward_data_dir)
    ) == to_sorted_rows(expected_df)


def test_route_groups(spark, folder):
    decoded_df = tables.feed_incidents(spark, folder, "route", "schools")
    incidents = [
        (route, schools) for route, schools in to_sorted_rows(decoded_df) if route
    ]
    counts = Counter(route for route, _ in incidents)
    routes_by_school = defaultdict(set)
    for route, schools in incidents:
        for school in filter(None, map(str.strip, schools.split(","))):
            routes_by_school[school].add(route)
    edges = [
        pair
        for routes in routes_by_school.values()
        for pair in itertools.pairwise(routes)
    ]

    assert to_sorted_rows(fleet.linked_route_groups(spark, folder)) == sorted(
        (route, min(group), len(group), sum(map(counts.get, group)))
        for group in brute_force.groups(counts, edges)
        for route in group
    )


def test_adjusted_delays(spark, folder):
    rows = set(
        read_archive_rows(
            spark, folder, "company", "borough", "reason", "delay_min", "record_id"
        )
    )
    valid_rows = [
        row for row in rows if row[0] is not None and row[1] and 1 <= row[3] <= 720
    ]
    delays = [row[3] for row in valid_rows]
    effects = brute_force.ridge_effects(
        [row[:3] for row in valid_rows], delays, penalty=10
    )

    expected = []
    for company in {row[0] for row in valid_rows}:
        company_delays = [row[3] for row in valid_rows if row[0] == company]
        adjusted = sum(delays) / len(delays) + float(effects[0, company])
        expected.append(
            (
                company,
                len(company_delays),
                sum(company_delays) / len(company_delays),
                adjusted,
            )
        )
    assert_same_rows(
        to_sorted_rows(companies.adjusted_company_delay(spark, folder)), expected
    )


def assert_lags_are_close(estimates, rows):
    lags = defaultdict(list)
    for company, occurred_at, ingested_at in rows:
        if company is not None:
            lag_ms = (ingested_at - occurred_at) // timedelta(milliseconds=1)
            bisect.insort(lags[company, get_window_start(occurred_at, 720)], lag_ms)

    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in lags.items()
    )
    for company, window, count, *estimated_lags in estimates:
        assert estimated_lags == sorted(estimated_lags)
        for quantile, lag in zip((0.5, 0.95, 0.99), estimated_lags):
            ranks = [
                n for n, value in enumerate(lags[company, window], 1) if value == lag
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_reporting_lag(spark, folder):
    rows = read_archive_rows(spark, folder, "company", "occurred_at", "ingested_at")
    assert_lags_are_close(
        to_sorted_rows(sketches.approx_reporting_lag(spark, folder)), rows
    )


def test_affected_buses(spark, folder):
    buses = defaultdict(list)
    for (occurred_at, borough, bus), hours in itertools.product(
        read_archive_rows(spark, folder, "occurred_at", "borough", "bus"),
        (24, 168, 720),
    ):
        if borough and bus:
            buses[hours, get_window_start(occurred_at, hours), borough].append(bus)

    actual = {
        row[:3]: row[3:]
        for row in to_sorted_rows(sketches.approx_affected_buses(spark, folder))
    }

    assert actual == {
        key: (len(bus_ids), pytest.approx(len(set(bus_ids)), rel=0.03))
        for key, bus_ids in buses.items()
    }


def test_sketches_stay_within_error_bounds_on_large_group(spark):
    large_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "'ALFA' AS company",
        "timestamp_seconds(id % 5 * 86400) AS occurred_at",
        "timestamp_seconds(id % 5 * 86400 + id * id % 99991) AS ingested_at",
        "'North' AS borough",
        "string(id % 49999) AS bus",
    )
    timestamp_rows = to_sorted_rows(large_df.drop("borough", "bus"))
    assert_lags_are_close(
        to_sorted_rows(sketches.reporting_lag(large_df)), timestamp_rows
    )
    daily_df = sketches.daily_bus_sketches(large_df)
    assert max(len(row.sketch) for row in daily_df.collect()) < 17_000
    assert sketches.estimate_affected_buses(
        daily_df, [168]
    ).first().buses == pytest.approx(49_999, rel=0.03)


def test_frequent_companies(spark, folder):
    incidents = to_sorted_rows(
        tables.feed_incidents(spark, folder, "occurred_at", "company")
    )
    counts = Counter(
        (get_window_start(ts, 168), name) for ts, name in incidents if name is not None
    )
    totals = Counter(week for week, _ in counts.elements())

    actual = to_sorted_rows(frequent_companies_stream(spark, folder))

    assert {row[:2] for row in actual} >= {
        k for k, n in counts.items() if n * 50 >= totals[k[0]]
    }
    for week, company, estimate, total in actual:
        assert total == totals[week] <= counts[week, company] * 100
        assert abs(estimate - counts[week, company]) <= 0.005 * total
