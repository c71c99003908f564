"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, zeroifnull

from schoolrun.functions.times import floor_div
from schoolrun.operators.closings import find_late_incidents, compute_window_close_times
from schoolrun.operators.effects import fit_effects, aggregate_cells
from schoolrun.operators.graph import connected_components
from schoolrun.operators.groups import with_group_aggregates
from schoolrun.operators.ranking import rank_all, top_k
from schoolrun.operators.running import (
    next_non_null,
    get_boundary_groups,
    with_range_segments,
    max_before,
    previous_value,
    running_sum,
    with_running_columns,
)
from schoolrun.operators.similarity import one_edit_links
from schoolrun.session import default_settings
from tests import brute_force
from tests.compare import to_sorted_rows
from tests.samples import at, make_dataframe

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


@few_examples
@given(
    values=st.dictionaries(
        st.tuples(st.sampled_from("ab"), st.integers(-20, 20)),
        st.none() | st.integers(-9, 9),
    ),
    width=st.sampled_from([None, 1, 4, 100]),
)
def test_running_columns_are_independent_of_segmentation(spark, values, width):
    df = make_dataframe(
        spark,
        [(*row_key, value) for row_key, value in values.items()],
        "key string, n int, x int",
    )
    column_specs = {
        "sum": running_sum(zeroifnull("x")),
        "max": max_before(col("x")),
        "last_n": previous_value(col("n")),
        "next_n": next_non_null(col("n")),
    }
    segment_cols = [floor_div(col("n"), width)] if width else []

    expected = []
    for (key, n), value in sorted(values.items()):
        group = {m: x for (other_key, m), x in values.items() if other_key == key}
        preceding = [x for m, x in group.items() if m < n and x is not None]
        last_n = max((m for m in group if m < n), default=None)
        next_n = min((m for m in group if m > n), default=None)
        total = sum(preceding) + (value or 0)
        expected.append(
            (key, n, value, total, max(preceding, default=None), last_n, next_n)
        )
    assert (
        to_sorted_rows(
            with_running_columns(df, ["key"], ["n"], segment_cols, column_specs)
        )
        == expected
    )


def test_range_segments_split_hot_key_with_tied_timestamps_evenly(spark):
    df = spark.range(900).selectExpr("'hot' AS key", "0 AS time", "id")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        segmented_df = with_range_segments(df, ["key"], ["time", "id"])

    segments = [segment for *_, segment in to_sorted_rows(segmented_df)]
    assert segments == sorted(segments)
    assert max(map(segments.count, set(segments))) < 450


def test_only_boundary_groups_need_values_propagated_across_segments(spark):
    df = spark.range(900).selectExpr(
        "if(id BETWEEN 200 AND 699, 100, id DIV 2) AS key",
        "id",
        "if(id % 330 = 0, id, NULL) AS x",
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        segmented_df = with_range_segments(df, ["key"], ["id"])
    boundary_df = get_boundary_groups(segmented_df, "key")
    column_specs = {"place": running_sum(lit(1)), "next_x": next_non_null(col("x"))}
    result_df = with_running_columns(
        segmented_df, ["key"], ["id"], ["segment"], column_specs, boundary_df
    ).drop("segment")

    input_rows, expected = to_sorted_rows(df), []
    for key, n, x in input_rows:
        group = [(m, y) for other_key, m, y in input_rows if other_key == key]
        next_x = next((y for m, y in group if m > n and y is not None), None)
        expected.append((key, n, x, sum(m <= n for m, _ in group), next_x))
    assert to_sorted_rows(result_df) == expected
    assert to_sorted_rows(boundary_df.groupBy("key").count()) == [(0, 2), (100, 500)]


@few_examples
@given(st.dictionaries(st.text("ab É𝔸ｚ", max_size=3), st.integers(0, 3)))
def test_rankings_order_by_points_then_code_point(spark, points):
    entries = [(0, *entry) for entry in points.items()]
    df = make_dataframe(spark, entries, "key int, name string, points int")
    ranked_names = sorted(points, key=lambda name: (-points[name], name))
    expected = [
        (0, name, points[name], rank) for rank, name in enumerate(ranked_names, 1)
    ]

    assert to_sorted_rows(rank_all(df, ["key"], "points", "name")) == sorted(expected)
    assert to_sorted_rows(top_k(df, ["key"], [desc("points"), "name"], 3)) == sorted(
        expected[:3]
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.sampled_from([-1, 0, 1, 2]), st.integers(0, 5))
    )
)
def test_window_close_times_and_late_incidents_match_brute_force(spark, time_offsets):
    epoch = at("1970-01-01")
    incidents = [
        (epoch + timedelta(hours=hours, seconds=seconds), epoch + timedelta(days=day))
        for hours, seconds, day in time_offsets
    ]
    df = make_dataframe(spark, incidents, "occurred_at timestamp, arrived_at timestamp")
    close_times = {
        row[:3]: row[3]
        for row in to_sorted_rows(compute_window_close_times(df, [2, 3], [1, 7_200]))
    }

    expected_late = []
    for allowance, hours, (occurred_at, arrived_at) in itertools.product(
        [1, 7_200], [2, 3], incidents
    ):
        window_start = occurred_at - (occurred_at - epoch) % timedelta(hours=hours)
        cutoff = window_start + timedelta(hours=hours, seconds=allowance)
        closed_at = min(
            (arrival for event_time, arrival in incidents if event_time >= cutoff),
            default=None,
        )
        assert close_times.get((allowance, hours, window_start)) == closed_at
        if closed_at and arrived_at > closed_at:
            expected_late.append((allowance, hours, occurred_at, arrived_at))

    late_df = find_late_incidents(df, [2, 3], [1, 7_200])
    assert to_sorted_rows(
        late_df.select("allowance_s", "window_hours", *df.columns)
    ) == sorted(expected_late)


def test_group_aggregates_treat_null_as_a_key(spark):
    df = make_dataframe(
        spark, [("a", 1), ("a", 2), (None, 3), (None, 4), ("", 5)], "key string, x int"
    )
    result_df = with_group_aggregates(df, ["key"], total=F.sum("x"))
    assert to_sorted_rows(result_df) == [
        (None, 3, 7),
        (None, 4, 7),
        ("", 5, 5),
        ("a", 1, 3),
        ("a", 2, 3),
    ]


@pytest.mark.parametrize("block_chars", [1, 2, 3, 256])
def test_texts_share_a_link_iff_within_one_edit(spark, block_chars):
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in itertools.product("1 𝔸", repeat=size)
    ]
    df = make_dataframe(
        spark, [(text, text) for text in texts], "node string, text string"
    )

    texts_by_link = defaultdict(set)
    for text, link in to_sorted_rows(one_edit_links(df, block_chars)):
        texts_by_link[link].add(text)

    linked_pairs = {
        pair
        for group in texts_by_link.values()
        for pair in itertools.combinations(sorted(group), 2)
    }
    all_pairs = itertools.combinations(sorted(texts), 2)
    assert linked_pairs == {
        pair for pair in all_pairs if brute_force.within_one_edit(*pair)
    }


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(rng.sample(range(150), 150)),
        *((200, leaf) for leaf in range(201, 300)),
        *(tuple(rng.sample(range(300, 400), 2)) for _ in range(45)),
    ]
    edges_df = make_dataframe(
        spark, [*edges, *edges[:9], (7, 7)], "node int, neighbour int"
    )

    components = defaultdict(list)
    for node, component in to_sorted_rows(connected_components(edges_df)):
        components[component].append(node)

    expected = brute_force.groups(itertools.chain(*edges), edges)
    assert sorted(components.values()) == sorted(map(sorted, expected))
    assert all(label in members for label, members in components.items())


def test_fitted_effects_match_dense_ridge_regression(spark):
    rng = random.Random(3)
    factors = ["a", "b", "c"]
    levels = [
        (rng.choice(["", "hot", "hot", *"pqr"]), rng.choice("xy"), rng.choice("x z"))
        for _ in range(200)
    ]
    targets = [len(a) * 5 + ord(b) + rng.random() * 9 for a, b, _ in levels]
    schema = "a string, b string, c string"
    train_df = make_dataframe(
        spark, [(*row, t) for row, t in zip(levels, targets)], f"{schema}, t double"
    )

    model = fit_effects(aggregate_cells(train_df, factors, col("t")), factors, 10.0)

    expected = brute_force.ridge_effects(levels, targets, 10.0)
    actual = {
        (factors.index(name), level): effect
        for name, level, effect in to_sorted_rows(model.table)
    }
    assert actual == pytest.approx(expected, abs=1e-8)
    unseen_df = model.predict(
        make_dataframe(spark, [("new", "x", None)], schema), "value"
    )
    assert unseen_df.first()["value"] == pytest.approx(
        sum(targets) / 200 + expected[1, "x"]
    )
