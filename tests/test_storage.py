"""Test storage of result tables and intermediate data."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error

from schoolrun.operators.windows import add_up
from schoolrun.scratch import (
    broadcast_if_small,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from schoolrun.session import default_settings
from schoolrun.sinks.table import Table
from schoolrun.sinks.text import publish_lines
from tests.compare import to_sorted_rows
from tests.samples import at, make_dataframe

SCHEMA = "part bigint, name string, total bigint"
combine = partial(add_up, keys=["part", "name"])


@pytest.fixture
def table(spark, output):
    initial_df = make_dataframe(spark, [(1, "a", 1), (2, "b", 2)], SCHEMA)
    return Table(spark, output, partition_by="part").replace(
        initial_df, position=0, source="export"
    )


def test_read_requires_schema_or_commit(spark, output):
    assert Table(spark, output, SCHEMA).read().dtypes[0] == ("part", "bigint")
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read({"2"}).inputFiles()
    table.merge(
        make_dataframe(spark, [(1, "a", 10), (3, "c", 3)], SCHEMA), combine, position=1
    )

    reopened = Table(spark, table.path)
    assert to_sorted_rows(reopened.read()) == [(1, "a", 11), (2, "b", 2), (3, "c", 3)]
    assert reopened.read({"2"}).inputFiles() == unaffected_files
    assert reopened.notes == {"position": 1, "source": "export"}


def test_write_at_already_committed_position_is_skipped(spark, table):
    for position in (1, 1, 0):
        table.merge(
            make_dataframe(spark, [(1, "a", 10)], SCHEMA), combine, position=position
        )
    assert to_sorted_rows(table.read()) == [(1, "a", 11), (2, "b", 2)]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "total", raise_error(lit("made-up failure")).cast("long")
    )
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        table.merge(failing_df, combine, position=1)

    assert to_sorted_rows(Table(spark, table.path).read()) == [(1, "a", 1), (2, "b", 2)]
    assert not table.has_reached(1)


def test_existing_reads_keep_snapshot_and_new_reads_see_latest_version(spark, table):
    reader = Table(spark, table.path)
    snapshot_df = reader.read()
    table.replace(make_dataframe(spark, [(5, "e", 5)], SCHEMA))

    assert to_sorted_rows(snapshot_df) == [(1, "a", 1), (2, "b", 2)]
    assert to_sorted_rows(reader.read()) == [(5, "e", 5)]


def test_only_new_keys_are_inserted(spark, table):
    table.insert_new(
        make_dataframe(spark, [(1, "a", 9), (1, "z", 9)], SCHEMA), ["name"]
    )
    assert to_sorted_rows(table.read()) == [(1, "a", 1), (1, "z", 9), (2, "b", 2)]


def test_upsert_writes_only_affected_keys_and_compaction_merges_them(
    spark, output, monkeypatch
):
    monkeypatch.setattr("schoolrun.sinks.table.PACK_WRITES", 3)
    table = Table(spark, output, SCHEMA, partition_by="part", key=["name"])
    table.append(make_dataframe(spark, [(1, "a", 1), (1, "b", 2)], SCHEMA))
    for total, log_row_count in [(11, 3), (21, 2), (31, 3)]:
        table.upsert(make_dataframe(spark, [(1, "a", 10)], SCHEMA), combine)
        assert to_sorted_rows(Table(spark, output).read()) == [
            (1, "a", total),
            (1, "b", 2),
        ]
        assert table.log().count() == log_row_count


def test_appends_are_compacted_without_deleting_old_files(spark, table, monkeypatch):
    monkeypatch.setattr("schoolrun.sinks.table.PACK_WRITES", 2)
    unaffected_files = table.read({"2"}).inputFiles()
    for position in (1, 2, 3):
        table.append(
            make_dataframe(spark, [(1, "z", position)], SCHEMA), position=position
        )

    assert to_sorted_rows(table.read()) == [
        (1, "a", 1),
        *((1, "z", n) for n in (1, 2, 3)),
        (2, "b", 2),
    ]
    assert len(table.read().inputFiles()) == 2
    assert table.read({"2"}).inputFiles() == unaffected_files
    assert table.notes["position"] == 3
    assert [Path(folder).is_dir() for folder in table.retired_folders()] == [True] * 5


def test_appends_to_unpartitioned_table_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr("schoolrun.sinks.table.PACK_WRITES", 3)
    table = Table(spark, output)
    for number in range(4):
        table.append(make_dataframe(spark, [(number,)], "number int"))

    assert to_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,)]
    assert len(table.retired_folders()) == 3


def test_failed_task_attempt_leaves_no_partial_output(spark, output):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(0, 100, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    table = Table(spark, output, partition_by="part", regroup=False)
    table.append(df.withColumn("part", col("id") % 2))

    assert to_sorted_rows(table.read()) == [
        (number, number % 2) for number in range(100)
    ]


def test_publishes_one_sorted_file_per_window_size_even_if_empty(spark, output):
    daily_rows = [
        (24, at(f"2024-01-{day}"), f"line {50 - day}") for day in range(30, 10, -1)
    ]
    schema = "window_hours int, window_start timestamp, line string"
    lines_df = make_dataframe(
        spark, [*daily_rows, (168, at("2024-01-04"), "week")], schema
    ).repartition(4)

    publish_lines(
        lines_df, output, {24: "days.txt", 168: "weeks.txt", 720: "blocks.txt"}
    )

    assert {path.name: path.read_text() for path in Path(output).glob("[!.]*")} == {
        "days.txt": "".join(f"{text}\n" for *_, text in reversed(daily_rows)),
        "weeks.txt": "week\n",
        "blocks.txt": "",
    }


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    small_df, large_df = (
        make_dataframe(spark, [("x" * length,)], "name string")
        for length in (10, 2_000)
    )
    assert broadcast_if_small(large_df, max_bytes=1_000) is large_df
    assert broadcast_if_small(small_df, max_bytes=1_000) is not small_df


def test_scratch_scope_removes_only_its_own_intermediate_data(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )

    assert get_scratch_root(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {user_key: 99, unset_key: 5}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("3", "5")
    assert spark.conf.get(unset_key, None) is None
