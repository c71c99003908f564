"""Tests that a single-row batch does not shuffle or rewrite thousands of stored rows.

Also checks that large batches are not repeatedly scanned or shuffled.
"""

import pytest
from pyspark.sql.functions import udf

from schoolrun.catalog import get_queries
from schoolrun.functions.incidents import MECHANICAL
from schoolrun.plans.versions import CurrentIncidents, IncidentHistory
from schoolrun.sources.tables import export_stream
from schoolrun.streaming.alerts import start_follow_up_alerts
from schoolrun.streaming.run import Run
from tests.samples import Inbox, at, line, message, record, write_tables

STORED_ROW_COUNT = 2_000


def recent_stages(spark):
    """Return Spark's task metrics for recent stages, keyed by stage ID."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = sc.statusStore().stageList(None, False, False, no_quantiles, None)
    java_stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages.take(300))
    return {stage.stageId(): stage for stage in java_stages}


def rows_moved_by_stage(spark):
    """Return the number of rows shuffled or written by each recent stage."""
    stages = recent_stages(spark).items()
    return {
        stage_id: stage.shuffleWriteRecords() + stage.outputRecords()
        for stage_id, stage in stages
    }


def run_and_get_stages(spark, query_name, data_dir, store_dir):
    """Run a query to update its store and return the stages it executed."""
    last_stage_id = max(recent_stages(spark), default=-1)
    get_queries()[query_name](spark, data_dir, store_dir)
    stages = recent_stages(spark).items()
    return [
        stage
        for stage_id, stage in stages
        if stage_id > last_stage_id and stage.numCompleteTasks()
    ]


def make_tables(keys, time):
    lines = {
        key: line(incident_no=key, company_text=key, delay_text=time[:2])
        for key in keys
    }
    arrived_at = at(f"2024-01-04T{time}")
    return {
        "feed_messages": [
            message(text, arrived_at, sender=key) for key, text in lines.items()
        ],
        "incident_archive": [
            record(at(f"2023-01-05T{time}"), company=key) for key in keys
        ],
    }


def with_read_counter(stream_df):
    """Return the instrumented stream and an accumulator that counts row reads."""
    read_counter = stream_df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        read_counter.add(1)
        return True

    return (
        stream_df.filter(udf(count_row, "boolean").asNondeterministic()()),
        read_counter,
    )


def make_four_hour_feed(spark, base_dir):
    """Create a stream of ``STORED_ROW_COUNT`` distinct incidents, one file per arrival hour."""
    inbox = Inbox(spark, base_dir)
    for hour in range(10, 14):
        keys = [f"{hour}-{n}" for n in range(STORED_ROW_COUNT // 4)]
        inbox.deliver(make_tables(keys, f"{hour}:00")["feed_messages"])
    return inbox.stream()


@pytest.mark.parametrize(
    "name",
    [
        "incident_upsert",
        "incident_history",
        "dedupe_feed_stream",
        "breakdown_follow_up_stream",
        "company_score_upsert_stream",
        "company_score_alert_stream",
        "silent_sender_stream",
    ],
)
def test_single_row_batch_shuffles_and_writes_few_rows(spark, tmp_path, output, name):
    session = spark.newSession()
    # Disable auto-broadcast, or Spark would broadcast this small table and skip the shuffle.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def measure_rows_moved(keys, time):
        last_stage_id = max(rows_moved_by_stage(spark), default=-1)
        get_queries()[name](
            session, write_tables(tmp_path, **make_tables(keys, time)), output
        )
        return sum(
            count
            for stage_id, count in rows_moved_by_stage(spark).items()
            if stage_id > last_stage_id
        )

    assert (
        measure_rows_moved(list(map(str, range(STORED_ROW_COUNT))), "09:00")
        >= STORED_ROW_COUNT
    )
    assert 0 < measure_rows_moved(["7"], "10:00") < 100


def test_history_shuffles_rows_only_for_batching_and_version_numbering(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path, **make_tables(list(map(str, range(STORED_ROW_COUNT))), "09:00")
    )
    stages = run_and_get_stages(spark, "incident_history", data_dir, output)
    assert (
        STORED_ROW_COUNT
        <= sum(stage.shuffleWriteRecords() for stage in stages)
        < 2.1 * STORED_ROW_COUNT
    )


def test_history_reads_feed_once_for_all_increments(spark, tmp_path, output):
    feed_df, read_counter = with_read_counter(make_four_hour_feed(spark, tmp_path))
    last_stage_id = max(recent_stages(spark), default=-1)
    history = IncidentHistory(spark, output).catch_up(feed_df, increments=2)
    stages = [
        stage
        for stage_id, stage in recent_stages(spark).items()
        if stage_id > last_stage_id
    ]

    assert read_counter.value == history.read().count() == STORED_ROW_COUNT
    # Scans: one to decode, two to batch, three to number versions, two of the later half for lookups.
    assert sum(stage.inputRecords() for stage in stages) <= 7 * STORED_ROW_COUNT


def test_current_incidents_reads_feed_once(spark, tmp_path, output, empty_data_dir):
    feed_df, read_counter = with_read_counter(make_four_hour_feed(spark, tmp_path))
    exports_df = export_stream(spark, empty_data_dir)
    current = CurrentIncidents(spark, output).catch_up(
        exports_df, feed_df, increments=3
    )
    assert (
        read_counter.value
        == current.table.log().count()
        == current.read().count()
        == STORED_ROW_COUNT
    )


def make_breakdowns(time):
    occurred_at = at(f"2023-01-05T{time}")
    return [
        record(occurred_at, bus=str(bus), reason=MECHANICAL)
        for bus in range(STORED_ROW_COUNT)
    ]


def test_first_follow_up_batch_runs_no_stages_for_empty_history(
    spark, tmp_path, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    archive_rows = make_breakdowns("09:00") + make_breakdowns("10:00")
    data_dir = write_tables(tmp_path, incident_archive=archive_rows)
    # Three stages find the new records, six pair them, and two write them.
    assert (
        len(run_and_get_stages(session, "breakdown_follow_up_stream", data_dir, output))
        <= 11
    )


def test_later_follow_up_batches_compute_vehicle_keys_once(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path, "incident_archive")
    for time in ("09:00", "10:00"):
        inbox.deliver(make_breakdowns(time))
        records_df, read_counter = with_read_counter(inbox.stream())
        with Run(spark, output) as run:
            alerts = start_follow_up_alerts(records_df, run)

    assert alerts.read().count() == STORED_ROW_COUNT
    # One scan for the vehicle lookup keys and one for the records themselves.
    assert read_counter.value == 2 * STORED_ROW_COUNT
