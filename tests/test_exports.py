"""Tests for reading and loading directories of export files."""

import gzip
from datetime import timedelta

import pytest
from pyspark.sql.types import StructType

from schoolrun.plans.export_load import ExportStore
from schoolrun.session import default_settings
from schoolrun.sources.exports import scan_exports
from schoolrun.sources.tables import SCHEMAS
from schoolrun.sources.topic import read_messages
from schoolrun.streaming.run import Run
from tests.compare import to_sorted_rows
from tests.samples import at, line

START = at("2024-01-04T08:00")
SMALL_BLOCKS_CONF = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "weekly exports").mkdir()
    return tmp_path / "weekly exports"


def test_scan_skips_headers_and_preserves_raw_lines(spark, folder):
    edge_cases = [
        '"quoted, with;comma',
        "#no comment",
        "back\\slash\\",
        " padded\t",
        "\x00nul",
        "é𝔸",
    ]
    (folder / "a.csv").write_text(
        "\r\n".join(["header", *edge_cases * 40]), "utf-8", newline=""
    )
    (folder / "b.csv.gz").write_bytes(gzip.compress(f"{line()}\nzipped\n\n".encode()))

    with default_settings(spark, SMALL_BLOCKS_CONF):
        scanned_rows = to_sorted_rows(scan_exports(spark, str(folder)))

    assert scanned_rows == sorted((text,) for text in [*edge_cases * 40, "zipped", ""])


def test_reads_exports_as_message_stream(spark, folder, output):
    (folder / "a.csv").write_text("\nfirst\n")
    with Run(spark, output) as run:
        table = run.append(read_messages(spark, f"exports:{folder}"), "lines")
    assert to_sorted_rows(table.read().select("payload")) == [(b"first",)]
    expected_schema = StructType.fromDDL(SCHEMAS["feed_messages"])
    assert table.read().schema.simpleString() == expected_schema.simpleString()


def test_every_data_line_is_loaded_or_quarantined(spark, folder, output):
    times = [START + timedelta(seconds=seconds) for seconds in (5.9, 5.1, 4.9, 60)]
    data_lines = [
        line(times[0]),
        "",
        line(times[1]),
        line("never"),
        "a;b",
        *map(line, times[2:]),
    ]
    (folder / "a+b 100%.csv").write_text(
        "\n".join([line(at("2030-01-01")), *data_lines])
    )
    (folder / "empty.csv").write_text("header\n")

    store = ExportStore(spark, output).load(str(folder))

    assert to_sorted_rows(store.ledger()) == [
        ("a+b 100%.csv", 7, 4, 2, 1, times[2], times[3], 1),
        ("empty.csv", 0, 0, 0, 0, None, None, 0),
    ]
    assert to_sorted_rows(store.incidents().select("occurred_at")) == [
        (time,) for time in sorted(times)
    ]
    assert to_sorted_rows(
        store.quarantine().select("row_no", "line_text", "reject_reason")
    ) == [
        (3, "", "field_count"),
        (5, line("never"), "timestamp"),
        (6, "a;b", "field_count"),
    ]


def test_detects_out_of_order_rows_across_splits_and_part_files(spark, folder, output):
    descending_lines = [line(START - timedelta(minutes=n)) for n in range(60)]
    (folder / "big").mkdir()
    (folder / "big" / "part-0").write_text(
        "\n".join(["header", *descending_lines[:30], *["x" * 99] * 20])
    )
    (folder / "big" / "part-1").write_text(
        "\n".join(["header", *descending_lines[30:]])
    )

    with default_settings(spark, SMALL_BLOCKS_CONF):
        ledger_df = ExportStore(spark, output).load(str(folder)).ledger()

    assert to_sorted_rows(
        ledger_df.select("file_name", "data_lines", "steps_back")
    ) == [("big", 80, 59)]


def test_load_is_idempotent(spark, folder, output):
    (folder / "a.csv").write_text(f"header\n{line()}\n{line()}\ncut\n")
    ExportStore(spark, output).load(str(folder))
    (folder / "b.csv").write_text(f"header\n{line()}\n")

    store = ExportStore(spark, output).load(str(folder)).load(str(folder))

    assert to_sorted_rows(store.incidents().select("file_name")) == [
        ("a.csv",),
        ("a.csv",),
        ("b.csv",),
    ]
    assert store.quarantine().count() == 1


def test_incremental_load_reads_only_new_files(spark, folder, output):
    (folder / "old.csv.gz").write_bytes(gzip.compress(f"header\n{line()}\n".encode()))
    ExportStore(spark, output).load(str(folder))
    # Corrupt the loaded file so that any attempt to read it again fails.
    (folder / "old.csv.gz").write_text("no longer zipped")
    (folder / "new [1] {a,b}*.csv").write_text(f"header\n{line()}\n")
    (folder / "_upload").write_text(f"header\n{line()}\n")

    store = ExportStore(spark, output).load(str(folder))

    loaded_df = store.incidents().select("file_name")
    assert to_sorted_rows(loaded_df) == [("new [1] {a,b}*.csv",), ("old.csv.gz",)]
