"""Test data builders. All names and incidents in the tests are synthetic."""

import itertools
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from schoolrun.operators.cleaning import with_slot
from schoolrun.operators.decoding import FIELD_COUNT, FIELD_POSITIONS
from schoolrun.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = itertools.count(1)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def line(time: str | datetime = "2024-01-04T08:00:00.000", **given: str) -> str:
    """Build a delimited incident line, using valid defaults for unspecified fields."""
    time_text = (
        time if isinstance(time, str) else time.isoformat(timespec="milliseconds")
    )
    defaults = {
        "borough": "North",
        "reason": "Other",
        "company_text": "ALFA",
        "delay_text": "10",
    }
    fields = [""] * FIELD_COUNT
    for name, value in {**defaults, "time_text": time_text, **given}.items():
        fields[FIELD_POSITIONS[name]] = value
    return ";".join(fields)


def message(
    payload: str | bytes | None, arrived_at: datetime = at("2024-02-01"), **given
) -> dict:
    message_id = next(_ids)
    return {
        "message_id": message_id,
        "partition_no": 0,
        "log_offset": message_id,
        "arrived_at": arrived_at,
        "payload": f"{payload}\n".encode() if isinstance(payload, str) else payload,
        **given,
    }


def record(occurred_at: datetime = at("2023-01-05T08:00"), **given) -> dict:
    return {
        "record_id": next(_ids),
        "occurred_at": occurred_at,
        "ingested_at": occurred_at,
        "borough": "North",
        "delay_min": 10,
        "reason": "Other",
        "company": "ALFA",
        "route": "R1",
        "bus": "V1",
        **given,
    }


def arrow_table(rows: list[dict | tuple], schema: str) -> pa.Table:
    column_types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(column_types))


def make_dataframe(
    spark: SparkSession, rows: list[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows, interpreting timestamps as UTC."""
    return spark.createDataFrame(arrow_table(rows, schema))


def messages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_dataframe(spark, rows, SCHEMAS["feed_messages"])


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return with_slot(make_dataframe(spark, rows, SCHEMAS["incident_archive"]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append two Parquet files to each input table. Omitted tables get files with no rows."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for part in range(2):
            table = arrow_table(tables.get(name, [])[part::2], schema)
            pq.write_table(
                table, data_dir / f"{name}.parquet" / f"part-{next(_ids)}.parquet"
            )
    return str(data_dir)


class Inbox:
    """A file-based streaming source that tests write Parquet batches to."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, table_name: str = "feed_messages"
    ):
        self._spark = spark
        self._schema = SCHEMAS[table_name]
        self.folder = base_dir / "inbox"
        self.folder.mkdir()

    def deliver(self, rows: list[dict]) -> None:
        pq.write_table(arrow_table(rows, self._schema), self.folder / "_incoming")
        (self.folder / "_incoming").rename(self.folder / f"{next(_ids):09d}.parquet")

    def stream(self) -> DataFrame:
        df = self._spark.readStream.schema(self._schema).parquet(str(self.folder))
        return with_slot(df) if "occurred_at" in df.columns else df
