"""Single-file Parquet output for small results, read by dashboards and other tools."""

from uuid import uuid4

from pyspark.sql import DataFrame

from schoolrun.files import HadoopDirectory
from schoolrun.session import PARQUET_TIMESTAMP_CONF, default_settings

FILE_NAME = "summary.parquet"


def publish_summary(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to one Parquet file under ``path``, overwriting it, and read it back.

    A single task writes the file, so use this only for results that do not grow with the input,
    such as one row per day.
    """
    output_dir = HadoopDirectory(df.sparkSession, path)
    staging_dir = f"_draft-{uuid4().hex}"
    try:
        with default_settings(df.sparkSession, PARQUET_TIMESTAMP_CONF):
            df.repartition(1).write.option("maxRecordsPerFile", 0).parquet(
                f"{path}/{staging_dir}"
            )
        (part_file,) = output_dir.names(f"{staging_dir}/part-*")
        output_dir.move(f"{staging_dir}/{part_file}", FILE_NAME, replace=True)
    finally:
        output_dir.discard(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{FILE_NAME}")
