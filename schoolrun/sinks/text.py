"""Text reports: one file per window size, one line per window."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from schoolrun.files import HadoopDirectory


def publish_lines(lines: DataFrame, path: str, file_names: Mapping[int, str]) -> None:
    """Write the ``line`` column in window order to each window size's file in ``file_names``.

    Each file replaces its previous version, and readers never see a partial write. File size
    depends on the time range rather than the input volume, so a single task can write each file.
    """
    output_dir = HadoopDirectory(lines.sparkSession, path)
    staging_dir = f"_draft-{uuid4().hex}"
    writer = (
        lines.repartition(len(file_names), "window_hours")
        .sortWithinPartitions("window_hours", "window_start")
        .select("window_hours", "line")
        .write.partitionBy("window_hours")
        .option("maxRecordsPerFile", 0)
    )
    try:
        writer.text(f"{path}/{staging_dir}", compression="none")
        for window_hours, file_name in file_names.items():
            partition_dir = f"{staging_dir}/window_hours={window_hours}"
            if part_files := output_dir.names(f"{partition_dir}/part-*"):
                (part_file,) = part_files
                output_dir.move(f"{partition_dir}/{part_file}", file_name, replace=True)
            else:
                output_dir.create(file_name, "", replace=True)
    finally:
        output_dir.discard(staging_dir)


def publish_empty_file(spark: SparkSession, path: str, file_name: str) -> None:
    """Initialize a report as an empty file, overwriting any previous version."""
    HadoopDirectory(spark, path).create(file_name, "", replace=True)
