"""Write tables to a job's output folder, with one subfolder per table."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from matchcast.session import get_shuffle_partitions
from matchcast.sources import files
from matchcast.sources.scratch import get_shared_folder

logger = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 50


def write_table(
    table: DataFrame, location: str, partition_by: str | None = None
) -> None:
    """Overwrite a Parquet table and write its commit marker."""
    table.write.options(
        **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"},
        partitionOverwriteMode="static",
    ).parquet(location, mode="overwrite", partitionBy=partition_by)


class Outputs:
    """Writer for named tables under `folder`, which defaults to a new folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        if folder is None:
            folder = files.join_path(
                get_shared_folder(spark), f"matchcast-output-{uuid.uuid4().hex}"
            )
            logger.info("writing to %s", folder)
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        """Return the location of a named output."""
        return files.join_path(self.folder, name)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads it back."""
        write_table(table, self.path(name))
        return self.spark.read.schema(table.schema).parquet(self.path(name))

    def write_in_parts(
        self, name: str, table: DataFrame, partition_by: str, order_by: str
    ) -> None:
        """Write a sorted, partitioned table. Large partitions are split across tasks."""
        partitioned_df = table.repartitionByRange(
            get_shuffle_partitions(self.spark), partition_by, order_by
        )
        write_table(
            partitioned_df.sortWithinPartitions(partition_by, order_by),
            self.path(name),
            partition_by,
        )

    def write_csv(self, name: str, table: DataFrame) -> str:
        """Overwrite a CSV table, including a header row, and return its location."""
        location = self.path(f"{name}.csv")
        table.write.csv(
            location,
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return location

    def write_text(self, name: str, lines: DataFrame) -> None:
        """Overwrite a text output with a single-column DataFrame, preserving row order."""
        lines.write.mode("overwrite").text(self.path(name))

    def report(self, name: str, summary: DataFrame) -> DataFrame:
        """Write a small summary table and log up to `MAX_LOGGED_ROWS` of its rows."""
        written_df = self.write(name, summary)
        if logger.isEnabledFor(logging.INFO):
            for row in written_df.take(MAX_LOGGED_ROWS):
                logger.info("%s: %s", name, row.asDict())
        return written_df
