"""Strict reader for CSV files with a header row that never drops or truncates records.

Spark's CSV parser accepts unclosed quotes and drops extra fields, so it is used only to read raw
lines. These are then split into fields by the same strict rules as delivered files.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from matchcast.functions.csv_text import split_fields, split_records

LINE_BREAKS_SETTING = "spark.matchcast.csvLineBreaks"

_MAX_PREVIEW_CHARS = 200

# Disable quoting and use a separator that does not occur in text, so each line is a single field.
_RAW_LINE_OPTIONS = {
    "header": True,
    "quote": "",
    "sep": "\x1f\x1e\x1d",
    "mode": "FAILFAST",
}


def read_fields(spark: SparkSession, location: str) -> tuple[list[str], DataFrame]:
    """Return the column names and each record's still-quoted `fields` and source position, `place`.

    By default each line is a record and files are split across tasks. If `LINE_BREAKS_SETTING` is
    true, quoted fields may span lines and each file is read by a single task. Malformed quoting,
    extra fields or a header mismatch raise an error that names the file. Empty lines are skipped.
    """
    first_row = spark.read.text(location).filter(F.col("value") != "").first()
    header = first_row.value if first_row else ""
    column_names = next(csv.reader([header]))
    is_multiline = spark.conf.get(LINE_BREAKS_SETTING, "false").lower() == "true"
    records = (_read_multiline_records if is_multiline else _read_line_records)(
        spark, location, header
    )

    error_message = "broken quoting"
    if not is_multiline:
        error_message += (
            f" (or a line break in a field, which needs {LINE_BREAKS_SETTING})"
        )
    fields = F.coalesce(
        split_fields(F.col("record")), _raise_parse_error(error_message)
    )
    # A generator is evaluated once per row, even if the query selects no columns.
    split_df = records.withColumn("fields", F.explode(F.array(fields)))
    field_count_check = F.when(
        F.size("fields") > len(column_names), _raise_parse_error("surplus fields")
    ).otherwise(True)
    return column_names, split_df.filter(field_count_check).select("fields", "place")


def _read_line_records(spark: SparkSession, location: str, header: str) -> DataFrame:
    # Using the header line as the only column's name makes Spark validate every file's header.
    schema = StructType().add(header, StringType())
    lines = spark.read.csv(location, schema, enforceSchema=False, **_RAW_LINE_OPTIONS)
    line = F.col("`" + header.replace("`", "``") + "`")
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return lines.select(line.alias("record"), position.alias("place"))


def _read_multiline_records(
    spark: SparkSession, location: str, header: str
) -> DataFrame:
    file_contents = spark.read.text(location, wholetext=True)
    records = file_contents.select(
        "_metadata.file_path",
        F.posexplode(split_records(F.col("value"))).alias("index", "record"),
    ).withColumn("place", F.struct("file_path", "index"))
    is_data = F.when(F.col("index") > 0, True).when(F.col("record") == header, False)
    return records.filter(is_data.otherwise(_raise_parse_error("another header")))


def _raise_parse_error(message: str) -> Column:
    preview = F.left("record", F.lit(_MAX_PREVIEW_CHARS))
    return F.raise_error(
        F.format_string(f"{message} in %s: %s", "place.file_path", preview)
    )
