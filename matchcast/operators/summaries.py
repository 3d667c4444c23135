"""Helpers for building small summary tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.functions.rows import struct_array


def summarize(df: DataFrame, summaries: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Return one row per summary, where each maps the same column names to global aggregates.

    The summary rows are returned even if `df` is empty.
    """
    return df.agg(struct_array(summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids running a Python task on every read."""
    schema = StructType.fromDDL(schema_ddl)
    columns = [pa.array(values) for values in zip(*rows, strict=True)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)
