"""Ingestion of delivered CSV files into typed tables.

Columns are resolved by header name. Rejected files and lines go to `<kind>_quarantine` with a
reason, and valid lines go to `<kind>_rows`. Every file is logged in `<kind>_files`, which makes
ingestion idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators.ordering import with_row_number
from matchcast.sources.deliveries import DeliveryStore, check_headers
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.outputs import Outputs


def check_file_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each file's header against the required columns for its kind, without ingesting it."""
    return check_headers(Inputs(spark, source).deliveries())


def ingest_result_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest new result files and return all result rows ingested so far."""
    store = DeliveryStore(Outputs(spark, output_dir), "results")
    return store.load(Inputs(spark, source).deliveries()).rows()


def ingest_ranking_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest new ranking files and return all ranking rows ingested so far."""
    store = DeliveryStore(Outputs(spark, output_dir), "rankings")
    return store.load(Inputs(spark, source).deliveries()).rows()


def ingest_fixture_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest new fixture files and write `fixtures`, numbered by `position` in delivery order.

    Fixtures have no natural key and a team pair may repeat, so `position` is the surrogate key.
    """
    outputs = Outputs(spark, output_dir)
    ingested_df = (
        DeliveryStore(outputs, "fixtures")
        .load(Inputs(spark, source).deliveries())
        .rows()
    )
    numbered_df = with_row_number(ingested_df, ["file_id", "line_no"], "position")
    return outputs.write(
        "fixtures",
        numbered_df.select("file_id", "line_no", "position", "home_team", "away_team"),
    )
