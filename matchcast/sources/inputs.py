"""Read input tables from Parquet or CSV with a header row and apply their declared schemas."""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.functions.csv_text import parse_or_fail, unquote
from matchcast.operators.ordering import with_row_number
from matchcast.sources import files, schemas
from matchcast.sources.csv_tables import read_fields
from matchcast.sources.delivered_files import Deliveries, DeliveryFolders, DeliveryTable
from matchcast.sources.keyed_table import KeyedTable
from matchcast.sources.schemas import TableSchema
from matchcast.sources.scratch import materialize

# A folder containing `<table>.parquet`, `<table>.csv` or `<table>`, or a mapping of table names to
# locations.
Source = str | Mapping[str, str]


class Inputs:
    """Reader for a job's input tables. Keyword arguments add extra columns by name and SQL type."""

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source

    def matches(self, **extra_columns: str) -> DataFrame:
        """Read match results, one row per listed match."""
        return self.table(schemas.MATCH_RESULTS.extended(**extra_columns))

    def rankings(self, **extra_columns: str) -> DataFrame:
        """Read team rankings, one row per team entry in a published ranking."""
        return self.table(schemas.TEAM_RANKINGS.extended(**extra_columns))

    def fixtures(self) -> DataFrame:
        """Read fixtures, one row per match to predict."""
        return self.table(schemas.FIXTURES)

    def tips(self) -> DataFrame:
        """Read league tips, one row per score submitted to a prediction league."""
        return self.table(schemas.LEAGUE_TIPS)

    def networks(self, model_dir: str | None = None) -> DataFrame:
        """Read saved networks, one row per hidden unit, from `model_dir` or else the inputs."""
        model_inputs = self if model_dir is None else Inputs(self._spark, model_dir)
        return model_inputs.table(schemas.SAVED_NETWORKS)

    def deliveries(self) -> Deliveries:
        """Return the delivered CSV files, from a table of file contents or folders of raw files."""
        location = self.locate(schemas.CSV_FILES)
        folders = [files.join_path(location, kind) for kind in schemas.DELIVERY_COLUMNS]
        if existing_folders := [
            folder for folder in folders if files.exists(self._spark, folder)
        ]:
            return DeliveryFolders.listed(self._spark, existing_folders)
        return DeliveryTable(read_table(self._spark, location, schemas.CSV_FILES))

    def table(self, schema: TableSchema) -> DataFrame:
        """Read the input table described by `schema`."""
        return read_table(self._spark, self.locate(schema), schema)

    def stream(
        self, schema: TableSchema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table's existing and newly arriving Parquet files as a stream."""
        location = self.locate(schema)
        read_parquet(self._spark, location, schema)
        if files.is_file(self._spark, location):
            # The streaming file source needs a folder or a glob, so wrap a single file in a glob.
            folder, separator, name = location.rpartition("/")
            location = f"{folder}{separator}{{{name}}}"
        reader = self._spark.readStream.schema(schema.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(location).select(*schema.columns)

    def locate(self, schema: TableSchema) -> str:
        """Resolve a table's storage location."""
        if isinstance(self._source, Mapping):
            base_path = self._source.get(schema.name)
        else:
            base_path = files.join_path(self._source, schema.name)
        if base_path is not None:
            for location in (
                f"{base_path}.parquet",
                f"{base_path}.csv",
                str(base_path),
            ):
                if files.exists(self._spark, location):
                    return location
        raise InputError(f"table {schema.name} not found in {self._source}")


def read_table(spark: SparkSession, location: str, schema: TableSchema) -> DataFrame:
    """Read CSV if the location ends in `.csv`, otherwise plain or versioned Parquet."""
    if location.lower().rstrip("/").endswith(".csv"):
        return read_csv(spark, location, schema)
    if schema.position_id and (
        keyed_table := KeyedTable.at(spark, location, [schema.position_id])
    ):
        return _apply_schema(keyed_table.read(), schema, location)
    return read_parquet(spark, location, schema)


def read_parquet(spark: SparkSession, location: str, schema: TableSchema) -> DataFrame:
    """Read the declared columns of a Parquet table. An empty folder yields an empty table."""
    try:
        df = spark.read.parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        df = spark.read.schema(schema.ddl).parquet(location)
    return _apply_schema(df, schema, location)


def read_csv(spark: SparkSession, location: str, schema: TableSchema) -> DataFrame:
    """Read the declared columns from CSV files by header name. Malformed input fails the job.

    Missing trailing fields are null. All files under one location must have the same header.
    Use the ingest jobs for deliveries that vary in layout or whose bad lines should be quarantined.
    """
    column_names, records = read_fields(spark, location)
    text_columns = [
        F.nullif(unquote(F.get("fields", column_names.index(name))), F.lit("")).alias(
            name
        )
        for name in dict.fromkeys(column_names)
    ]
    text_df = records.select(*text_columns, F.col("place").alias("_place"))
    _require_columns(text_df, schema.data_columns, location)
    typed_columns = [
        parse_or_fail(name, dtype).alias(name)
        for name, dtype in schema.columns.items()
        if name in column_names
    ]
    extra_columns = _extra_columns(text_df.drop("_place"), schema)
    if len(typed_columns) == len(schema.columns):
        return text_df.select(*typed_columns, *extra_columns)
    positioned_df = materialize(
        text_df.select(*typed_columns, *extra_columns, "_place")
    )
    return with_row_number(positioned_df, ["_place"], schema.position_id).select(
        *schema.columns, *extra_columns
    )


def _apply_schema(df: DataFrame, schema: TableSchema, location: str) -> DataFrame:
    _require_columns(df, schema.columns, location)
    typed_columns = [F.col(name).cast(dtype) for name, dtype in schema.columns.items()]
    return df.select(*typed_columns, *_extra_columns(df, schema))


def _extra_columns(df: DataFrame, schema: TableSchema) -> list[str]:
    extra_columns = (
        df.drop(*schema.columns).columns if schema.keeps_other_columns else []
    )
    return ["`" + name.replace("`", "``") + "`" for name in extra_columns]


def _require_columns(
    df: DataFrame, required_columns: Iterable[str], location: str
) -> None:
    if missing := [name for name in required_columns if name not in df.columns]:
        raise InputError(f"{location} lacks the column(s) {', '.join(missing)}")
