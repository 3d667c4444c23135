"""Read delivered CSV files as numbered lines annotated with their file's header metadata.

Deliveries arrive either as a table with one row per file and its contents in `body`, or as raw
files in one folder per kind. Each line is a record and whitespace is preserved. Both forms produce
the same schema: `file_id`, `file_name`, `kind`, the `header` column names, the `missing` required
columns, a nullable `file_problem`, and the `line` with its zero-based `index`. Every file has a row
with index 0, even if it is empty.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.csv_text import split_fields, split_lines, unquote
from matchcast.operators.joins import Lookup
from matchcast.operators.ordering import with_row_number
from matchcast.sources.schemas import DELIVERY_COLUMNS
from matchcast.sources.scratch import materialize

_FILE_COLUMNS = ["file_id", "file_name", "kind", "header", "missing", "file_problem"]


@dataclass(frozen=True)
class DeliveryTable:
    """Deliveries stored as a table of file contents, keyed by `file_id`."""

    files: DataFrame

    def of_kind(self, kind: str) -> "DeliveryTable":
        """Filter to files of the given kind."""
        return DeliveryTable(self.files.filter(F.col("kind") == kind))

    def without(self, loaded_files: DataFrame) -> "DeliveryTable":
        """Exclude files whose `file_id` is in `loaded_files`."""
        return DeliveryTable(self.files.join(loaded_files, "file_id", "left_anti"))

    def lines(self) -> DataFrame:
        """Return one row per line of each file."""
        split_df = self.files.withColumn(
            "lines", split_lines(F.coalesce("body", F.lit("")))
        )
        with_header_df = _with_header(
            split_df, F.col("lines")[0], F.zeroifnull(F.length("body")) == 0
        )
        return with_header_df.select(
            *_FILE_COLUMNS, F.posexplode_outer("lines").alias("index", "line")
        )


@dataclass(frozen=True)
class DeliveryFolders:
    """Deliveries stored as raw files, with the kind taken from the parent folder's name.

    Within a kind, a file is identified by `file_name`, regardless of its modification time or of
    other files being added or removed. Spark does not list zero-byte files.
    """

    files: DataFrame
    folders: list[str]

    @classmethod
    def listed(cls, spark: SparkSession, folders: list[str]) -> "DeliveryFolders":
        """List the current files and assign ids from 1 in order of modification time."""
        listing = spark.read.format("binaryFile").load(folders)
        arrival_time = F.unix_micros("modificationTime").alias("arrived")
        return cls(
            _assign_file_ids(listing.select(*_file_key(), arrival_time), 0), folders
        )

    def of_kind(self, kind: str) -> "DeliveryFolders":
        """Filter to files of the given kind."""
        kind_folders = [
            folder for folder in self.folders if folder.endswith(f"/{kind}")
        ]
        return DeliveryFolders(
            self.files.filter(F.col("kind") == kind), kind_folders or self.folders
        )

    def without(self, loaded_files: DataFrame) -> "DeliveryFolders":
        """Exclude files named in `loaded_files` and assign the rest ids above its maximum."""
        max_file_id = loaded_files.agg(F.max("file_id")).first()[0] or 0
        new_files = self.files.drop("file_id").join(
            loaded_files, "file_name", "left_anti"
        )
        return replace(self, files=_assign_file_ids(new_files, max_file_id))

    def lines(self) -> DataFrame:
        """Return one row per line of each file. Large files are read and numbered in parallel."""
        file_lookup, stats = Lookup.measured(self.files, earliest=F.min("arrived"))
        # Spark prunes files by metadata, so those older than every selected file are not opened.
        earliest_arrival = F.timestamp_micros(F.lit(stats["earliest"]).cast("long"))
        raw_lines = self.files.sparkSession.read.text(self.folders, lineSep="\n")
        positioned_lines = raw_lines.filter(
            F.col("_metadata.file_modification_time") >= earliest_arrival
        ).select(
            *_file_key(),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
        join_keys = {"kind": "kind", "file_name": "file_name"}
        matched_lines = file_lookup.attach(
            materialize(positioned_lines), join_keys, "place", "inner"
        )
        numbered_lines = with_row_number(
            matched_lines.select("file_id", "place", "line"),
            ["place"],
            "no",
            ["file_id"],
        )
        lines = materialize(
            numbered_lines.selectExpr("file_id", "int(no - 1) AS index", "line")
        )

        files_with_first_line = file_lookup.table.join(
            lines.filter("index = 0"), "file_id", "left"
        )
        header_lookup = Lookup.of(
            _with_header(files_with_first_line, F.col("line"), F.isnull("line"))
        )
        header_lines = header_lookup.table.fillna({"index": 0, "line": ""})
        data_lines = header_lookup.select(*_FILE_COLUMNS).attach(
            lines.filter("index > 0"), {"file_id": "file_id"}, "index"
        )
        return header_lines.select(data_lines.columns).union(data_lines)


Deliveries = DeliveryTable | DeliveryFolders


def _file_key() -> list[Column]:
    path_segments = F.split("_metadata.file_path", "/")
    # Paths are percent-encoded, but unlike in a query string a plus sign is literal.
    file_name = F.url_decode(
        F.replace(F.element_at(path_segments, -1), F.lit("+"), F.lit("%2B"))
    )
    return [F.element_at(path_segments, -2).alias("kind"), file_name.alias("file_name")]


def _assign_file_ids(listing: DataFrame, offset: int) -> DataFrame:
    numbered_files = with_row_number(
        listing, ["arrived", "kind", "file_name"], "file_id"
    )
    return numbered_files.withColumn("file_id", F.col("file_id") + offset)


def _with_header(files: DataFrame, first_line: Column, is_empty: Column) -> DataFrame:
    empty_array = F.array().cast("array<string>")
    required_columns = F.coalesce(
        *[
            F.when(F.col("kind") == kind, F.lit(list(columns)))
            for kind, columns in DELIVERY_COLUMNS.items()
        ],
        empty_array,
    )
    header = F.transform(split_fields(first_line), unquote)
    file_error = F.when(is_empty, "empty").when(
        F.size("missing") > 0, "missing_columns"
    )
    return (
        files.withColumn("header", F.coalesce(header, empty_array))
        .withColumn("missing", F.array_except(required_columns, "header"))
        .withColumn("file_problem", file_error)
    )
