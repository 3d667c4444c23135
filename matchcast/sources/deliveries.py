"""Header validation, parsing and exactly-once loading of delivered CSV files.

Column order varies between files, so each line carries the column positions derived from its
file's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.csv_text import (
    null_if_missing,
    split_fields,
    try_parse,
    unquote,
)
from matchcast.session import run_concurrently
from matchcast.sources import files
from matchcast.sources.delivered_files import Deliveries
from matchcast.sources.outputs import Outputs, write_table
from matchcast.sources.schemas import DELIVERY_COLUMNS
from matchcast.sources.scratch import materialize, scratch_scope


def check_headers(deliveries: Deliveries) -> DataFrame:
    """Return each file's `status`, the `missing_columns` for its kind and its `data_lines` count."""
    missing_columns = F.array_join("missing", ",").alias("missing_columns")
    data_line_count = F.count_if((F.col("index") > 0) & (F.col("line") != "")).alias(
        "data_lines"
    )
    status = F.when(F.col("data_lines") == 0, "no_rows").otherwise("ok")
    return (
        deliveries.lines()
        .groupBy("file_id", "kind", "file_problem", missing_columns)
        .agg(data_line_count)
        .withColumn("status", F.coalesce("file_problem", status))
        .select("file_id", "kind", "status", "missing_columns", "data_lines")
    )


def parse_lines(deliveries: Deliveries, kind: str) -> DataFrame:
    """Parse the header and non-empty lines of each `kind` file into a typed, materialized table.

    `reason` is null for valid lines, and only rejected lines keep their raw text. All lines of a
    rejected file carry the file-level reason. Line 1 holds the `file_name` and is present even if
    it is empty.
    """
    columns = DELIVERY_COLUMNS[kind]
    column_positions = [
        F.array_position("header", name).cast("int").alias(name) for name in columns
    ]
    lines = (
        deliveries.of_kind(kind)
        .lines()
        .filter((F.col("index") == 0) | (F.col("line") != ""))
        .select(
            "file_id",
            F.when(F.col("index") == 0, F.col("file_name")).alias("file_name"),
            "file_problem",
            F.size("header").alias("width"),
            F.struct(*column_positions).alias("places"),
            "index",
            "line",
        )
        # One file may hold most lines, so repartition to avoid skew in the expensive parsing step.
        .repartition("file_id", "index")
        .withColumn("fields", split_fields(F.col("line")))
    )
    text_df = lines.withColumns(
        {
            f"{name}_text": null_if_missing(
                unquote(F.get("fields", F.col("places")[name] - 1))
            )
            for name in columns
        }
    )
    typed_df = text_df.withColumns(
        {name: try_parse(F.col(f"{name}_text"), columns[name]) for name in columns}
    )
    value_errors = [
        F.when(
            F.col(f"{name}_text").isNotNull() & F.col(name).isNull(), f"invalid_{name}"
        )
        for name in columns
    ]
    line_error = F.coalesce(
        F.when(F.col("fields").isNull(), "broken_quoting"),
        F.when(F.size("fields") != F.col("width"), "field_count"),
        *value_errors,
    )
    reason = F.coalesce("file_problem", F.when(F.col("index") > 0, line_error))
    validated_df = typed_df.withColumns(
        {"line_no": F.col("index") + 1, "reason": reason}
    )
    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return materialize(
        validated_df.select("file_id", "line_no", *columns, "reason", line, "file_name")
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the typed values of valid data lines, keyed by `file_id` and `line_no`."""
    return parsed_df.filter(_is_data_line() & F.col("reason").isNull()).drop(
        "reason", "line", "file_name"
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their reason. Line 1 indicates a file-level rejection."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", "line"
    )


class DeliveryStore:
    """The loaded rows, quarantine and file log for one kind of delivery.

    Each load adds a numbered subfolder to all three tables, writing the log last. Only logged loads
    are read, and an interrupted load is overwritten by the next, so every file is loaded exactly
    once.
    """

    def __init__(self, outputs: Outputs, kind: str):
        self._spark = outputs.spark
        self._kind = kind
        self._rows = outputs.path(f"{kind}_rows")
        self._quarantine = outputs.path(f"{kind}_quarantine")
        self._log = outputs.path(f"{kind}_files")

    def load(self, deliveries: Deliveries) -> "DeliveryStore":
        """Load the files of this kind that are not in the log yet."""
        committed_loads = self._loads()
        new_deliveries = deliveries.of_kind(self._kind)
        load_id = f"{max(map(int, committed_loads), default=0) + 1:010d}"
        with scratch_scope(self._spark):
            if committed_loads:
                new_deliveries = new_deliveries.without(self.file_log())
                if new_deliveries.files.isEmpty():
                    return self
            lines = parse_lines(new_deliveries, self._kind)
            run_concurrently(
                self._spark,
                lambda: write_table(
                    accepted_lines(lines), files.join_path(self._rows, load_id)
                ),
                lambda: write_table(
                    rejected_lines(lines), files.join_path(self._quarantine, load_id)
                ),
            )
            write_table(self._summary(lines), files.join_path(self._log, load_id))
        return self

    def rows(self) -> DataFrame:
        """Return the typed values of accepted lines, keyed by `file_id` and `line_no`."""
        return self._read(self._rows)

    def quarantine(self) -> DataFrame:
        """Return rejected lines with their reason. Line 1 indicates a file-level rejection."""
        return self._read(self._quarantine)

    def file_log(self) -> DataFrame:
        """Return each loaded file's accepted and rejected line counts, date range and name."""
        return self._read(self._log)

    def _summary(self, lines: DataFrame) -> DataFrame:
        is_accepted = _is_data_line() & F.col("reason").isNull()
        date_columns = [
            name
            for name, dtype in DELIVERY_COLUMNS[self._kind].items()
            if dtype == "date"
        ]
        accepted_date = (
            F.when(is_accepted, F.col(date_columns[0]))
            if date_columns
            else F.lit(None).cast("date")
        )
        return lines.groupBy("file_id").agg(
            F.count_if(is_accepted).alias("accepted_lines"),
            F.count_if(_is_data_line() & ~is_accepted).alias("rejected_lines"),
            F.min(accepted_date).alias("first_date"),
            F.max(accepted_date).alias("last_date"),
            F.max("file_name").alias("file_name"),
        )

    def _loads(self) -> list[str]:
        return files.list_committed_names(self._spark, self._log)

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.parquet(
            *[files.join_path(table, load_id) for load_id in self._loads()]
        )


def _is_data_line() -> Column:
    return F.col("line_no") > 1
