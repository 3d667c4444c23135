"""Declared schemas of the input tables."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSchema:
    """A table's required columns, by name and SQL type.

    `position_id` names the column that represents a row's position in the source. CSV files
    usually lack it, in which case it is generated from line order.
    """

    name: str
    columns: dict[str, str]
    position_id: str | None = None
    keeps_other_columns: bool = False

    @property
    def data_columns(self) -> dict[str, str]:
        """The columns excluding the position id."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name != self.position_id
        }

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def extended(self, **columns: str) -> "TableSchema":
        """Return a copy of the schema with additional job-specific columns."""
        return replace(self, columns=self.columns | columns)

    def whole(self) -> "TableSchema":
        """Return a copy of the schema that preserves undeclared columns, for jobs that copy rows."""
        return replace(self, keeps_other_columns=True)


RESULT_COLUMNS = {
    "date": "date",
    "home_team": "string",
    "away_team": "string",
    "home_score": "int",
    "away_score": "int",
    "neutral": "boolean",
}

MATCH_RESULTS = TableSchema(
    "match_results", {"match_id": "bigint", **RESULT_COLUMNS}, "match_id"
)

TEAM_RANKINGS = TableSchema(
    "team_rankings",
    {
        "ranking_id": "bigint",
        "country_full": "string",
        "rank_date": "date",
        "rank": "int",
    },
    "ranking_id",
)

FIXTURES = TableSchema(
    "fixtures",
    {"fixture_id": "bigint", "home_team": "string", "away_team": "string"},
    "fixture_id",
)

RANK_SNAPSHOT = TableSchema("rank_snapshot", {"team": "string", "rank": "int"})

CSV_FILES = TableSchema(
    "csv_files",
    {"file_id": "bigint", "file_name": "string", "kind": "string", "body": "string"},
)

SAVED_NETWORKS = TableSchema(
    "saved_networks",
    {
        "unit_id": "bigint",
        "model_version": "int",
        "side": "string",
        "w_home_rank": "double",
        "w_away_rank": "double",
        "w_days_since": "double",
        "w_home_advantage": "double",
        "bias": "double",
        "w_out": "double",
    },
    "unit_id",
)

RESULT_FEED = TableSchema(
    "result_feed",
    {
        "message_id": "bigint",
        "match_id": "bigint",
        "sent_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **RESULT_COLUMNS,
    },
)

LEAGUE_TIPS = TableSchema(
    "league_tips",
    {
        "tip_id": "bigint",
        "league_id": "bigint",
        "entrant_id": "bigint",
        "match_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "home_goals": "double",
        "away_goals": "double",
    },
    "tip_id",
)

TABLES = {
    schema.name: schema
    for schema in (
        MATCH_RESULTS,
        TEAM_RANKINGS,
        FIXTURES,
        RANK_SNAPSHOT,
        CSV_FILES,
        SAVED_NETWORKS,
        RESULT_FEED,
        LEAGUE_TIPS,
    )
}

# Required columns for each kind of delivered CSV file.
DELIVERY_COLUMNS = {
    "results": MATCH_RESULTS.data_columns,
    "rankings": TEAM_RANKINGS.data_columns,
    "fixtures": FIXTURES.data_columns,
}
