"""Backward as-of join: enrich each row with the values in effect on its date.

Each key's events are packed into one row of arrays sorted by date. An ordinary lookup join then
matches each input row to a single packed row, and a binary search finds its event. The input rows
are never sorted or windowed per key, so a hot key costs no more than any other.
"""

import copy
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.rows import explode_variants
from matchcast.operators.joins import Lookup


class AsOfLookup:
    """An as-of lookup over `events`, which must have one row per non-null `key` and `date`.

    With at most one event per day, the date range bounds the size of a key's arrays. If no key has
    many events, the caller may allow several per day and pass integer ID columns in `first_by` as
    tie-breakers; the lowest ID wins.
    """

    def __init__(
        self, events: DataFrame, key: str, date: str, first_by: Sequence[str] = ()
    ):
        self._key = key
        self._columns = [date, *events.drop(key, date, *first_by).columns]
        # The search returns a day's last event, so invert the tie-breakers to sort the lowest last.
        event = F.struct(date, *map(F.bitwise_not, first_by), *self._columns[1:])
        timeline = F.sort_array(F.collect_list(event)).alias("timeline")
        arrays = [
            F.col("timeline")[name].alias(_array_column_name(name))
            for name in self._columns
        ]
        packed_df = (
            events.repartition(key).groupBy(key).agg(timeline).select(key, *arrays)
        )
        dates = F.col(_array_column_name(date))
        self._timelines, metrics = Lookup.measured(
            packed_df,
            longest=F.max(F.size(dates)),
            first_day=F.min(F.unix_date(F.get(dates, 0))),
        )
        self._search_steps = (metrics["longest"] or 0).bit_length()
        self._first_day = metrics["first_day"]

    def has_begun(self, date: str) -> Column:
        """Check that the row's date is on or after the earliest event. Earlier rows cannot match."""
        return F.col(date) >= F.date_from_unix_date(F.lit(self._first_day).cast("int"))

    def prepared(self, df: DataFrame, keys: Sequence[str], row_id: str) -> "AsOfLookup":
        """Return a copy of this lookup prepared for joining to `df` on each of the `keys`."""
        lookup = copy.copy(self)
        lookup._timelines = self._timelines.prepared(
            df, [{self._key: key} for key in keys], row_id
        )
        return lookup

    def attach(
        self, df: DataFrame, key: str, date: str, row_id: str, names: Mapping[str, str]
    ) -> DataFrame:
        """Add the date and values of the latest event on or before each row's date, or nulls.

        `names` renames the added columns. A null key or date matches nothing.
        """
        dates = F.col(_array_column_name(self._columns[0]))
        event_index = F.col("_found")
        joined_df = self._timelines.attach(df, {self._key: key}, row_id)
        joined_df = joined_df.withColumn("_found", F.lit(-1))
        # Use one projection per search step, since a higher-order function would disable codegen.
        for stride in (2**step for step in reversed(range(self._search_steps))):
            is_on_or_before = F.get(dates, event_index + stride) <= F.col(date)
            increment = F.when(is_on_or_before, stride).otherwise(0)
            joined_df = joined_df.withColumn("_found", event_index + increment)
        event = {
            names.get(name, name): F.get(_array_column_name(name), event_index)
            for name in self._columns
        }
        # The generator stops downstream filters from being pushed down into the binary search.
        return joined_df.select(*df.columns, explode_variants([event]))


def _array_column_name(column: str) -> str:
    return f"_every_{column}"
