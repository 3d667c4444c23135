"""Skew-resistant joins for data where one key accounts for a large share of the rows.

A `Lookup` is broadcast only if its estimated size is small enough. Otherwise, and in `salted_join`,
rows with hot keys are spread over several salts and only those keys are replicated on the other
side.

A `BroadcastBloomFilter` keeps unmatched rows out of a join's shuffle.

Throughout, `row_id` names a column that distinguishes rows with the same join key.
"""

import copy
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DateType, IntegerType, StringType

from matchcast.session import get_shuffle_partitions
from matchcast.sources.scratch import materialize_measured

BROADCAST_SETTING = "spark.matchcast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Limit on the combined size of a loop's broadcasts, as a multiple of the broadcast threshold.
LOOP_BROADCASTS = 4

ROWS_PER_SALT_SETTING = "spark.matchcast.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 20_000

# Any key beyond this limit has under 0.1% of the rows and is left to AQE skew join handling.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 65_536

SALT = "_matchcast_salt"
BYPASSED = "_matchcast_bypassed"

_SAMPLE_ONE_IN = 100
_ROW_OVERHEAD_BYTES = 32
_MAX_HASHED_BYTES_PER_TASK = 128 * 1024 * 1024

_SIEVE_WORDS = 2**20
_SIEVE_BITS_PER_KEY = 3

# Maps each join key column of the right table to the matching column or expression on the left.
JoinKeys = Mapping[str, Column | str]


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, and whether it is small enough to broadcast."""

    table: DataFrame
    fits_broadcast: bool
    salting: "Salting | None" = None
    size: float = math.inf

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize a table and estimate its in-memory size."""
        return cls.measured(table)[0]

    @classmethod
    def measured(
        cls, table: DataFrame, **aggregates: Column
    ) -> tuple["Lookup", dict[str, Any]]:
        """Like `of`, but also compute the given global aggregates in the same pass."""
        field_sizes = [
            _estimate_size_bytes(F.col(field.name), field.dataType)
            for field in table.schema
        ]
        size = F.sum(sum(field_sizes, F.lit(_ROW_OVERHEAD_BYTES)))
        materialized_df, metrics = materialize_measured(
            table, _bytes=size, **aggregates
        )
        size = metrics.pop("_bytes") or 0
        return (
            cls(
                materialized_df,
                size <= _broadcast_threshold(table.sparkSession),
                size=size,
            ),
            metrics,
        )

    def in_loop(self, steps: int) -> "Lookup":
        """Return a copy that is broadcast only if `steps` such tables fit the loop's size limit."""
        max_total_bytes = LOOP_BROADCASTS * _broadcast_threshold(
            self.table.sparkSession
        )
        return replace(
            self,
            fits_broadcast=self.fits_broadcast and steps * self.size <= max_total_bytes,
        )

    def renamed(self, names: Mapping[str, str]) -> "Lookup":
        """Return a copy with renamed columns."""
        return replace(self, table=self.table.withColumnsRenamed(dict(names)))

    def select(self, *columns: Column | str) -> "Lookup":
        """Return a copy with only the selected columns."""
        return replace(self, table=self.table.select(*columns))

    def prepared(
        self, rows: DataFrame, join_keys: Sequence[JoinKeys], row_id: str
    ) -> "Lookup":
        """Prepare the lookup to be joined to `rows` on each of several join keys.

        If salting is needed, a single pass over `rows` detects the hot values of all those keys.
        """
        if self.fits_broadcast:
            return self
        return replace(self, salting=Salting(rows, join_keys[0], row_id, join_keys[1:]))

    def attach(
        self, rows: DataFrame, on: JoinKeys, row_id: str, how: str = "left"
    ) -> DataFrame:
        """Join the lookup table's non-key columns to `rows`."""
        if self.fits_broadcast:
            return _equi_join(rows, F.broadcast(self.table), on, how)
        salting = self.salting.by(on) if self.salting else Salting(rows, on, row_id)
        # A shuffle hash join avoids sorting and spilling the much larger left side.
        use_hash_join = (
            self.size
            <= _MAX_HASHED_BYTES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        )
        # Without a hint, Spark would use the compressed size and might still broadcast.
        return salting.attach(
            rows, self.table.hint("shuffle_hash" if use_hash_join else "merge"), how
        )


class Salting:
    """Salt counts for the hot keys of `rows`, estimated from a sample.

    The sample affects only how the work is distributed, never the join result. Values of the join
    keys in `also` are counted together with those of `on`, for use with `by`.
    """

    def __init__(
        self, rows: DataFrame, on: JoinKeys, row_id: str, also: Sequence[JoinKeys] = ()
    ):
        conf = rows.sparkSession.conf
        rows_per_salt = int(conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))
        # A hash filter is pushed down to the scan, and a distinct count lets the optimizer
        # eliminate left joins, so sampling does not run the upstream joins of `rows` in full.
        sample_df = rows.filter(F.xxhash64(row_id) % _SAMPLE_ONE_IN == 0)
        key_hashes = [F.xxhash64(*keys.values()) for keys in (on, *also)]
        hot_key_counts = (
            sample_df.withColumn(
                "_key", F.explode(F.array(*key_hashes)) if also else key_hashes[0]
            )
            .groupBy("_key")
            .agg((F.count_distinct(row_id) * _SAMPLE_ONE_IN).alias("rows"))
            .filter(F.col("rows") > rows_per_salt)
            .orderBy(F.desc("rows"))
            .take(MAX_HOT_KEYS)
        )
        self._on = on
        self._row_id = row_id
        self._salts = {
            key: min(math.ceil(n / rows_per_salt), MAX_SALTS)
            for key, n in hot_key_counts
        }

    def by(self, on: JoinKeys) -> "Salting":
        """Return a copy that applies the same salt counts to different join keys."""
        salting = copy.copy(self)
        salting._on = on
        return salting

    def attach(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join `rows` to `table`, using a salted join if any key is hot."""
        if not self.has_hot_keys:
            return _equi_join(rows, table, self._on, how)
        return self.join(self.salt(rows), table, how)

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add a salt column, derived from the row ID so that task retries are deterministic."""
        num_salts = self._salts_of(F.xxhash64(*self._on.values()))
        return rows.withColumn(SALT, F.pmod(F.hash(self._row_id), num_salts))

    def join(self, salted_df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join salted rows to `table`, replicating its hot keys once per salt."""
        # Equal keys have equal hashes only if their data types match.
        key_schema = salted_df.select(*self._on.values()).schema
        key_hash = F.xxhash64(
            *[
                F.col(name).try_cast(field.dataType)
                for name, field in zip(self._on, key_schema, strict=True)
            ]
        )
        exploded_salts = F.explode(F.sequence(F.lit(0), self._salts_of(key_hash) - 1))
        replicated_df = table.withColumn(SALT, exploded_salts)
        return _equi_join(salted_df, replicated_df, {**self._on, SALT: SALT}, how).drop(
            SALT
        )

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key needs more than one salt."""
        return bool(self._salts)

    def is_hot(self) -> Column:
        """Return a predicate for rows whose key needs more than one salt."""
        return self._salts_of(F.xxhash64(*self._on.values())) > 1

    def _salts_of(self, key_hash: Column) -> Column:
        if not self._salts:
            return F.lit(1)
        map_entries = ", ".join(
            f"{key}L, {num_salts}" for key, num_salts in self._salts.items()
        )
        return F.when(
            key_hash.isin(*self._salts), F.expr(f"map({map_entries})")[key_hash]
        ).otherwise(1)


class BroadcastBloomFilter:
    """A Bloom filter over a table's `key` values, broadcast with a bounded size.

    There are no false negatives. The false positive rate grows with the size of the table.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]):
        # Cast to string so that equal numbers have equal hashes regardless of type width.
        key_hash = F.xxhash64(*[F.col(name).cast("string") for name in key])
        self._word = F.pmod(key_hash, F.lit(_SIEVE_WORDS))
        self._bits = F.lit(0).cast("long")
        for i in range(1, _SIEVE_BITS_PER_KEY + 1):
            bit_index = F.shiftright(key_hash, 64 - 6 * i).bitwiseAND(63).cast("int")
            bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            self._bits = self._bits.bitwiseOR(bit_mask)
        bitset_df = table.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bits).alias("_set")
        )
        self._words = F.broadcast(bitset_df)

    def split(
        self, rows: DataFrame, also: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those that pass the filter and those that do not.

        Rows for which `also` is true always pass. If broadcasting is disabled, all rows pass.
        """
        if _broadcast_threshold(rows.sparkSession) < 0:
            return rows, rows.limit(0)
        probed_df = _equi_join(rows, self._words, {"_word": self._word}, "left")
        is_candidate = F.coalesce("_set", F.lit(0)).bitwiseAND(self._bits) == self._bits
        if also is not None:
            is_candidate |= also.eqNullSafe(True)
        return probed_df.filter(is_candidate).drop("_set"), probed_df.filter(
            ~is_candidate
        ).drop("_set")


def sparse_join(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Run a left or full join in which few `rows` match, shuffling only the candidate rows.

    Scans `rows` twice. Rows for which `also` is true go through the join even without a match. If
    `also` is given, the `BYPASSED` column flags the rows that skipped the join, and filtering on it
    prunes one of the two scans.
    """
    candidates_df, bypassed_df = BroadcastBloomFilter(table, key).split(rows, also)
    joined_df = candidates_df.join(table, key, how)
    if also is not None:
        joined_df = joined_df.withColumn(BYPASSED, F.lit(False))
        bypassed_df = bypassed_df.withColumn(BYPASSED, F.lit(True))
    return joined_df.unionByName(bypassed_df, allowMissingColumns=True)


def salted_join(
    rows: DataFrame, table: DataFrame, on: JoinKeys, row_id: str, how: str = "left"
) -> DataFrame:
    """Run an inner or left join of possibly skewed `rows` to a large `table` with no hot keys."""
    return Salting(rows, on, row_id).attach(rows, table, how)


def _equi_join(rows: DataFrame, table: DataFrame, on: JoinKeys, how: str) -> DataFrame:
    key_aliases = {name: f"_joined_{name}" for name in on}
    conditions = [
        (F.col(key) if isinstance(key, str) else key) == F.col(key_aliases[name])
        for name, key in on.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or -1 if Spark's auto-broadcast is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-row size in bytes of a primitive, a string or an array of either."""
    if isinstance(kind, StringType):
        return 8 + F.zeroifnull(F.octet_length(value))
    if not isinstance(kind, ArrayType):
        return F.lit(8)
    element_type = kind.elementType
    payload_bytes = F.array_size(value) * (
        4 if isinstance(element_type, IntegerType | DateType) else 8
    )
    if isinstance(element_type, StringType):
        payload_bytes += F.octet_length(F.array_join(value, ""))
    return 24 + F.zeroifnull(payload_bytes)
