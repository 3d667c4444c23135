"""Deterministic shuffle and sharding using a Feistel permutation of row numbers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.llm.batches import mix_bits
from matchcast.llm.ranges import KeyOrder
from matchcast.llm.shipping import ship_package
from matchcast.settings import SEED
from matchcast.sources.outputs import Outputs

SHARDS_DIR = "shards"

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded, invertible permutation of `range(size)` that needs no lookup table.

    A balanced Feistel network permutes the integers below the next power of four. Cycle walking
    (Black and Rogaway, 2002) reapplies it until the result is below `size`, which takes fewer than
    four iterations on average.
    """

    size: int
    seed: int = SEED

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._encrypt)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their original row numbers."""
        return self._walk(positions, self._decrypt)

    def _walk(self, indices: np.ndarray, cipher: Callable) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise InputError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left, right = cipher(
                values[pending] >> half_bits, values[pending] & mask, mask
            )
            values[pending] = left << half_bits | right
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(self, left: np.ndarray, right: np.ndarray, mask: int):
        for key in self._round_keys():
            left, right = right, left ^ (mix_bits(right + key) & mask)
        return left, right

    def _decrypt(self, left: np.ndarray, right: np.ndarray, mask: int):
        for key in self._round_keys()[::-1]:
            left, right = right ^ (mix_bits(left + key) & mask), left
        return left, right

    def _round_keys(self) -> np.ndarray:
        mixed_seed = mix_bits(np.array([self.seed % 2**64], np.uint64))
        return mix_bits(mixed_seed + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = SEED,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `row_number`, `shard` and `slot` columns, replacing existing columns with those names.

    Rows are numbered from 0 in integer key order, nulls first, with ties broken by text hash.
    Duplicate rows each get their own number. The permuted row number is
    `slot * num_shards + shard`, so shard sizes differ by at most one row and slots are contiguous.
    The result does not depend on the input partitioning.
    """
    if num_shards < 1:
        raise InputError(f"there must be at least one shard, not {num_shards}")
    key_order = KeyOrder(docs, key_col, text_col, F.col(text_col).isNull())
    numbered_df, row_count = key_order.numbered("row_number")
    permutation = FeistelPermutation(row_count, seed)
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return numbered_df.withColumn("slot", permute("row_number")).withColumns(
        {
            "shard": (F.col("slot") % num_shards).cast("int"),
            "slot": F.expr(f"slot div {num_shards}"),
        }
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one subdirectory per shard, sorted by slot, and return a DataFrame over the output.

    Large shards are written by multiple tasks, with file names that preserve the slot order.
    """
    outputs = Outputs(sharded_df.sparkSession, output_dir)
    outputs.write_in_parts(SHARDS_DIR, sharded_df, "shard", "slot")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        outputs.path(SHARDS_DIR)
    )
