"""Utilities for processing a partition's texts in size-bounded Arrow chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.llm.shipping import ship_package

CHUNK_BYTES = 2 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: word `i` is `vocabulary[codes[i]]` in text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a function from this package to the Arrow batches of each partition.

    Several copies of each batch are held off-heap, so this sets a low batch size limit on the
    session unless one is already configured.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(2 * CHUNK_BYTES))
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a function from this package to each group. The caller must bound the group size."""
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(func, schema)


def add_text_features(
    df: DataFrame,
    text_col: str,
    ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Add the columns that `compute` derives from `text_col`, without a shuffle.

    `ddl` is the schema of the new columns. They replace existing columns with the same names, and
    all others pass through. `compute` receives null texts as empty strings. Invalid UTF-8 is
    replaced with U+FFFD.
    """
    feature_schema = StructType.fromDDL(ddl)
    names = df.columns
    input_df, text_index = _with_positional_names(df, text_col)
    passthrough = [
        i for i, name in enumerate(names) if name.lower() not in feature_schema.names
    ]
    schema = StructType([*(input_df.schema[i] for i in passthrough), *feature_schema])

    def add_features(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches, text_index):
            yield pa.record_batch(
                [*chunk.select(passthrough).columns, *compute(texts)], schema.names
            )

    return map_batches(input_df, add_features, schema).toDF(
        *(names[i] for i in passthrough), *feature_schema.names
    )


def filter_by_text(
    df: DataFrame, text_col: str, predicate: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Keep rows whose text satisfies `predicate`. Texts are cleaned as in `add_text_features`."""
    input_df, text_index = _with_positional_names(df, text_col)

    def filter_batches(batches: Batches) -> Batches:
        return (
            chunk.filter(predicate(texts))
            for chunk, texts in iter_text_chunks(batches, text_index)
        )

    return map_batches(input_df, filter_batches, input_df.schema).toDF(*df.columns)


def iter_text_chunks(
    batches: Batches, column: int | str
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield row chunks with about `CHUNK_BYTES` of text, and their texts with nulls as empty."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        for start, stop in chunk_ranges(sizes, CHUNK_BYTES):
            chunk = batch.slice(start, stop - start)
            yield chunk, chunk.column(column).cast(pa.string()).fill_null("")
        # Both allocators would otherwise retain their peak working set.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def rebatch(batches: Batches, batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of `batch_size` rows. The last table may be smaller."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        while num_rows >= batch_size:
            table = pa.Table.from_batches(buffered)
            yield table[:batch_size]
            buffered = table[batch_size:].to_batches()
            num_rows = num_rows - batch_size
    if num_rows:
        yield pa.Table.from_batches(buffered)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split items into contiguous index ranges that exceed `limit` by at most their last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: space and the control characters from tab to CR."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        text_indices[non_empty],
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit them."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    content = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, offsets - offsets[0]


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each non-null text."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Group flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each non-null list."""
    return pc.list_value_length(lists).to_numpy()


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its run of equal keys."""
    indices = np.arange(len(keys))
    is_run_start = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    return indices - np.maximum.accumulate(indices * is_run_start)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash with full avalanche to unsigned 64-bit integers."""
    # The shifts and multipliers of the SplitMix64 finalizer.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _with_positional_names(df: DataFrame, text_col: str) -> tuple[DataFrame, int]:
    """Rename columns by position to avoid name collisions, and repair invalid UTF-8 in `text_col`.

    Return the DataFrame and the index of the text column.
    """
    text_index = [name.lower() for name in df.columns].index(text_col.lower())
    renamed_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    valid_text = F.make_valid_utf8(F.col(f"_{text_index}").cast("string"))
    return renamed_df.withColumn(f"_{text_index}", valid_text), text_index
