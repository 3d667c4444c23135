"""Read and write token IDs as flat binary files that a training job can memory-map.

A dataset is a directory of parts that together form one token stream, ordered by document key.
All integers are little-endian. Each part has three files under `parts`:

- `NAME.tokens`: the token IDs, as unsigned integers of `width` bytes.
- `NAME.offsets`: each document's start offset in the part, then the final end offset, as uint64.
- `NAME.keys`: the document keys, as int64.

The `manifest` Parquet table lists each part with its `base`, the token count of all earlier parts.
Each task attempt writes to a unique file name and the manifest is committed last, so files left by
failed attempts or earlier runs are never read. These orphaned files are not cleaned up.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchcast.errors import InputError
from matchcast.llm.batches import (
    Batches,
    list_sizes,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    chunk_ranges,
    split_words,
    iter_text_chunks,
    text_or_empty,
)
from matchcast.llm.ranges import KeyOrder
from matchcast.llm.shipping import worker_singleton
from matchcast.llm.word_cache import WordCache
from matchcast.session import get_shuffle_partitions
from matchcast.sources import files
from matchcast.sources.outputs import Outputs

MANIFEST_DIR = "manifest"
PARTS_DIR = "parts"

_PART_SCHEMA = (
    "part long, name string, width long, documents long, unkeyed long, tokens long"
)
_IDS_PER_BATCH = 2_000_000
_WORDS_PER_LINE = 200

# Normalizers and split pattern of tokenizers that drop whitespace and encode words independently.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_LEVEL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_json: str,
    eos_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_id`, write the dataset and return its manifest.

    `tokenizer_json` is the JSON definition of any `tokenizers` tokenizer. No other special tokens
    are added, and truncation and padding are disabled. Null text is treated as empty and null keys
    sort first. Rows with duplicate keys are all written, in an order determined by their text.
    `output_dir` must be on a file system that both Spark and PyArrow can access from every executor.
    """
    if not 0 <= eos_id < 2**31:
        raise InputError(f"the end id must be from 0 to {2**31 - 1}, not {eos_id}")
    spark = docs.sparkSession
    parts_uri = files.qualify_path(spark, files.join_path(output_dir, PARTS_DIR))
    get_encoder = worker_singleton(spark, Encoder, tokenizer_json)

    def write_partition(batches: Batches) -> Batches:
        chunks = iter_text_chunks(batches, "text")
        if first_chunk := next(chunks, None):
            entry = _write_part(
                chain([first_chunk], chunks), parts_uri, get_encoder(), eos_id
            )
            yield pa.RecordBatch.from_pylist(
                [{"part": TaskContext.get().partitionId(), **entry}]
            )

    texts_df = docs.select(
        F.col(key_col).cast("long").alias("key"), text_or_empty(text_col).alias("text")
    )
    parts_df = map_batches(
        KeyOrder(texts_df, "key", "text").in_parts(), write_partition, _PART_SCHEMA
    )
    # The unpartitioned window is cheap because the prefix sum covers only one row per task.
    base_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    return Outputs(spark, output_dir).write(
        MANIFEST_DIR, parts_df.withColumn("base", base_offset)
    )


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Return one row per document with `key`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array, or a binary value of little-endian uint32 values if `packed` is true.
    Files on a local or mounted file system are memory-mapped. Other stores use range reads.
    """
    parts_uri = files.qualify_path(spark, files.join_path(input_dir, PARTS_DIR))

    def read_parts(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_part(parts_uri, entry, packed)

    reader = spark.read.schema(f"{_PART_SCHEMA}, base long")
    manifest_df = reader.parquet(files.join_path(input_dir, MANIFEST_DIR))
    return map_batches(
        manifest_df.repartitionByRange(get_shuffle_partitions(spark), "part"),
        read_parts,
        f"key long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


class Encoder:
    """A tokenizer wrapper that caches token IDs per word when words are encoded independently."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._divider = _find_word_separator(json.loads(tokenizer_json))
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        if self._divider:
            return self._cache.ids_of(split_words(texts), len(texts))
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        id_lists = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        return pa.array(id_lists, pa.list_(pa.int32()))

    def _encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Encode words in batches joined by a special token to amortize per-call overhead."""
        lines = [
            self._divider.join([*words[start : start + _WORDS_PER_LINE], ""])
            for start in range(0, len(words), _WORDS_PER_LINE)
        ]
        ids = self._encode_each(lines).flatten().to_numpy()
        is_separator = ids == self._tokenizer.token_to_id(self._divider)
        if is_separator.sum() != len(words):
            return self._encode_each(words)
        return to_list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )


def _find_word_separator(config: dict) -> str | None:
    """Return a special token to join words with, if they are known to be encoded independently."""
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens = config["added_tokens"]
    is_word_level = (
        all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
        and first_step == _WORD_LEVEL_SPLIT
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not config["model"].get("dropout")
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
        and not any(
            token["single_word"] or token["normalized"] for token in added_tokens
        )
    )
    return added_tokens[0]["content"] if is_word_level and added_tokens else None


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Spark URI, mapping `s3a:` to `s3:`."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_part(
    chunks: Iterator[tuple[pa.RecordBatch, pa.Array]],
    parts_uri: str,
    encoder: Encoder,
    eos_id: int,
) -> dict:
    filesystem, parts_dir = _resolve_filesystem(parts_uri)
    filesystem.create_dir(parts_dir)
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
    width = 2 if max(encoder.largest_id, eos_id) < 2**16 else 4
    entry = {"name": name, "width": width, "documents": 0, "unkeyed": 0, "tokens": 0}
    with (
        filesystem.open_output_stream(f"{parts_dir}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{parts_dir}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{parts_dir}/{name}.keys") as key_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for chunk, texts in chunks:
            id_lists = encoder.encode(texts)
            sizes = list_sizes(id_lists)
            ids = id_lists.flatten().to_numpy().astype(f"<u{width}")
            end_offsets = entry["tokens"] + sizes_to_offsets(sizes + 1)[1:]
            token_file.write(np.insert(ids, sizes_to_offsets(sizes)[1:], eos_id))
            offset_file.write(end_offsets.astype("<u8"))
            key_file.write(chunk["key"].fill_null(0).to_numpy().astype("<i8"))
            entry["documents"] += len(chunk)
            entry["unkeyed"] += chunk["key"].null_count
            entry["tokens"] = int(end_offsets[-1])
    return entry


def _read_part(parts_uri: str, entry: dict, packed: bool) -> Batches:
    filesystem, parts_dir = _resolve_filesystem(parts_uri)
    width = entry["width"]
    num_docs = entry["documents"]

    def open_part_file(suffix: str, expected_size: int) -> pa.NativeFile:
        path = f"{parts_dir}/{entry['name']}.{suffix}"
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        file = pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        if file.size() != expected_size:
            raise OSError(
                f"{path} has {file.size()} bytes but the manifest implies {expected_size}"
            )
        return file

    with (
        open_part_file("tokens", width * entry["tokens"]) as token_file,
        open_part_file("offsets", 8 * (num_docs + 1)) as offset_file,
        open_part_file("keys", 8 * num_docs) as key_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        keys = np.frombuffer(key_file.read_buffer(), "<i8")
        all_sizes = np.diff(offsets)
        for start, stop in chunk_ranges(all_sizes, _IDS_PER_BATCH):
            sizes = all_sizes[start:stop]
            ids = np.frombuffer(
                token_file.read_buffer(width * int(sizes.sum())), f"<u{width}"
            )
            is_null_key = np.arange(start, stop) < entry["unkeyed"]
            yield pa.record_batch(
                {
                    "key": pa.array(keys[start:stop], mask=is_null_key),
                    "start": entry["base"] + offsets[start:stop],
                    "n_tokens": sizes,
                    "ids": (
                        _pack_ids(ids, sizes)
                        if packed
                        else to_list_array(ids.astype(np.int32), sizes)
                    ),
                }
            )


def _pack_ids(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = pa.array(4 * sizes_to_offsets(sizes), pa.int32()).buffers()[1]
    data = pa.py_buffer(ids.astype("<u4"))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data])
