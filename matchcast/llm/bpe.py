"""Byte-level BPE encoding and decoding of columns, with token ids that match `tokenizers`."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from matchcast.errors import InputError
from matchcast.llm.batches import (
    TokenizedTexts,
    add_text_features,
    to_utf8_buffers,
    list_sizes,
    to_list_array,
)
from matchcast.llm.merge_table import MergeTable
from matchcast.llm.shipping import worker_singleton
from matchcast.llm.word_cache import WordCache

# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# From this code point on, Unicode versions disagree on which characters are letters, so fall back
# to the library's pre-tokenizer.
_FIRST_UNSTABLE_CHAR = chr(0x530)

# Vocabulary files store these bytes as themselves and map the rest to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256))

# Word cache size. The merge table and its automaton use about twice this much in addition.
_CACHE_BYTES = 32 * 1024 * 1024

_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()],
)


class BytePairCodec:
    """Encodes and decodes columns using a byte-level BPE tokenizer definition given as JSON.

    Encoding does not add special tokens, truncate or pad, but special tokens already in the text
    are mapped to their ids. Decoding preserves them. Definitions with other features are rejected.
    """

    def __init__(self, definition: str):
        _validate_byte_level_tokenizer(json.loads(definition))
        self._definition = definition

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace `ids` with the token ids of the full text. Null gives an empty array."""
        get_codec = worker_singleton(docs.sparkSession, WorkerCodec, self._definition)
        return add_text_features(
            docs, text_col, "ids array<int>", lambda texts: [get_codec().encode(texts)]
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add or replace `decoded` with the text decoded from each array of token ids.

        Null and unknown ids are skipped, a null array decodes to an empty string, and invalid
        UTF-8 is replaced with U+FFFD.
        """
        get_codec = worker_singleton(df.sparkSession, WorkerCodec, self._definition)

        @F.arrow_udf("string")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return df.withColumn(
            "decoded", decode_udf(F.coalesce(F.array_compact(ids_col), F.array()))
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode and decode in a single Python worker pass, adding both `ids` and `decoded`."""
        get_codec = worker_singleton(docs.sparkSession, WorkerCodec, self._definition)

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids = get_codec().encode(texts)
            return [ids, get_codec().decode(ids)]

        return add_text_features(
            docs, text_col, "ids array<int>, decoded string", encode_and_decode
        )


class WorkerCodec:
    """Tokenizer state that each Python worker caches across chunks and tasks."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self._around_special = regex.compile(f"({special_pattern})")
        self._library_split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._cache = WordCache(
            lambda words: pa.array(map(self._encode_word, words), pa.list_(pa.int32())),
            _CACHE_BYTES,
        )
        id_to_bytes = {
            token_id: _token_to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        # Unknown ids map to an extra empty entry after the highest id.
        self._contents = pa.array(
            [id_to_bytes.get(index, b"") for index in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.ids_of(_split_before_spaces(texts), len(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        unknown_id = len(self._contents) - 1
        tokens = self._contents.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        joined = pc.binary_join(
            to_list_array(tokens, list_sizes(id_lists)), b""
        ).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in joined], pa.string()
        )

    @cached_property
    def _merges(self) -> MergeTable:
        model = json.loads(self._definition)["model"]
        vocab = {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return MergeTable(
            vocab,
            ((_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs),
        )

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for segment in self._around_special.split(word):
            if segment in self._special:
                ids.append(self._special[segment])
            elif segment.isascii() or max(segment) < _FIRST_UNSTABLE_CHAR:
                for pretoken in PRETOKENIZE_PATTERN.findall(segment):
                    ids += self._merges.encode(pretoken.encode())
            else:
                for mapped_pretoken, _ in self._library_split(segment):
                    ids += self._merges.encode(_token_to_bytes(mapped_pretoken))
        return ids


def _split_before_spaces(texts: pa.Array) -> TokenizedTexts:
    """Split where a space or newline follows non-whitespace. No pre-token spans such a boundary."""
    content, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (content[1:] == ord(" ")) | (content[1:] == ord("\n"))
    is_boundary[1:-1] &= ~_IS_WHITESPACE_END_BYTE[content[:-1]]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
    ).dictionary_encode()
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(word_offsets, offsets))
    )
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), text_indices)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _validate_byte_level_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    alphabet = map(chr, [*_PRINTABLE_BYTES, *_UNICODE_TO_BYTE])
    requirements = {
        "a plain BPE model": model.get("type") == "BPE"
        and not any(map(model.get, unsupported)),
        "a token for every byte": all(char in model["vocab"] for char in alphabet),
        "no normalizer": not config.get("normalizer"),
        "the byte-level split without a prefix space": pre_tokenizer.get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space"),
        "added tokens of visible ASCII that match as they stand": all(
            regex.fullmatch("[!-~]+", token["content"])
            and not any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in config["added_tokens"]
        ),
    }
    if unmet := [name for name, met in requirements.items() if not met]:
        raise InputError(f"the tokenizer must have {'; '.join(unmet)}")
