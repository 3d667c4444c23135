"""Test byte-pair encoding against a naive reference implementation and the tokenizers library."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchcast.errors import InputError
from matchcast.llm.batches import split_words
from matchcast.llm.bpe import BytePairCodec, WorkerCodec
from matchcast.llm.merge_table import MergeTable
from matchcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from matchcast.llm.tokenizer_files import read_tokenizer_definition
from matchcast.llm.word_cache import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    " ",
    "\n",
    "\xa0",
    "'s",
    "aaa",
    "<|",
    "<|endoftext|>",
    "42",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_definition(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def coder(definition):
    return WorkerCodec(definition)


def apply_merges_reference(piece, merges):
    parts = [bytes([byte]) for byte in piece]
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_merge_table_matches_reference_for_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if len(merged := b"".join(pair)) < 7 and merged not in tokens:
            merges.append(pair)
            tokens.append(merged)
    vocab = {
        token: n
        for n, token in enumerate([*(bytes([b]) for b in range(256)), *tokens[2:]])
    }
    table = MergeTable(vocab, merges)
    for length in range(60):
        piece = bytes(rng.choices(b"aaabbc", k=length))
        assert table.encode(piece) == [
            vocab[part] for part in apply_merges_reference(piece, merges)
        ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=10).map("".join)
)
def test_encoding_matches_library_and_round_trips(coder, library, text):
    texts = ["start", text, "", text]
    ids = coder.encode(pa.array(texts)[1:])
    assert ids.to_pylist() == [library.encode(text).ids for text in texts[1:]]
    assert coder.decode(ids).to_pylist() == texts[1:]


def test_pretokenization_matches_library_across_unicode_ranges(coder, library):
    code_points = [*range(0x3100), *range(0xA700, 0xAC00), *range(0x10000, 0x12000)]
    texts = [f"a{chr(cp)}'s {chr(cp)} \n1{chr(cp)}." for cp in code_points]
    expected = [encoding.ids for encoding in library.encode_batch(texts)]
    assert coder.encode(pa.array(texts)).to_pylist() == expected


def test_round_trips_edge_case_long_and_duplicate_texts(spark, definition, library):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(100_000, 0),
        "a" * 200_000,
        " " * 50_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, t) for t in texts]), "ids", "decoded"
    )
    codec = BytePairCodec(definition)
    rows = codec.round_trip(docs.coalesce(1)).collect()
    assert [row.ids for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [(row.text, row.decoded) for row in rows] == [
        (text, text or "") for text in texts
    ]
    two_step_rows = codec.decode(codec.encode(docs.coalesce(1))).collect()
    assert [row.asDict() for row in two_step_rows] == [row.asDict() for row in rows]
    assert codec.round_trip(docs.limit(0)).isEmpty()


def test_decoding_arbitrary_ids_matches_library(spark, definition, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 50_257, 10**6], k=n % 9)
        for n in range(500)
    ]
    df = spark.createDataFrame(zip([*id_lists, None, [None, -1, 64]]), "ids array<int>")
    decoded = [
        row.decoded
        for row in BytePairCodec(definition).decode(df.coalesce(1)).collect()
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark, definition):
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert BytePairCodec(definition).round_trip(docs).first().decoded == "a\ufffdb"


def test_rejects_unsupported_tokenizer():
    with pytest.raises(InputError, match="a plain BPE model; no normalizer"):
        BytePairCodec(read_tokenizer_definition(WORD_TOKENIZER))


@pytest.mark.parametrize(("capacity", "encoded"), [(10_000, 3), (0, 6)])
def test_cache_encodes_each_word_once_until_full(capacity, encoded):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    cache = WordCache(encode, capacity)
    for _ in range(2):
        ids = cache.ids_of(split_words(pa.array(["a bc a", "", " d"])), 3)
        assert ids.to_pylist() == [list(b"abca"), [], list(b"d")]
    assert len(cache_misses) == encoded
