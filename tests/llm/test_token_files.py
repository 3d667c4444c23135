"""Test token files against the tokenizers library, reading them with Spark and np.memmap."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from matchcast.errors import InputError
from matchcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from matchcast.llm.token_files import Encoder, read_token_files, write_token_files
from matchcast.llm.tokenizer_files import read_tokenizer_definition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of

TEXT_FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    " ",
    "\n",
    "'",
    "<|",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_definition(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encoders(definition):
    return Encoder(definition), Tokenizer.from_str(definition)


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER, 1), (BYTE_TOKENIZER, 70_000)]
)
def test_token_files_match_reference_tokenizer_in_key_order(
    spark, tmp_path, name, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        generate_text(50_000, 0),
        *(generate_text(n, n) for n in range(200)),
    ]
    docs = with_conflicting_columns(
        numbered(spark, texts), "key", "tie", "start"
    ).repartition(5)
    output_dir = tmp_path / "token files"
    definition = read_tokenizer_definition(name)
    manifest = (
        write_token_files(docs, str(output_dir), definition, end_id)
        .orderBy("part")
        .collect()
    )

    encodings = Tokenizer.from_str(definition).encode_batch(
        [t or "" for t in texts], False, False
    )
    expected_ids = [[*encoding.ids, end_id] for encoding in encodings]
    start_offsets = np.cumsum([0, *map(len, expected_ids)])
    expected = [
        (key, start_offsets[key], len(ids), ids) for key, ids in enumerate(expected_ids)
    ]
    assert rows_of(read_token_files(spark, str(output_dir))) == expected

    assert len(manifest) > 1 and {part.width for part in manifest} == {
        2 if end_id == 1 else 4
    }
    for part in manifest:
        tokens, offsets, keys = (
            np.memmap(output_dir / "parts" / f"{part.name}.{suffix}", dtype, "r")
            for suffix, dtype in (
                ("tokens", f"<u{part.width}"),
                ("offsets", "<u8"),
                ("keys", "<i8"),
            )
        )
        assert part.base == start_offsets[keys[0]]
        assert [ids.tolist() for ids in np.split(tokens, offsets[1:-1])] == [
            expected_ids[k] for k in keys
        ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=8).map(
        "".join
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, text):
    encoder, reference_tokenizer = encoders
    expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text, "", text])).to_pylist() == [
        expected,
        [],
        expected,
    ]


def test_encoder_ignores_tokenizer_truncation_config(definition):
    truncation = {
        "max_length": 3,
        "strategy": "LongestFirst",
        "stride": 0,
        "direction": "Right",
    }
    encoder = Encoder(json.dumps(json.loads(definition) | {"truncation": truncation}))
    assert len(encoder.encode(pa.array(["a b c d e f"]))[0]) == 6


def test_writes_rows_with_null_and_duplicate_keys(spark, tmp_path, definition):
    docs = documents(
        spark, [(5, "a"), (None, "a b"), (5, "a"), (-(2**63), None), (0, "")]
    )
    write_token_files(docs, str(tmp_path), definition, 1)
    assert rows_of(
        read_token_files(spark, str(tmp_path), packed=True), "start", "key"
    ) == [
        (0, None),
        (3, -(2**63)),
        (4, 0),
        (5, 5),
        (7, 5),
    ]


def test_heavily_duplicated_row_is_spread_across_part_files(
    spark, tmp_path, definition, as_on_a_cluster
):
    docs = documents(spark, [(9, "b"), *[(5, "a")] * 2_000, (1, "a b")])
    docs_per_part = (
        write_token_files(docs, str(tmp_path), definition, 1).toPandas().documents
    )
    assert docs_per_part.max() < 800
    assert rows_of(read_token_files(spark, str(tmp_path)), "start", "key") == [
        (0, 1),
        *((start, 5) for start in range(3, 4_003, 2)),
        (4_003, 9),
    ]


def test_reads_only_latest_manifest(spark, tmp_path, definition):
    for texts in (["a", "b"], ["c"], []):
        write_token_files(numbered(spark, texts), str(tmp_path), definition, 1)
        assert read_token_files(spark, str(tmp_path)).count() == len(texts)


def test_truncated_file_or_missing_tokenizer_raises_clear_error(
    spark, tmp_path, definition
):
    part = write_token_files(
        numbered(spark, ["a b c"]), str(tmp_path), definition, 1
    ).first()
    (tmp_path / "parts" / f"{part.name}.tokens").write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="has 2 bytes but the manifest implies 8"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(InputError, match="not found"):
        read_tokenizer_definition("absent.json", str(tmp_path))
