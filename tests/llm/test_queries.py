"""Test full-table queries on the sample corpus against SQL, brute force or held-out labels."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from matchcast.llm import queries, queries_sql
from matchcast.llm.tokenizer_files import read_tokenizer_definition
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import assert_same_rows, get_query_plan, rows_of


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    texts = [*EDGE_CASE_TEXTS * 2, generate_text(3_000, 0)]
    rows = [
        (7 * n - 20, text, "north", [None, "a", "b"][n % 3])
        for n, text in enumerate(texts)
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), rows)


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def read(folder, table_name):
    return pd.read_parquet(Path(folder, f"{table_name}.parquet"))


def read_texts_by_id(folder):
    return read(folder, "documents").set_index("doc_id").sort_index().text.fillna("")


def encode_with_reference_tokenizer(tokenizer_name, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def validate_against_sql(result, folder, sql):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    expected = connection.sql(sql)
    rows = result.collect()
    actual = [[row[name] for name in expected.columns] for row in rows]
    assert_same_rows(actual, expected.fetchall())
    return pd.DataFrame(rows, columns=result.columns)


def test_nearest_neighbours_meet_recall_target(spark, sample):
    vectors = np.stack(
        read(sample, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (q, n)
        for q in range(0, len(vectors), 20)
        for n in np.argsort(-dot_products[q])[:20]
    }
    actual = rows_of(queries.nearest_neighbours(spark, sample), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


def test_fingerprint_is_more_similar_to_edited_copy_than_to_next_document(
    spark, folder, capsys
):
    result = queries.edit_fingerprints(spark, folder)
    assert (
        "Python" not in (plan := get_query_plan(result, capsys)) and "Arrow" not in plan
    )
    rows = validate_against_sql(result, folder, queries_sql.EDITED_TEXTS).set_index(
        "doc_id"
    )
    texts = read_texts_by_id(folder)
    assert rows.groupby(texts).fingerprint.nunique().max() == 1
    assert rows[["near_edited", "near_next"]].stack().between(0, 1).all()
    long_docs = rows.loc[texts.index[texts.str.count("\n") > 5]]
    assert (long_docs.near_edited > long_docs.near_next).mean() > 0.95


def test_toxicity_error_rates_on_held_out_documents(spark, sample):
    scored = queries.toxicity_scores(spark, sample).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(read(sample, "labels"))
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] < 0.03 and positive_rate_by_label[1] > 0.6


def test_language_accuracy_on_held_out_documents(spark, sample):
    rows = (
        queries.predicted_languages(spark, sample)
        .toPandas()
        .merge(read(sample, "documents"))
    )
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in range(100)]
    rows = [
        (n, "nitwit" if is_held_out else "fine", str(is_held_out))
        for n, is_held_out in enumerate(held_out)
    ]
    corpus = write_corpus(
        tmp_path,
        rows,
        [(n, int(is_held_out)) for n, is_held_out in enumerate(held_out)],
    )
    assert set(rows_of(queries.toxicity_scores(spark, corpus), "score")) == {(0.0,)}
    assert set(rows_of(queries.predicted_languages(spark, corpus), "lang_pred")) == {
        ("False",)
    }


def test_url_rules_match_sql(spark, sample):
    result = queries.url_verdicts(spark, sample)
    matched = validate_against_sql(
        result, sample, queries_sql.MATCHING_URL_RULES
    ).dropna()
    assert set(zip(matched.verdict, matched.rule, strict=True)) <= set(
        queries.URL_RULES
    )


def test_near_duplicate_groups_match_sql(spark, folder):
    result = queries.near_duplicate_groups(spark, folder)
    assert not validate_against_sql(
        result, folder, queries_sql.NEAR_DUPLICATE_GROUPS
    ).kept.all()


def test_source_mix_is_within_tolerance_of_sql_targets(spark, folder):
    result = queries.source_mix(spark, folder)
    rows = validate_against_sql(result, folder, queries_sql.SOURCE_TARGETS)
    by_source = rows.merge(read(folder, "documents")).groupby("source", dropna=False)
    assert (
        abs(by_source.taken.sum() - by_source.target.first())
        <= by_source["size"].max() / 2
    ).all()
    assert (rows.taken <= 3 * rows["size"]).all()


def test_token_offsets_and_checksums_match_reference_tokenizer(spark, folder):
    texts = read_texts_by_id(folder)
    expected = []
    offset = 0
    for doc_id, ids in zip(
        texts.index,
        encode_with_reference_tokenizer(queries.WORD_TOKENIZER, texts),
        strict=True,
    ):
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        offset += len(ids) + 1
    assert rows_of(queries.token_offsets(spark, folder)) == expected


def test_shards_contain_each_document_once_in_contiguous_slots(spark, folder):
    result = queries.shard_slots(spark, folder)
    texts = read_texts_by_id(folder).str.encode("utf-8")
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert rows_of(result, "doc_id", "size", "text_crc32") == expected
    assert rows_of(result, "slot", "shard") == [divmod(n, 8) for n in range(len(texts))]


def test_bpe_digests_match_reference_tokenizer(spark, folder):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_texts_by_id(folder)
    encoded = zip(
        texts.items(),
        encode_with_reference_tokenizer(queries.BYTE_TOKENIZER, texts),
        strict=True,
    )
    assert rows_of(queries.bpe_round_trip(spark, folder)) == [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for (doc_id, text), ids in encoded
    ]


@pytest.mark.parametrize("rows", [[], [(None, "abc")]])
def test_fingerprints_handle_empty_and_single_document_corpus(spark, tmp_path, rows):
    result = queries.edit_fingerprints(spark, write_corpus(tmp_path, rows))
    expected_row = (None, hashlib.sha256(b"aba").hexdigest(), 1.0)
    assert rows_of(result, "doc_id", "edited_sha256", "near_next") == [
        expected_row
    ] * len(rows)
