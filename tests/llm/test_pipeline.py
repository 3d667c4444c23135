"""Test each stage of the corpus pipeline. All texts, including the toxic ones, are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matchcast.llm.queries import BYTE_TOKENIZER
from matchcast.llm.tokenizer_files import read_tokenizer_definition
from matchcast.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

CLEAN = set(range(300))
TOXIC = set(range(300, 340))
DUPLICATE_IDS = {500, 501}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    languages, rows = list(SYLLABLES), []
    for doc_id in sorted(CLEAN | TOXIC):
        text = generate_text(100, doc_id, languages[doc_id % 3]) + " nitwit nitwit" * (
            doc_id in TOXIC
        )
        rows.append((doc_id, text, languages[doc_id % 3], "abcc"[doc_id % 4]))
    rows[339] = (339, generate_text(100, 339) + " n1tw1t n i t w i t", "north", "a")
    rows += [(400, None), (401, "12345 ..."), (402, "没有学过的文字" * 20), rows[2]]
    rows += [(500, *rows[0][1:]), (501, rows[1][1] + " la", None, None)]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(150, 330)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)


def test_each_stage_consumes_previous_stage_output(spark, folder, tmp_path):
    tokens = corpus_pipeline.run(spark, folder, str(tmp_path)).toPandas()
    language_filtered, toxicity_filtered, deduplicated, mixed = stage_outputs = [
        spark.read.parquet(str(tmp_path / name)).toPandas()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(output.columns) == corpus.DOCUMENTS_SCHEMA.names
        for output in stage_outputs
    )
    assert set(language_filtered.doc_id) == CLEAN | TOXIC | DUPLICATE_IDS
    assert set(toxicity_filtered.doc_id) == CLEAN | DUPLICATE_IDS
    assert sorted(deduplicated.doc_id) == sorted(CLEAN)
    assert mixed.source.value_counts().to_dict() == pytest.approx(
        {"a": 187.5, "b": 75, "c": 37.5}, abs=0.5
    )
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(BYTE_TOKENIZER))
    assert sorted(tokens.doc_id) == sorted(mixed.doc_id) and tokens.lossless.all()
    assert list(map(list, tokens.ids)) == [
        tokenizer.encode(text).ids for text in tokens.text
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_duplicates_and_conflicting_columns(
    spark, folder, name, stage
):
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in [*EDGE_CASE_TEXTS, generate_text(30_000, 0)]
    ]
    docs = with_conflicting_columns(
        corpus.documents(spark, rows), "score", "size", "kept", "_0"
    )
    result = materialize(stage(spark, docs, folder))
    added_columns = ["ids", "n_tokens", "lossless"] if name == "bpe" else []
    assert result.columns == docs.columns + added_columns
    assert (
        result.where(
            "length(text) > 100000 AND score = 'mine' AND size = 'mine'"
        ).count()
        > 0
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
