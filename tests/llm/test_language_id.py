"""Test cross-parsing against naive substring search, and accuracy on unseen synthetic texts."""

import itertools
import math
import random

import pyarrow as pa
import pytest

from matchcast.errors import InputError
from matchcast.llm.language_id import (
    SEGMENT_BYTES,
    LanguageModel,
    LanguageSettings,
    normalise_texts,
)
from matchcast.llm.sampling import bounded_sample
from matchcast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of

SOURCE_SIZES = {"north": 900, "south": 40, "east": 10}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(80, n, language), language)
        for language, size in SOURCE_SIZES.items()
        for n in range(size)
    ]
    rows += [
        (1, generate_text(80, 1, "south"), None),
        (2, None, "mute"),
        (3, "12 + 3", "sums"),
    ]
    return LanguageModel.fit(documents(spark, rows), LanguageSettings(sample_rows=100))


def test_suffix_automaton_accepts_exactly_the_substrings():
    rng = random.Random(0)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (0, 3, 3, 12, 25)]
    automaton = SuffixAutomaton(texts)
    assert len(automaton.moves) <= 2 * sum(map(len, texts))
    for candidate in map(bytes, itertools.product(b"ab", repeat=6)):
        if any(candidate in text for text in texts):
            assert automaton.length[automaton.state_of(candidate)] >= 6
        else:
            with pytest.raises(KeyError):
                automaton.state_of(candidate)


def test_phrase_counts_match_naive_longest_match_parsing(spark):
    training_texts = pa.array([generate_text(12, seed) for seed in range(40)])
    fitted_model = LanguageModel.fit(
        documents(spark, [(0, t, "north") for t in training_texts.to_pylist()])
    )
    reference = b"\0".join(normalise_texts(training_texts))

    def count_phrases(segment):
        count, phrase = 0, b"\1"
        for byte in segment:
            if (phrase := phrase + bytes([byte])) not in reference:
                count, phrase = count + 1, bytes([byte])
        return count

    texts = pa.array(
        [
            *(text or "" for text in EDGE_CASE_TEXTS),
            *(generate_text(300, 99, language) for language in SYLLABLES),
        ]
    )
    expected = [
        sum(
            count_phrases(text[start : start + SEGMENT_BYTES])
            for start in range(0, len(text), SEGMENT_BYTES)
        )
        for text in normalise_texts(texts)
    ]
    assert fitted_model.phrase_counts(normalise_texts(texts))[:, 0].tolist() == expected
    assert normalise_texts(pa.array(["Ø, 12\nAb!", ""])) == [" ø ab ".encode(), b" "]


def test_identifies_unseen_texts_despite_class_imbalance(model):
    languages = list(SOURCE_SIZES) * 100
    texts = [
        generate_text(5, 5_000 + n, language).upper()
        for n, language in enumerate(languages)
    ]
    predicted, scores = model.predict(pa.array(texts))
    assert [reference.language for reference in model.references] == sorted(
        SOURCE_SIZES
    )
    assert predicted.to_pylist() == languages and min(scores.to_pylist()) > 0.9


def test_unknown_script_scores_near_zero(model):
    assert model.predict(pa.array(["没有学过的文字" * 3]))[1][0].as_py() < 0.01


def test_long_text_is_classified_without_truncation(model):
    text = generate_text(50_000, 1, "north") + generate_text(150_000, 2, "south")
    assert model.predict(pa.array([text]))[0].to_pylist() == ["south"]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, t) for t in EDGE_CASE_TEXTS * 2]), "score"
    )
    rows = model.identify(docs).collect()
    assert [row.text for row in rows] == EDGE_CASE_TEXTS * 2
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SOURCE_SIZES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0.0)
    assert rows_of(model.keep_identified(docs, 0)) == rows_of(
        docs.filter(r"text RLIKE '\\p{L}'")
    )
    assert model.identify(docs.limit(0)).isEmpty()


def test_ties_break_alphabetically_and_empty_training_set_predicts_und(spark):
    tied_docs = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    # Both languages parse these six bytes as one phrase; the unknown-language baseline is four.
    tied_score = pytest.approx(1 / (2 + math.exp(-3)))
    for training_df, expected in (
        (tied_docs, ["a", tied_score]),
        (tied_docs.limit(0), ["und", 0.0]),
    ):
        prediction = LanguageModel.fit(training_df).predict(pa.array(["same"]))
        assert [column[0].as_py() for column in prediction] == expected
    with pytest.raises(InputError, match="over 1 languages"):
        LanguageModel.fit(tied_docs, LanguageSettings(max_languages=1))


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(9_000).selectExpr(
        "if(id < 5, 'rare', 'hot') kind", "least(id, 6000) x"
    )
    sample = rows_of(bounded_sample(df, 100, "kind"))
    assert [kind for kind, _ in sample] == ["hot"] * 100 + ["rare"] * 5
    assert len(set(sample)) == 105
    assert rows_of(bounded_sample(df.repartition(3), 100, "kind")) == sample
