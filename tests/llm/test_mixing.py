"""Test source mixing: hand-computed targets, sampling rate optimality and rounding error bounds."""

import random

import numpy as np
import pytest

from matchcast.llm.mixing import MixSettings, mix, plan_mix, cyclic_source_weights
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, rows_of

WEIGHTS_SCHEMA = "source string, weight double"


def make_skewed_corpus(spark):
    rng = random.Random(0)
    sources = ["Zed"] * 60 + ["apple"] * 900 + ["é"] * 500 + [None] * 400
    sizes = [int(rng.lognormvariate(3, 1)) for _ in sources]
    return documents(
        spark, [(n, "w " * sizes[n], None, source) for n, source in enumerate(sources)]
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "~", "\uffff", "😀", None]
    docs = documents(spark, [(1, "", None, source) for source in sources * 2])
    weights = cyclic_source_weights(docs, [5, 2, 1]).collect()
    assert_same_rows(weights, zip(sources, [5.0, 2.0, 1.0] * 3, strict=False))


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 10, "b": 100, "c": 390, "d": 500, "unweighted": 200, "blank": 0}
    docs = documents(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    weights = [
        ("a", 5.0),
        ("b", 2.0),
        ("c", 1.0),
        ("d", 1.0),
        ("blank", 9.0),
        ("absent", 9.0),
    ]
    mix_plan = plan_mix(docs, spark.createDataFrame(weights, WEIGHTS_SCHEMA))
    targets = {"a": 30, "b": 300, "c": 435, "d": 435, "unweighted": 0, "blank": 0}
    assert dict(rows_of(mix_plan, "source", "target")) == pytest.approx(targets)


@pytest.mark.parametrize("share", [0.2, 1.3])
def test_rates_are_exponentially_tilted_and_rounding_error_is_bounded(spark, share):
    docs = make_skewed_corpus(spark)
    mix_plan = plan_mix(
        docs, cyclic_source_weights(docs, [5, 2, 1]), MixSettings(share)
    ).toPandas()
    assert (mix_plan.copies >= np.floor(mix_plan.rate)).all()
    assert (mix_plan.copies <= np.minimum(np.ceil(mix_plan.rate), 3)).all()
    by_source = mix_plan[mix_plan["size"] > 0].groupby("source", dropna=False)
    assert by_source.target.first().sum() == pytest.approx(
        share * mix_plan["size"].sum()
    )
    for _, rows in by_source:
        sizes, target = rows["size"], rows.target.iloc[0]
        assert rows.rate @ sizes == pytest.approx(target, rel=1e-5)
        assert abs(rows.copies @ sizes - target) <= sizes.max() / 2
        tilt = np.log(rows.rate[sizes.idxmin()]) / sizes.min()
        assert rows.rate.to_numpy() == pytest.approx(
            np.exp(np.minimum(tilt * sizes, np.log(3)))
        )


def test_copy_counts_depend_on_seed_but_not_partitioning(spark, request):
    docs = make_skewed_corpus(spark)
    weights = cyclic_source_weights(docs, [5, 2, 1])

    def get_copy_counts(df, seed):
        return rows_of(
            plan_mix(df, weights, MixSettings(seed=seed)), "doc_id", "copies"
        )

    baseline = get_copy_counts(docs, 1)
    assert get_copy_counts(docs, 2) != baseline
    request.getfixturevalue("as_on_a_cluster")
    assert get_copy_counts(docs.repartition(7), 1) == baseline


def test_mix_upsamples_edge_case_rows_unchanged(spark):
    rows = [(1, None), (2, " \n"), (None, "a b"), (3, "a\xa0b c"), (3, "a\xa0b c")]
    rows += [(4, "w " * 300_000, None, "long")]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "copies", "key", "row"
    )
    mixed_df = mix(
        docs, spark.createDataFrame([(None, 1.0), ("long", 1.0)], WEIGHTS_SCHEMA)
    )
    assert mixed_df.columns == docs.columns
    assert rows_of(mixed_df.groupBy("doc_id", "size", "copies").count()) == [
        (None, "mine", "mine", 3),
        (3, "mine", "mine", 6),
        (4, "mine", "mine", 1),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = documents(spark, rows)
    assert mix(docs, cyclic_source_weights(docs, [1])).isEmpty()
