"""Test paragraph fingerprints against Python set differences."""

import random

import xxhash
from pyspark.sql import functions as F

from matchcast.llm.fingerprints import (
    add_fingerprints,
    compare_fingerprints,
    compare_versions,
    paragraphs_for_digests,
)
from matchcast.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import get_query_plan

SCHEMA = "old string, new string"


def digests(text):
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    hashes = (
        xxhash.xxh64_digest(paragraph.encode(), seed=42) for paragraph in paragraphs
    )
    return {int.from_bytes(digest, "big", signed=True) for digest in hashes}


def compare(spark, pairs):
    rows = compare_versions(
        spark.createDataFrame(pairs, SCHEMA), "old", "new"
    ).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = digests(row.old), digests(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1.0)
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
    return rows


def lines(numbers):
    return "\n".join(f"Paragraph {number}" for number in numbers)


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [
        tuple(
            lines(rng.choices(range(size), k=rng.randint(0, 2 * size)))
            for _ in range(2)
        )
        for size in [1, 3, 10, 30, 100] * 60
    ]
    assert {row.cells for row in compare(spark, pairs)} >= {24, 96, 384}


def test_fingerprint_size_scales_with_diff_not_text_length(spark):
    long_text = lines(range(20_000))
    edited, replaced = compare(
        spark, [(long_text, lines(range(2, 20_001))), (long_text, "Other")]
    )
    assert edited.cells == 24 and len(edited.old_fingerprint) < 800
    assert replaced.cells > 20_000


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    compare(
        spark, [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] * 2
    )
    compare(spark, [])


def test_replaces_conflicting_columns_without_python_udf_or_shuffle(spark, capsys):
    versions = spark.range(1).selectExpr("'a' AS old", "'a' AS cells")
    versions = with_conflicting_columns(versions, "Likeness", "table")
    compared = compare_versions(versions, "old", "cells")
    row = compared.first()
    assert (row.likeness, row.cells, row.table, row["odd.name"]) == (
        1.0,
        24,
        "mine",
        "mine",
    )
    assert len({name.lower() for name in compared.columns}) == len(compared.columns)
    plan = get_query_plan(compared, capsys)
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def compare_materialized_fingerprints(spark, pairs, old_width, new_width):
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], f"n int, {SCHEMA}"
    )
    for side, width in (("old", old_width), ("new", new_width)):
        df = add_fingerprints(df, side, width).withColumn(side, F.col("fingerprint"))
    return compare_fingerprints(materialize(df), "old", "new").orderBy("n").collect()


def test_materialized_fingerprints_recover_diff_without_source_text(spark):
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs.append((lines(range(5_000)), lines(range(3, 5_002))))
    for row, texts in zip(
        compare_materialized_fingerprints(spark, pairs, 32, 32), pairs, strict=True
    ):
        old, new = map(digests, texts)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1.0)


def test_similarity_is_null_for_undersized_mismatched_or_null_fingerprints(spark):
    rewritten = [(lines(range(100)), lines(range(50, 150)))]
    widths = [(8, 8), (128, 256), (128, 128)]
    similarities = [
        compare_materialized_fingerprints(spark, rewritten, *pair)[0].likeness
        for pair in widths
    ]
    assert similarities == [None, None, 1 / 3]
    null_fingerprints = spark.createDataFrame(
        [(None, "::"), ("::", None), (None, None)], SCHEMA
    )
    compared = compare_fingerprints(null_fingerprints, "old", "new").collect()
    assert [row.likeness for row in compared] == [None] * 3


def test_resolves_digests_to_paragraphs(spark):
    versions = spark.createDataFrame([("a\nb\n\nc", "z\r\nc\n y\na\nz")], SCHEMA)
    changes = compare_versions(versions, "old", "new").select(
        paragraphs_for_digests(F.col("removed"), F.col("old")),
        paragraphs_for_digests(F.col("added"), F.col("new")),
    )
    assert tuple(changes.first()) == (["b"], ["z", "y"])
