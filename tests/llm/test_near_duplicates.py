"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matchcast.llm import lsh_forest
from matchcast.llm.components import connected_components
from matchcast.llm.near_duplicates import (
    DuplicateSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from matchcast.llm.prefix_filter import PrefixIndex, parity_bitmap
from matchcast.llm.shingles import min_hashes, shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows_of

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, size):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
        if tokens
    }


def find_similar_pairs_brute_force(sets, threshold):
    return {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and (overlap := len(x & y)) >= threshold * (len(x) + len(y) - overlap)
    }


def find_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def edited(tokens, num_edits, rng):
    tokens = list(tokens)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"new{rng.randrange(10**9)}"
    return tokens


def make_near_duplicate_texts():
    """Build a shuffled corpus covering several near-duplicate patterns.

    It contains large clusters of variants with and without their original, a chain of
    overlapping texts, pairs, exact duplicates and texts with a common prefix.
    """
    rng = random.Random(0)
    texts = [edited(words(150, 1), n % 8, rng) for n in range(200)]
    texts += [edited(words(150, 2), 2 + n % 2, rng) for n in range(120)]
    texts += [words(500, 3)[start : start + 100] for start in range(0, 400, 5)]
    texts += [edited(words(80, 10 + n // 2), n % 2 * (n % 5), rng) for n in range(120)]
    texts += [words(60, 4) + words(n % 25, 500 + n) for n in range(60)]
    texts = (
        [" ".join(tokens) for tokens in texts]
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "two words", "É", "é"]
    )
    rng.shuffle(texts)
    return texts


def build_prefix_index(spark, sets, threshold):
    rows = [(n, s.tolist(), parity_bitmap(s).tolist()) for n, s in enumerate(sets)]
    df = spark.createDataFrame(
        rows, "node long, members array<long>, bitmap array<long>"
    )
    return PrefixIndex(df, threshold)


@pytest.mark.parametrize(
    ("settings", "route"),
    [(DuplicateSettings(), "spark"), (DuplicateSettings(3, 0.85), "as_on_a_cluster")],
)
def test_duplicate_groups_match_brute_force(spark, request, settings, route):
    request.getfixturevalue(route)
    texts = make_near_duplicate_texts()
    sets = [get_shingles(text, settings.shingle_words) for text in texts]
    roots = find_component_roots(
        len(sets), find_similar_pairs_brute_force(sets, settings.threshold)
    )
    expected = [(n, len(sets[n]), root, n == root) for n, root in enumerate(roots)]
    assert 100 < len(set(roots)) < 500
    assert rows_of(find_near_duplicates(numbered(spark, texts), settings)) == expected


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(num_words, prefix):
        return " ".join(f"{prefix}{number}" for number in range(num_words))

    long_text = make_text(100_000, "c")
    texts = [
        make_text(22, "a"),
        make_text(19, "a"),
        make_text(102, "b"),
        make_text(86, "b"),
        long_text,
    ]
    texts += [
        f"{long_text} {make_text(10_000, 'd')}",
        f"{long_text} {make_text(30_000, 'e')}",
    ]
    result = find_near_duplicates(numbered(spark, texts), DuplicateSettings(3, 0.85))
    assert [group for _, group in rows_of(result, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_keeps_one_row_per_group_with_null_and_duplicate_keys(spark):
    first, second, third = (generate_text(100, seed) for seed in range(3))
    expected = [(4, first), (4, second), (None, third), (8, None), (9, " ")]
    duplicates = [
        (4, first),
        (None, first),
        (7, first + " more"),
        (5, second.upper().replace("Ø", "ø")),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*duplicates, *expected, (None, third), (8, None)]),
        "identity",
        "kept",
        "node",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(rows_of(deduplicated_df, "doc_id", "text"), expected)
    assert find_near_duplicates(docs).count() == docs.count()


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_prefix_filter_has_no_false_negatives(spark):
    sets = [
        s
        for s in shingle_sets(pa.array(filter(None, make_near_duplicate_texts())), 3)
        if len(s)
    ]
    empty_groups_df = spark.createDataFrame([], "node long, group long")
    candidate_pairs = set(
        rows_of(
            build_prefix_index(spark, sets, Fraction(17, 20)).open_pairs(
                empty_groups_df
            )
        )
    )
    similar_pairs = find_similar_pairs_brute_force(
        [set(members.tolist()) for members in sets], Fraction(17, 20)
    )
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(
        similar_pairs
    )


def test_candidate_pair_count_is_linear_in_cluster_size(spark):
    rng, size = random.Random(1), 1_500
    texts = [" ".join(edited(words(120, 1), min(n, 1), rng)) for n in range(size)]
    sets = shingle_sets(pa.array(texts), 3)
    roots, tails = lsh_forest.labels(sets, 20, 0)
    labels = zip(range(size), roots.tolist(), tails.tolist(), strict=True)
    nodes = spark.createDataFrame(
        labels, "node long, roots array<long>, tails array<long>"
    )
    pairs, overflow_nodes = lsh_forest.find_candidate_pairs(nodes, leaf_size=8)
    assert pairs.count() < 5 * size and overflow_nodes.count() == size
    index = build_prefix_index(spark, sets, Fraction(17, 20))
    assert index.hub_pairs().count() <= size
    assert index.open_pairs(nodes.selectExpr("node", "0L AS group")).isEmpty()


def test_lsh_bucket_splits_only_while_it_exceeds_leaf_size():
    roots = np.array([1, 1, 2, 2, 2, 2, 2, 3])
    tails = (
        np.array([0x0100, 0x0200, 0x0100, 0x0201, 0x0202, 0x0202, 0x0300, 0x0300]) << 48
    )
    prefix_lengths = lsh_forest.common_prefix_lengths(roots, tails)
    assert prefix_lengths.tolist() == [0, 5, 0, 5, 6, 13, 5, 0]
    assert lsh_forest.leaf_depths(prefix_lengths, 2).tolist() == [
        5,
        5,
        6,
        7,
        7,
        7,
        6,
        5,
    ]


def test_minhash_and_root_collision_rates_follow_jaccard_similarity():
    members = np.random.default_rng(0).integers(-(2**63), 2**63, (200, 100))
    sets = [subset for row in members for subset in (row[:90], row[10:])]
    signatures, (roots, _) = min_hashes(sets, 200, 0), lsh_forest.labels(sets, 30, 0)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.01)
    assert (roots[::2] == roots[1::2]).mean() == pytest.approx(
        0.8**lsh_forest.ROOT_DEPTH, abs=0.02
    )


def test_partitioned_connected_components_match_in_memory_reference(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(201, 400)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    component_by_node = dict(
        rows_of(
            connected_components(spark.createDataFrame(edges, "a long, b long"), 60)
        )
    )
    roots = find_component_roots(700, edges)
    assert component_by_node.keys() == {node for edge in edges for node in edge}
    label_pairs = {
        (component, roots[node]) for node, component in component_by_node.items()
    }
    assert (
        len(label_pairs)
        == len(set(component_by_node.values()))
        == len({roots[node] for node in component_by_node})
    )
