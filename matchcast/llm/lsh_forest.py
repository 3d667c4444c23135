"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree, a set is labelled with a sequence of its MinHash values. Sorting by label flattens the
tree: a bucket is a run of labels with a common prefix, and similar sets end up close together.
Every bucket starts at `ROOT_DEPTH` and is split further only while it is too large to compare.

A label is stored as two integers: `root`, a hash of the tree index and the first `ROOT_DEPTH`
values, and `tail`, which packs one byte for each of the next `TAIL_DEPTH` values.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.batches import Batches, map_batches, rebatch, mix_bits
from matchcast.llm.shingles import min_hashes
from matchcast.sources.scratch import materialize

ROOT_DEPTH = 5
TAIL_DEPTH = 8

_ROWS_PER_PASS = 500_000


def required_tree_count(similarity: float, false_negative_rate: float) -> int:
    """Return the number of trees needed to meet the false negative rate at this similarity.

    A false negative is a pair that does not share a root in any tree.
    """
    if similarity >= 1:
        return 1
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(similarity**ROOT_DEPTH))
    )


def labels(
    sets: list[np.ndarray], num_trees: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the root and tail of each set (row) in each tree (column)."""
    signatures = min_hashes(sets, num_trees * (ROOT_DEPTH + TAIL_DEPTH), seed)
    levels = (
        signatures.astype(np.uint64).reshape(len(sets), -1, num_trees).swapaxes(0, 1)
    )
    roots = np.arange(num_trees, dtype=np.uint64) << 32
    tails = np.uint64(0)
    for level in levels[:ROOT_DEPTH]:
        roots = mix_bits(roots + level)
    for level in levels[ROOT_DEPTH:]:
        tails = tails << 8 | mix_bits(level) >> 56
    return roots.view(np.int64), tails.view(np.int64)


def find_candidate_pairs(
    nodes: DataFrame, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs with `a` < `b`, and each `node` whose candidates may be incomplete.

    `nodes` has a `node` column, and `roots` and `tails` arrays with one element per tree. A root
    bucket with at most `leaf_size` members is a leaf, and all its pairs are candidates. Members of
    a larger bucket are overflow nodes: each is paired with the neighbour it shares the deepest leaf
    with in any tree. The sort spreads a skewed bucket across partitions, so members of a root
    bucket that may cross a partition or batch boundary are also treated as overflow nodes.
    """
    entries = nodes.select("node", F.inline(F.arrays_zip("roots", "tails")))
    sorted_entries = entries.toDF("node", "root", "tail").orderBy(
        "root", "tail", "node"
    )

    def generate_pairs(batches: Batches) -> Batches:
        for batch in rebatch(batches, _ROWS_PER_PASS):
            yield from _leaf_candidate_pairs(
                *(column.to_numpy() for column in batch.columns), leaf_size
            )

    leaf_pairs = materialize(
        map_batches(sorted_entries, generate_pairs, "node long, other long, depth long")
    )
    overflow_pairs = leaf_pairs.filter(F.col("depth") > ROOT_DEPTH)
    nearest = F.max(
        F.when(F.col("other") != F.col("node"), F.struct("depth", "other"))
    )["other"]
    overflow_nodes = materialize(
        overflow_pairs.groupBy("node").agg(nearest.alias("other"))
    )
    pairs = (
        leaf_pairs.filter(F.col("depth") == ROOT_DEPTH)
        .drop("depth")
        .union(overflow_nodes.dropna())
    )
    pair_columns = [
        F.least("node", "other").alias("a"),
        F.greatest("node", "other").alias("b"),
    ]
    return pairs.select(*pair_columns).distinct(), overflow_nodes.select("node")


def common_prefix_lengths(roots: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Return each sorted label's common prefix length with the previous one, or 0 if roots differ."""
    diff_bits = (tails[1:] ^ tails[:-1]).view(np.uint64)
    common_bytes = sum(diff_bits >> 8 * byte == 0 for byte in range(TAIL_DEPTH))
    return np.concatenate(
        [[0], np.where(roots[1:] == roots[:-1], ROOT_DEPTH + common_bytes, 0)]
    )


def leaf_depths(prefix_lengths: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return the first depth at which each label's bucket fits `leaf_size`, or the maximum depth."""
    depths = np.full(len(prefix_lengths), ROOT_DEPTH)
    for depth in range(ROOT_DEPTH, ROOT_DEPTH + TAIL_DEPTH):
        bucket_ids = np.cumsum(prefix_lengths < depth)
        depths += np.bincount(bucket_ids)[bucket_ids] > leaf_size
    return depths


def _leaf_candidate_pairs(
    nodes: np.ndarray, roots: np.ndarray, tails: np.ndarray, leaf_size: int
) -> Batches:
    """Pair each node with the later members of its leaf, and each overflow node with itself too."""
    prefix_lengths = common_prefix_lengths(roots, tails)
    depths = leaf_depths(prefix_lengths, leaf_size)
    at_boundary = (roots == roots[0]) | (roots == roots[-1])
    depths[at_boundary & (depths == ROOT_DEPTH)] += 1
    leaf_ids = np.cumsum(prefix_lengths < depths)
    for offset in range(min(leaf_size, len(nodes))):
        indices = np.flatnonzero(
            leaf_ids[:-offset] == leaf_ids[offset:] if offset else depths > ROOT_DEPTH
        )
        pairs = {
            "node": nodes[indices],
            "other": nodes[indices + offset],
            "depth": depths[indices],
        }
        yield pa.record_batch(pairs)
