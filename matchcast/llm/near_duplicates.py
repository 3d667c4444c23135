"""Near-duplicate detection based on the Jaccard similarity of word shingles.

Documents with identical shingle sets collapse into one node, so exact duplicates generate no pairs.
An LSH forest generates candidate pairs, which are verified against the full sets. For buckets too
large to compare pairwise, an exact prefix filter finds the remaining edges between components.
"""

import uuid
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.llm import lsh_forest
from matchcast.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    iter_text_chunks,
    text_or_empty,
)
from matchcast.llm.components import connected_components
from matchcast.llm.prefix_filter import (
    PrefixIndex,
    meets_jaccard_threshold,
    parity_bitmap,
)
from matchcast.llm.shingles import set_digests, shingle_sets
from matchcast.operators.joins import Lookup, salted_join
from matchcast.settings import SEED
from matchcast.sources.scratch import materialize, materialize_measured

_INT64_LIST_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class DuplicateSettings:
    """Settings for near-duplicate detection.

    Documents match when their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `similarity`. The LSH forest is sized for a false negative rate of `miss_chance` at that
    threshold; the rate is far lower for more similar pairs. `leaf_size` and `seed` only affect
    performance.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_chance: float = 1e-5
    leaf_size: int = 8
    seed: int = SEED

    def __post_init__(self):
        if not (0 < self.similarity <= 1 and 0 < self.miss_chance < 1):
            raise InputError(
                "the similarity and the miss chance must lie between 0 and 1"
            )
        if self.shingle_words < 1 or self.leaf_size < 2:
            raise InputError(
                "a shingle needs at least one word and a leaf at least two members"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as an exact fraction."""
        return Fraction(self.similarity).limit_denominator(1_000_000)


def find_near_duplicates(
    docs: DataFrame,
    settings: DuplicateSettings = DuplicateSettings(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest integer key in the document's connected component, and `kept` is
    true when it equals the row's own key. Texts that are null or contain no words match nothing.
    Null keys sort last, and duplicate rows all get the same result. Other columns are ignored.
    """
    canonical_id = F.col("keeper.doc_id")
    return _with_canonical_docs(docs, settings, key_col, text_col).select(
        "doc_id",
        "n_shingles",
        canonical_id.alias("component_id"),
        canonical_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: DuplicateSettings = DuplicateSettings(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, preserving all of its columns.

    If several rows have the same key and text, an arbitrary one is kept.
    """
    identity_col = f"_identity_{uuid.uuid4().hex[:8]}"
    canonical_docs = _with_canonical_docs(docs, settings, key_col, text_col).filter(
        "identity = keeper.identity"
    )
    unique_docs = docs.withColumn(
        identity_col, _row_identity(key_col, text_col)
    ).dropDuplicates([identity_col])
    canonical_ids = canonical_docs.select(
        F.col("identity").alias(identity_col)
    ).distinct()
    return unique_docs.join(canonical_ids, identity_col, "semi").drop(identity_col)


def _row_identity(key_col: str, text_col: str) -> Column:
    """Build a row identifier from the key and text hash, as keys may be null or duplicated."""
    return F.concat_ws(
        ":", F.col(key_col).cast("long"), F.hex(F.xxhash64(text_or_empty(text_col)))
    )


def _with_canonical_docs(
    docs: DataFrame, settings: DuplicateSettings, key_col: str, text_col: str
) -> DataFrame:
    """Return `doc_id`, `identity`, `n_shingles` and `keeper` for each row.

    `keeper` is a struct with the `doc_id` and `identity` of the row's canonical document.
    """
    keyed_docs = docs.select(
        F.col(key_col).cast("long").alias("doc_id"),
        _row_identity(key_col, text_col).alias("identity"),
        text_or_empty(text_col).alias("text"),
    )
    sketches = materialize(_compute_minhash_sketches(keyed_docs, settings))
    sort_key = F.struct(F.isnull("doc_id").alias("keyless"), "doc_id", "identity")
    digest_groups = sketches.filter("n_shingles > 0").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min(sort_key).alias("first"),
        F.count("*").alias("copies"),
        F.any_value("roots").alias("roots"),
        F.any_value("tails").alias("tails"),
    )
    nodes = materialize(
        digest_groups.withColumn("node", F.monotonically_increasing_id())
    )

    grouped = nodes.join(
        _find_duplicate_groups(keyed_docs, nodes, settings), "node", "left"
    )
    grouped = materialize(
        grouped.filter("copies > 1 OR group IS NOT NULL").select(
            "digest", "first", F.coalesce("group", "node").alias("group")
        )
    )
    canonical_docs = grouped.groupBy("group").agg(F.min("first").alias("keeper"))
    canonical_lookup = Lookup.of(
        canonical_docs.selectExpr(
            "group", "keeper.doc_id keeper_id", "keeper.identity keeper_identity"
        )
    )
    by_digest = canonical_lookup.attach(grouped, {"group": "group"}, "digest")
    by_digest = by_digest.select(
        F.hex("digest").alias("set"), "keeper_id", "keeper_identity"
    )
    joined = Lookup.of(by_digest).attach(sketches, {"set": F.hex("digest")}, "identity")
    matched_doc = F.struct(
        F.col("keeper_id").alias("doc_id"), F.col("keeper_identity").alias("identity")
    )
    canonical_doc = F.when(
        F.isnull("keeper_identity"), F.struct("doc_id", "identity")
    ).otherwise(matched_doc)
    return joined.select(
        "doc_id", "identity", "n_shingles", canonical_doc.alias("keeper")
    )


def _find_duplicate_groups(
    docs: DataFrame, nodes: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return the connected component (`group`) of every `node` with at least one edge."""
    pairs, overflow_nodes = lsh_forest.find_candidate_pairs(nodes, settings.leaf_size)
    pairs = materialize(pairs)
    candidate_nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(
        overflow_nodes
    )
    sets = materialize(
        _compute_full_shingle_sets(
            docs, nodes.join(candidate_nodes.distinct(), "node"), settings
        )
    )

    index = PrefixIndex(sets.join(overflow_nodes, "node"), settings.threshold)
    edges = materialize(
        _verify_candidate_pairs(
            pairs.union(index.hub_pairs()).distinct(), sets, settings
        )
    )
    components = connected_components(edges)
    cross_edges, metrics = materialize_measured(
        _verify_candidate_pairs(index.open_pairs(components), sets, settings),
        rows=F.count("*"),
    )
    if not metrics["rows"]:
        return components
    return connected_components(components.toDF("a", "b").union(cross_edges))


def _compute_minhash_sketches(
    docs: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    num_trees = lsh_forest.required_tree_count(
        settings.similarity, settings.miss_chance
    )

    def compute_sketches(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches, "text"):
            sets = shingle_sets(texts, settings.shingle_words)
            roots, tails = lsh_forest.labels(sets, num_trees, settings.seed)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "identity": chunk["identity"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": set_digests(sets),
                    "roots": to_list_array(roots.ravel(), [num_trees] * len(sets)),
                    "tails": to_list_array(tails.ravel(), [num_trees] * len(sets)),
                }
            )

    base_schema = "doc_id long, identity string, n_shingles long, digest binary"
    return map_batches(
        docs, compute_sketches, f"{base_schema}, roots array<long>, tails array<long>"
    )


def _compute_full_shingle_sets(
    docs: DataFrame, nodes: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Compute the shingle set (`members`) and parity `bitmap` of the given nodes.

    Most nodes never need their full set, so the texts are re-read instead of storing every set.
    """
    node_lookup = Lookup.of(nodes.select("first.identity", "node"))
    node_docs = node_lookup.attach(docs, {"identity": "identity"}, "identity", "inner")

    def compute_shingles(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches, "text"):
            sets = shingle_sets(texts, settings.shingle_words)
            members = pa.array(sets, _INT64_LIST_TYPE)
            bitmaps = pa.array(map(parity_bitmap, sets), _INT64_LIST_TYPE)
            yield pa.record_batch(
                {"node": chunk["node"], "members": members, "bitmap": bitmaps}
            )

    unique_texts = node_docs.select("node", "text").distinct()
    return map_batches(
        unique_texts,
        compute_shingles,
        "node long, members array<long>, bitmap array<long>",
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the Jaccard threshold."""
    pairs = materialize(pairs)
    for side, other_side in (("a", "b"), ("b", "a")):
        members = sets.select("node", F.col("members").alias(f"of_{side}"))
        pairs = salted_join(pairs, members, {"node": side}, other_side)
    overlap = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    size_sum = F.size("of_a").cast("long") + F.size("of_b")
    return pairs.filter(
        meets_jaccard_threshold(overlap, size_sum, settings.threshold)
    ).select("a", "b")
