"""Exact set similarity join by prefix filtering, for sets that LSH cannot separate.

With set members sorted by ascending frequency, two similar sets must share a member in their
prefixes, and the position of the first shared member bounds their overlap (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). All checks use integer arithmetic.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.joins import Lookup
from matchcast.sources.scratch import materialize

BITMAP_WORDS = 16

_ENTRIES_PER_SALT = 1_000
_MEMBER_JOIN_KEYS = {"member": "member"}


def parity_bitmap(members: np.ndarray) -> np.ndarray:
    """Build a bitmap by toggling one bit per member.

    The Hamming distance of two bitmaps is a lower bound on the size of their sets' symmetric
    difference.
    """
    num_bits = 64 * BITMAP_WORDS
    return np.packbits(np.bincount(members % num_bits, minlength=num_bits) & 1).view(
        np.int64
    )


def meets_jaccard_threshold(
    overlap: Column, size_sum: Column, similarity: Fraction
) -> Column:
    """Check whether two sets reach the Jaccard `similarity`, given their overlap and size sum."""
    return (
        overlap * (similarity.numerator + similarity.denominator)
        >= size_sum * similarity.numerator
    )


class PrefixIndex:
    """An inverted index of set prefixes.

    A set's prefix holds the members that could be the first one it shares with a similar set.
    `sets` must have the columns `node`, `members` and `bitmap`.
    """

    def __init__(self, sets: DataFrame, similarity: Fraction):
        self._similarity = similarity
        self._bitmaps = sets.select("node", "bitmap")
        size = F.size("members").cast("long").alias("size")
        members = sets.select("node", size, F.explode("members").alias("member"))
        shared_counts = (
            members.groupBy("member")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        shared_members = Lookup.of(shared_counts).attach(
            members, _MEMBER_JOIN_KEYS, "node", "inner"
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("holders", "member")))[
            "member"
        ]
        sorted_sets = shared_members.groupBy("node", "size").agg(
            rarest_first.alias("shared")
        )

        # `rest` is the suffix length from a member onward, which bounds any overlap starting there.
        min_overlap = F.expr(
            f"(size * {similarity.numerator} - 1) div {similarity.denominator} + 1"
        )
        prefix = F.slice(
            "shared", 1, F.greatest(F.size("shared") - min_overlap + 1, F.lit(0))
        )
        entries = sorted_sets.select(
            "node", "size", F.size("shared").alias("n"), F.posexplode(prefix)
        )
        self._entries = materialize(
            entries.selectExpr(
                "col AS member", "node", "size", "bigint(n - pos) AS rest"
            )
        )

    def hub_pairs(self) -> DataFrame:
        """Pair each set with the hub of its most frequent prefix member.

        A member's hub is the set in which the fewest rarer members precede it. This links all
        variants of a document to the original using only one pair per variant.
        """
        hub_node = F.min(
            F.struct((F.col("size") - F.col("rest")).alias("rarer"), "node")
        )["node"]
        hubs = self._entries.groupBy("member").agg(
            F.count("*").alias("held"), hub_node.alias("hub")
        )
        candidates = Lookup.of(hubs.filter("held > 1")).attach(
            self._entries, _MEMBER_JOIN_KEYS, "node"
        )
        best_hub = F.max(F.struct("held", "hub"))["hub"]
        node_hubs = (
            candidates.filter("hub != node").groupBy("node").agg(best_hub.alias("hub"))
        )
        return node_hubs.selectExpr("least(node, hub) AS a", "greatest(node, hub) AS b")

    def open_pairs(self, groups: DataFrame) -> DataFrame:
        """Return all candidate pairs whose nodes are not yet in the same `group`.

        For each member, only nodes outside its largest group are on the probe side of the join, so
        an already connected group generates no internal pairs regardless of its size.
        """
        labelled = self._bitmaps.join(groups, "node", "left")
        labelled = labelled.withColumn("group", F.coalesce("group", "node"))
        entries = materialize(self._entries.join(labelled, "node"))
        group_stats = entries.groupBy("member", "group").agg(
            F.count("*").alias("held"), F.min("size").alias("smallest")
        )
        member_stats = group_stats.groupBy("member").agg(
            F.count("*").alias("groups"),
            F.max(F.struct("held", "group"))["group"].alias("largest"),
            F.min("smallest").alias("smallest"),
            F.ceil(F.sum("held") / _ENTRIES_PER_SALT).alias("salts"),
        )
        entries = Lookup.of(member_stats.filter("groups > 1")).attach(
            entries, _MEMBER_JOIN_KEYS, "node"
        )
        can_meet_threshold = meets_jaccard_threshold(
            F.col("rest"), F.col("size") + F.col("smallest"), self._similarity
        )
        entries = entries.filter(can_meet_threshold)

        index_side = entries.withColumn(
            "salt", F.pmod(F.xxhash64("node"), "salts")
        ).alias("held")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        probe_side = (
            entries.filter("group != largest")
            .withColumn("salt", all_salts)
            .alias("seeking")
        )
        size_sum = F.expr("held.size + seeking.size")
        hamming_distance = sum(
            F.expr(f"bit_count(held.bitmap[{word}] ^ seeking.bitmap[{word}])")
            for word in range(BITMAP_WORDS)
        )
        join_conditions = [
            F.expr("held.member = seeking.member AND held.salt = seeking.salt"),
            F.expr("held.group = held.largest OR held.group < seeking.group"),
            meets_jaccard_threshold(
                F.least("held.rest", "seeking.rest"), size_sum, self._similarity
            ),
            meets_jaccard_threshold(
                F.shiftright(size_sum - hamming_distance, 1), size_sum, self._similarity
            ),
        ]
        pair_exprs = [
            "least(held.node, seeking.node) AS a",
            "greatest(held.node, seeking.node) AS b",
        ]
        return (
            index_side.join(probe_side, join_conditions)
            .selectExpr(*pair_exprs)
            .distinct()
        )
