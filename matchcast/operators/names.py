"""Fuzzy matching of names within an edit distance of two, without a cross join.

Both sides generate blocking keys such that any two names within two edits share a key. Only names
that share a key are compared, every key has a bounded number of candidates, and the result is
exact.

* Short names generate every variant with up to two characters deleted (Bocek, Hunt and Stiller,
  "Fast similarity search in large dictionaries", 2007). Common words such as "North" do not make
  these keys collide.
* Long names have too many variants, so they are split into three segments, at least one of which
  is unchanged by two edits (Li, Deng, Wang and Feng, "Pass-Join", 2011). They also generate
  deletion variants only if they contain a hot segment, meaning one shared by many names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.matches import team_key
from matchcast.operators.joins import Lookup
from matchcast.operators.ordering import get_top_n_per_key
from matchcast.session import get_shuffle_partitions

MAX_EDITS = 2
MAX_SHORT_NAME_LENGTH = 40
HOT_SEGMENT_THRESHOLD = 16

_NUM_SEGMENTS = MAX_EDITS + 1
_SEGMENT_KEY = ["size", "piece_no", "piece"]


def find_nearest_names(
    unknown_df: DataFrame, known_df: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Find the closest distinct `suggestion` in `known_df` for each distinct `team` in `unknown_df`.

    Names are lowercased and trimmed for comparison. Ties go to the first spelling in code point
    order. `suggestion` and `distance` are null if there is no match within `max_edits`, which must
    be at most two. With `max_edits=1`, only single-deletion variants are needed.
    """
    query_df = unknown_df.withColumn("text", _normalize_name("team"))
    reference_df = known_df.withColumn("text", _normalize_name("suggestion"))
    query_segments_df, reference_segments_df = _build_segment_index(
        query_df, reference_df
    )

    segment_pairs_df = query_segments_df.select(
        "team", F.explode("holders").alias("suggestion")
    )
    variant_pairs_df = _match_on_deletion_variants(
        _select_short_or_hot_names(
            query_df, query_segments_df, MAX_SHORT_NAME_LENGTH + MAX_EDITS
        ),
        _select_short_or_hot_names(
            reference_df, reference_segments_df, MAX_SHORT_NAME_LENGTH
        ),
        max_edits,
    )
    distance = F.levenshtein(
        _normalize_name("team"), _normalize_name("suggestion"), MAX_EDITS
    )
    best_match_df = (
        segment_pairs_df.unionByName(variant_pairs_df)
        .withColumn("distance", distance)
        .filter(F.col("distance").between(0, max_edits))
        .groupBy("team")
        .agg(F.min(F.struct("distance", "suggestion")).alias("best"))
    )
    return unknown_df.join(best_match_df, "team", "left").select(
        "team", "best.suggestion", "best.distance"
    )


def _normalize_name(col_name: str) -> Column:
    return F.trim(team_key(col_name))


def _build_segment_index(
    query_df: DataFrame, reference_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both sides' segments with the known names that contain them, listed in `holders`.

    The list is capped at `HOT_SEGMENT_THRESHOLD`, and reaching the cap marks a hot segment.
    """
    length = F.length("text")
    reference_segments_df = _split_into_segments(
        reference_df.withColumns({"size": length, "shift": F.lit(0)})
    )
    segment_index = Lookup.of(
        get_top_n_per_key(
            reference_segments_df, _SEGMENT_KEY, ["suggestion"], HOT_SEGMENT_THRESHOLD
        )
        .groupBy(_SEGMENT_KEY)
        .agg(F.collect_list("suggestion").alias("holders"))
    )
    # Probe every length a match can have and every offset by which edits can shift a segment.
    sizes = _explode_range(length - MAX_EDITS, length + MAX_EDITS)
    shifts = _explode_range(-MAX_EDITS, MAX_EDITS)
    query_segments_df = _split_into_segments(
        query_df.withColumn("size", sizes).withColumn("shift", shifts)
    )
    join_keys = {name: name for name in _SEGMENT_KEY}
    return segment_index.attach(
        query_segments_df, join_keys, "team"
    ), segment_index.attach(reference_segments_df, join_keys, "suggestion")


def _split_into_segments(names_df: DataFrame) -> DataFrame:
    """Split each `text` into the three segments of a long name of length `size`, offset by `shift`."""
    segment_length = F.floor(F.col("size") / _NUM_SEGMENTS).cast("int")
    start = (
        F.greatest(F.col("piece_no") * segment_length + F.col("shift"), F.lit(0)) + 1
    )
    return (
        names_df.filter(F.col("size") > MAX_SHORT_NAME_LENGTH)
        .withColumn("piece_no", _explode_range(0, _NUM_SEGMENTS - 1))
        .withColumn("piece", F.substr("text", start, segment_length))
    )


def _select_short_or_hot_names(
    names_df: DataFrame, segments_df: DataFrame, max_length: int
) -> DataFrame:
    hot_names_df = segments_df.filter(
        F.size("holders") == HOT_SEGMENT_THRESHOLD
    ).select(names_df.columns)
    selected_df = names_df.filter(F.length("text") <= max_length).union(hot_names_df)
    # Variants far outnumber names, so repartition before exploding the names into variants.
    return selected_df.repartition(
        get_shuffle_partitions(names_df.sparkSession), *names_df.columns
    ).distinct()


def _match_on_deletion_variants(
    query_df: DataFrame, reference_df: DataFrame, max_edits: int
) -> DataFrame:
    # Names that differ only at the deleted positions are equally distant from any query matched via
    # that variant. Keeping only the first bounds the candidates per key by the name length.
    variant_index_df = (
        _deletion_variants(reference_df, max_edits)
        .groupBy("variant", "first_cut", "second_cut")
        .agg(F.min("suggestion").alias("suggestion"))
    )
    # Spark's size estimate ignores the explode fan-out, so force a sort-merge join, not a broadcast.
    pairs_df = _deletion_variants(query_df, max_edits).join(
        variant_index_df.hint("merge"), "variant"
    )
    return pairs_df.select("team", "suggestion").distinct()


def _deletion_variants(names_df: DataFrame, max_edits: int) -> DataFrame:
    """Hash each variant of `text` with up to two characters deleted. Position 0 means no deletion."""
    text = F.col("text")
    first_pos = F.col("first_cut")
    second_pos = F.col("second_cut")
    variant = F.concat(
        F.substr(text, F.lit(1), first_pos - 1),
        F.substr(text, first_pos + 1, second_pos - first_pos - 1),
        F.substr(text, second_pos + 1),
    )
    max_first_pos = F.greatest(second_pos - 1, F.lit(0)) if max_edits > 1 else 0
    return (
        names_df.withColumn("second_cut", _explode_range(0, F.length(text)))
        .withColumn("first_cut", _explode_range(0, max_first_pos))
        .withColumn("variant", F.xxhash64(variant))
    )


def _explode_range(start: Column | int, stop: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(stop)))
