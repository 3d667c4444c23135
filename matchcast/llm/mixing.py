"""Resampling sources to target mixture weights by entropy balancing (Hainmueller, 2012).

Among all capped sampling rates that meet each source's target word count, those closest to 1 in
relative entropy are `min(cap, exp(tilt * size))`, with one exponential tilt per source. The tilts
minimise a convex dual whose gradient and diagonal Hessian are sums over documents, so a Newton
step for all sources takes one aggregation. Rates of longer documents deviate further from 1.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.functions.rows import explode_variants
from matchcast.llm.sampling import hash_to_unit_interval
from matchcast.operators.joins import Lookup
from matchcast.operators.ordering import with_row_number, with_running_total
from matchcast.settings import SEED
from matchcast.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_NEWTON_STEPS = 100

_TOLERANCE = 1e-6
_SOURCE_JOIN_KEYS = {"key": "key"}


@dataclass(frozen=True)
class MixSettings:
    """Mix size as a multiple (`share`) of the corpus word count, and `max_copies` per document."""

    share: float = 1.0
    max_copies: int = 3
    seed: int = SEED

    def __post_init__(self):
        if self.share < 0 or self.max_copies < 1:
            raise InputError("a mix needs a share of at least 0 and at least one copy")


def cyclic_source_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern`, in code point order with null last."""
    sources = docs.select(
        F.col(source).alias("source"), _source_key(source).alias("key")
    )
    pattern_index = (F.col("place") - 1) % len(pattern)
    weight = F.lit([float(value) for value in pattern])[pattern_index]
    numbered_sources = with_row_number(sources.distinct(), ["key"], "place")
    return numbered_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `rate` and `copies` columns without shuffling the text.

    Sizes are word counts. `weights` has columns `source` and `weight`. Null is treated as its own
    source, and sources without a positive weight get no copies. Each target is capped at
    `max_copies` times the source's size, and the excess is redistributed to the other sources by
    weight. Rates are rounded up or down so that each source is within half a document of its
    target. Texts that are null or have no words get no copies, and rows with the same key and text
    get the same number of copies. Existing columns with the added names are overwritten.
    """
    suffix = uuid.uuid4().hex[:8]
    doc_columns = {
        "key": _source_key(source),
        "size": F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long"),
        "draw": hash_to_unit_interval(F.xxhash64(F.lit(settings.seed), key, text)),
    }
    doc_sizes = materialize(
        docs.select(*[value.alias(name) for name, value in doc_columns.items()])
    )
    histogram = materialize(
        doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    tilts = _solve_tilts(
        histogram,
        _compute_source_targets(histogram, weights, settings),
        settings.max_copies,
    )
    cutoffs = _compute_rounding_cutoffs(doc_sizes, tilts, settings.max_copies)
    sources = Lookup.of(tilts.table.join(cutoffs, "key", "left"))

    source_columns = ["source_size", "target", "tilt", "cutoff"]
    temp_names = {name: f"_{name}_{suffix}" for name in [*doc_columns, *source_columns]}
    size, draw, source_size, target, tilt, cutoff = (
        F.col(temp_names[name]) for name in ["size", "draw", *source_columns]
    )
    df = docs.withColumns(
        {temp_names[name]: value for name, value in doc_columns.items()}
    )
    source_lookup = sources.select(
        "key", *[F.col(name).alias(temp_names[name]) for name in source_columns]
    )
    df = source_lookup.attach(df, {"key": temp_names["key"]}, temp_names["draw"])
    rate = _sampling_rate(size, target, tilt, settings.max_copies)
    extra_copy = F.when(_rounding_priority(rate, draw) <= cutoff, 1).otherwise(0)
    output_columns = {
        "size": size,
        "source_size": source_size,
        "target": target,
        "rate": rate,
        "copies": (F.floor(rate) + extra_copy).cast("int"),
    }
    return df.withColumns(output_columns).drop(*temp_names.values())


def mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Repeat each row, unchanged, by the number of copies that `plan_mix` assigns to it."""
    nested_df = docs.select(F.struct("*").alias("row"))
    plan_df = plan_mix(
        nested_df, weights, settings, f"row.{key}", f"row.{text}", f"row.{source}"
    )
    return plan_df.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _source_key(source: str) -> Column:
    """Return a non-null string join key that preserves source order, with null sorting last."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("~"))


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The level (words per unit of weight) is raised until the capped targets sum to the mix size.
    """
    source_weights = weights.groupBy(_source_key("source").alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sizes = histogram.groupBy("key").agg(F.sum("words").alias("source_size"))
    sources = materialize(sizes.join(source_weights, "key", "left"))
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.when(weight > 0, settings.max_copies * F.col("source_size")).otherwise(0)
    level, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = level * weight < cap
        total_words, capped_words, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(~is_uncapped, cap))),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            return sources.withColumn("target", F.least(level * weight, cap)).drop(
                "weight"
            )
        level = max(
            level, (settings.share * total_words - capped_words) / uncapped_weight
        )
        prev_num_uncapped = num_uncapped


def _solve_tilts(histogram: DataFrame, targets: DataFrame, max_copies: int) -> Lookup:
    """Solve for each source's tilt using Newton's method on the log of its expected word count.

    The cap makes the dual non-smooth, so a step that leaves the bracket falls back to bisection.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    size = F.col("size")
    # Every non-empty document has a size of at least 1, so these bounds bracket the solution.
    upper_bound = F.lit(math.log(max_copies) + 1)
    lower_bound = F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0)) - 1
    is_saturated = target >= max_copies * F.col("source_size")
    initial = {
        "tilt": F.when(is_saturated, upper_bound).otherwise(0.0),
        "low": lower_bound,
        "high": upper_bound,
    }
    state = Lookup.of(targets.withColumns(initial))
    state_columns = state.table.columns

    rate = _sampling_rate(size, target, tilt, max_copies)
    expected = F.col("expected")
    slope = F.col("slope")
    converged = F.abs(expected - target) <= _TOLERANCE * target
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt + (F.log(target) - F.log(expected)) * F.try_divide(
        expected, slope
    )
    next_tilt = F.when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    updates = {
        "tilt": F.when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }
    for _ in range(MAX_NEWTON_STEPS):
        sums = (
            state.select(*state_columns)
            .attach(histogram, _SOURCE_JOIN_KEYS, "size")
            .groupBy(*state_columns)
        )
        sums = sums.agg(
            F.sum(F.col("words") * rate).alias("expected"),
            F.sum(F.when(rate < max_copies, F.col("words") * rate * size)).alias(
                "slope"
            ),
        )
        state, metrics = Lookup.measured(
            sums.withColumns(updates), open=F.count_if(~converged)
        )
        if not metrics["open"]:
            return state.select("key", "source_size", "target", "tilt")
    raise ArithmeticError(
        f"the sampling rates did not settle in {MAX_NEWTON_STEPS} steps"
    )


def _compute_rounding_cutoffs(
    doc_sizes: DataFrame, tilts: Lookup, max_copies: int
) -> DataFrame:
    """Find each source's round-up priority cutoff that brings its word count closest to target."""
    size = F.col("size")
    rate = _sampling_rate(size, F.col("target"), F.col("tilt"), max_copies)
    base_copies = {"priority": F.lit(-1.0), "words": F.floor(rate) * size}
    extra_copy = {"priority": _rounding_priority(rate, F.col("draw")), "words": size}
    words_by_priority = (
        tilts.attach(doc_sizes, _SOURCE_JOIN_KEYS, "draw")
        .select("key", "target", explode_variants([base_copies, extra_copy]))
        .filter(F.col("priority").isNotNull())
        .groupBy("key", "target", "priority")
        .agg(F.sum("words").alias("words"))
    )
    running_totals = with_running_total(
        words_by_priority, "words", ["priority"], "so_far", ["key"]
    )
    within_target = running_totals.filter(
        F.col("so_far") - F.col("words") / 2 <= F.col("target")
    )
    return within_target.groupBy("key").agg(F.max("priority").alias("cutoff"))


def _sampling_rate(
    size: Column, target: Column, tilt: Column, max_copies: int
) -> Column:
    capped_rate = F.least(F.exp(tilt * size), F.lit(float(max_copies)))
    return F.when((size > 0) & (target > 0), capped_rate).otherwise(0.0)


def _rounding_priority(rate: Column, draw: Column) -> Column:
    """Return the Pareto sampling priority for rounding up, or null if the rate is an integer.

    Taking the smallest values selects each document with probability close to the fractional part
    of its rate (Rosén, "On sampling with probability proportional to size", 1997).
    """
    fraction = rate - F.floor(rate)
    return F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)
