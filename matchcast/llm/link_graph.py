"""Trust and distrust propagation over the host link graph using personalised PageRank.

Trust propagates along links from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen, 2004).
Distrust propagates in reverse, to hosts that link to blocked ones (Krishnan and Raj, 2006).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.functions.rows import explode_variants
from matchcast.operators.joins import Lookup, Salting
from matchcast.sources.scratch import materialize, materialize_measured

SIGNALS = ("trust", "distrust")

_SENDER_JOIN_KEYS = {"signal": "signal", "host": "host"}


@dataclass(frozen=True)
class PropagationSettings:
    """PageRank damping factor and convergence tolerance.

    Each host forwards the fraction `damping` of its incoming mass. Iteration stops once no host has
    more than `tolerance` to forward.
    """

    damping: float = 0.85
    tolerance: float = 1e-4

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise InputError(
                "damping must be from 0 to under 1, and the tolerance above 0"
            )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute `trust` and `distrust` scores for every `host` reached by either signal.

    `links` has columns `host` and `target`. Links are deduplicated, and self-loops and links with a
    null endpoint are dropped. `seeds` has `host` and its initial `trust` and `distrust` mass; nulls
    count as zero and duplicate hosts are summed. Mass is not normalised, so scores are comparable
    across crawls of any size. A dangling host keeps its own share and forwards nothing.
    """
    edges = _weighted_edges(links)
    salting = Salting(edges, _SENDER_JOIN_KEYS, "target")
    salted_edges = salting.salt(edges)
    seed_variants = (
        {"signal": F.lit(name), "mass": F.col(name).cast("double")} for name in SIGNALS
    )
    masses = seeds.select("host", explode_variants(seed_variants))
    masses = masses.filter((F.col("mass") > 0) & F.col("host").isNotNull())

    # Each iteration propagates only the mass received in the previous one. Scores sum these deltas.
    deltas = []
    while True:
        incoming = masses.groupBy("signal", "host").agg(F.sum("mass").alias("mass"))
        delta, metrics = materialize_measured(incoming, largest=F.max("mass"))
        deltas.append(delta)
        if settings.damping * (metrics["largest"] or 0) <= settings.tolerance:
            break
        masses = salting.join(salted_edges, delta, "inner").select(
            "signal",
            F.col("target").alias("host"),
            (settings.damping * F.col("mass") / F.col("degree")).alias("mass"),
        )

    retained_mass = (1 - settings.damping) * F.col("mass")
    scores = [
        F.sum(F.when(F.col("signal") == name, retained_mass).otherwise(0.0)).alias(name)
        for name in SIGNALS
    ]
    return reduce(DataFrame.unionByName, deltas).groupBy("host").agg(*scores)


def _weighted_edges(links: DataFrame) -> DataFrame:
    """Return one directed edge per distinct link and signal, with the source's out-`degree`."""
    host, target = F.col("host"), F.col("target")
    distinct_links = links.select(host, target).filter(host != target).distinct()
    edges = materialize(distinct_links).select(
        explode_variants(
            [
                {"signal": F.lit("trust"), "host": host, "target": target},
                {"signal": F.lit("distrust"), "host": target, "target": host},
            ]
        )
    )
    out_degrees = edges.groupBy("signal", "host").agg(F.count("*").alias("degree"))
    return materialize(
        Lookup.of(out_degrees).attach(edges, _SENDER_JOIN_KEYS, "target")
    )
