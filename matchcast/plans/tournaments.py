"""Tournament forecasts for each confederation's top 24 teams, using the saved networks."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.models.networks import load_networks, score_networks
from matchcast.models.tournament import ROUNDS, NUM_TEAMS, simulate_round_counts
from matchcast.operators import features, ranks
from matchcast.operators.ordering import get_top_n_per_key
from matchcast.operators.predictions import PREDICTED_SCORES, RAW_GOALS
from matchcast.session import get_shuffle_partitions
from matchcast.settings import DEFAULT_AS_OF, SEED, SIDES
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.outputs import Outputs
from matchcast.sources.scratch import materialize

PLAYS = 10_000

_PLAYS_PER_BATCH = 1_000


def possible_pairings_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict every pairing among each confederation's top 24 teams, ahead of a knockout draw.

    The top 24 are selected before pairing, so each confederation produces at most 552 rows.
    """
    predictions = _score_pairings(Inputs(spark, source), as_of, model_dir)
    return predictions.select(
        "confederation", "home_team", "away_team", *RAW_GOALS, *PREDICTED_SCORES
    )


def tournament_title_odds(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
    plays: int = PLAYS,
) -> DataFrame:
    """Write `title_odds`: each team's probability of reaching each knockout round and of winning.

    Runs `plays` Monte Carlo simulations for every confederation with at least 24 ranked teams.
    Seeds six apart share a group. The top two in each group and the four best third-placed teams
    advance. A team's goals are Poisson distributed with the mean of its home and away predictions,
    and drawn knockout matches are decided by a coin flip. Each batch of simulations has a fixed
    random seed, so results are exactly reproducible on any cluster.
    """
    pairings = materialize(_score_pairings(Inputs(spark, source), as_of, model_dir))
    sorted_pairings = F.sort_array(
        F.collect_list(F.struct("home_seed", "away_seed", *RAW_GOALS))
    )
    simulation_batches = (
        pairings.groupBy("confederation")
        .agg(*[sorted_pairings[name].alias(name) for name in RAW_GOALS])
        .filter(F.size("raw_home") == NUM_TEAMS * (NUM_TEAMS - 1))
        .withColumn(
            "first",
            F.explode(F.sequence(*map(F.lit, (0, plays - 1, _PLAYS_PER_BATCH)))),
        )
        .withColumn("plays", F.least(plays - F.col("first"), F.lit(_PLAYS_PER_BATCH)))
        .withColumn("draw", F.xxhash64(F.lit(SEED), "confederation", "first"))
        .repartition(get_shuffle_partitions(spark), "draw")
    )

    def simulate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for params in (
            row for record_batch in record_batches for row in record_batch.to_pylist()
        ):
            home_goals, away_goals = np.zeros((2, NUM_TEAMS, NUM_TEAMS))
            off_diagonal = ~np.eye(NUM_TEAMS, dtype=bool)
            home_goals[off_diagonal], away_goals[off_diagonal] = (
                params["raw_home"],
                params["raw_away"],
            )
            expected_goals = np.maximum((home_goals + away_goals.T) / 2, 0)
            rng = np.random.default_rng(params["draw"] % 2**64)
            key_arrays = [
                [params["confederation"]] * NUM_TEAMS,
                np.arange(1, NUM_TEAMS + 1, dtype=np.int32),
            ]
            round_counts = simulate_round_counts(expected_goals, params["plays"], rng)
            yield pa.record_batch(
                [*key_arrays, *round_counts], ["confederation", "seed", *ROUNDS]
            )

    counts_schema = ", ".join(f"{name} long" for name in ROUNDS)
    probabilities = (
        simulation_batches.mapInArrow(
            simulate_partition, f"confederation string, seed int, {counts_schema}"
        )
        .groupBy("confederation", "seed")
        .agg(*[(F.sum(name) / plays).alias(f"p_{name}") for name in ROUNDS])
    )
    entrants = pairings.selectExpr(
        "confederation", "home_team AS team", "home_seed AS seed"
    )
    odds = entrants.distinct().join(probabilities, ["confederation", "seed"])
    columns = [*entrants.columns, *(f"p_{name}" for name in ROUNDS)]
    return Outputs(spark, output_dir).write("title_odds", odds.select(columns))


def _score_pairings(inputs: Inputs, as_of: date, model_dir: str | None) -> DataFrame:
    """Return seeds and predicted goals for each ordered pair of a confederation's top teams."""
    networks = load_networks(inputs.networks(model_dir))
    rankings = inputs.rankings(confederation="string")
    ranked_teams = ranks.get_rankings_as_of(rankings, as_of).dropna(
        subset=["rank", "confederation"]
    )
    pairings = (
        get_top_n_per_key(
            ranked_teams, ["confederation"], ["rank", "ranking_id"], NUM_TEAMS
        )
        .groupBy("confederation")
        .agg(F.collect_list(F.struct("country_full", "rank", "place")).alias("field"))
    )
    for side in SIDES:
        entrant = F.inline("field").alias(
            f"{side}_team", f"{side}_team_rank", f"{side}_seed"
        )
        pairings = pairings.select("*", entrant)
    pairings = pairings.filter(F.col("home_team") != F.col("away_team")).drop("field")
    return score_networks(networks, features.with_fixture_inputs(pairings))
