"""Team ratings computed from match results alone.

Matches are first aggregated to one row per pair of teams, so the cost of an iteration does not
depend on how often two teams met. The ratings stay in a distributed table throughout.
"""

import logging
import math
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.matches import (
    goal_difference,
    home_advantage,
    match_year,
    time_decay_weight,
)
from matchcast.functions.rows import explode_variants
from matchcast.operators.graph import TeamGraph
from matchcast.operators.joins import Lookup, Salting
from matchcast.operators.team_stats import unpivot_by_side, is_draw, is_win
from matchcast.sources.scratch import IterationCheckpointer, materialize

logger = logging.getLogger(__name__)

AVERAGE_RATING = 100.0
RATING_ACCURACY = 5e-4
MAX_SOLVER_STEPS = 5_000

STRENGTH_SWEEPS = 20

ELO_START = 1500.0
ELO_SCALE = 400.0
ELO_GAIN_PER_MATCH = 20.0
ELO_GAIN_PER_YEAR = 400.0

_SWEEPS_PER_CHECKPOINT = 4

_BY_TEAM = {"team": "team"}
_BY_OPPONENT = {"team": "opponent"}

# Home advantage is solved for as an extra node. The prefix prevents collisions with team names.
_TEAM_PREFIX = "team:"
_HOME_EDGE = "home edge"


def fit_margin_ratings(played: DataFrame, as_of: date) -> DataFrame:
    """Fit ratings whose differences, plus a global home advantage, best explain recent goal margins.

    This is weighted ridge regression, with a unit penalty on the home advantage and on each
    rating's distance from 100.
    """
    with TeamGraph(_normal_equations(played, as_of)) as system:
        solution = _solve_conjugate_gradient(system)
    return solution.filter(F.col("name").startswith(_TEAM_PREFIX)).select(
        F.substr("name", F.lit(len(_TEAM_PREFIX) + 1)).alias("team"),
        "matches",
        (AVERAGE_RATING + F.col("value")).alias("rating"),
    )


def fit_attack_defence_ratings(
    played: DataFrame, num_sweeps: int = STRENGTH_SWEEPS
) -> DataFrame:
    """Fit multiplicative attack and defence strengths by alternating updates."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("matches", "goals_for", "goals_against")
    ]
    sides = unpivot_by_side(played, F.lit(1).alias("matches"))
    with TeamGraph(
        sides.groupBy("team", "opponent").agg(*sum_exprs), 2 * num_sweeps
    ) as graph:
        mean_goals = (
            graph.teams.agg(F.sum("goals_for") / F.sum("matches")).first()[0] or 0.0
        )
        expected_goals = mean_goals * F.sum(F.col("matches") * F.col("strength"))
        new_attack, new_defence = (
            ((1 + F.sum(goals_col)) / (1 + expected_goals)).alias("strength")
            for goals_col in ("goals_for", "goals_against")
        )
        attack = defence = graph.teams.select("team", F.lit(1.0).alias("strength"))
        for sweep in range(1, num_sweeps + 1):
            attack = graph.gather(defence, new_attack)
            if sweep % _SWEEPS_PER_CHECKPOINT == 0 or sweep == num_sweeps:
                attack = materialize(attack)
            defence = graph.gather(attack, new_defence)
        defence = materialize(defence)

    return (
        graph.teams.join(attack.withColumnRenamed("strength", "attack"), "team")
        .join(defence.withColumnRenamed("strength", "defence"), "team")
        .select(F.col("name").alias("team"), "matches", "attack", "defence")
    )


def elo_by_year(played: DataFrame) -> DataFrame:
    """Return each team's Elo rating at the end of every year in which it played.

    All matches in a year use the ratings from the start of that year, so each year is one update
    that reads only its own partition of the pairings. A pairing is stored from one team's
    perspective only, since the opponent's residual (actual minus expected points) is its negation.
    """
    points = F.when(is_win(), 1.0).when(is_draw(), 0.5).otherwise(0.0)
    pairings = materialize(
        unpivot_by_side(played, match_year())
        .filter(F.col("team") < F.col("opponent"))
        .groupBy("year", "team", "opponent")
        .agg(F.count("*").alias("matches"), F.sum(points).alias("points"))
        .repartitionByRange("year", "team", "opponent"),
        partition_by="year",
    ).withColumn("pairing", F.hash("team", "opponent"))
    empty_df = pairings.limit(0).select(
        "team", "year", "matches", F.lit(ELO_START).alias("rating")
    )
    history = [empty_df]
    ratings = Lookup(empty_df, fits_broadcast=True)
    salting = None
    years = sorted(pairings.select("year").distinct().collect())
    for (year,) in years:
        if not ratings.fits_broadcast:
            salting = salting or Salting(pairings, _BY_TEAM, "pairing", [_BY_OPPONENT])
            ratings = replace(ratings, salting=salting)
        updated_ratings = _elo_step(ratings, pairings.filter(F.col("year") == year))
        ratings = Lookup.of(updated_ratings).in_loop(len(years))
        active_teams = ratings.table.filter(F.col("matches").isNotNull())
        history.append(active_teams.withColumn("year", F.lit(year)))
    return reduce(DataFrame.unionByName, history)


def _elo_step(ratings: Lookup, pairings: DataFrame) -> DataFrame:
    """Apply one year's Elo update to all teams. `matches` is null for teams that did not play."""
    prior_ratings = ratings.select("team", "rating")
    rated = prior_ratings.attach(pairings, _BY_TEAM, "pairing")
    rated = prior_ratings.renamed({"rating": "opposing"}).attach(
        rated, _BY_OPPONENT, "pairing"
    )
    rated = rated.fillna(ELO_START, ["rating", "opposing"])
    expected_score = 1 / (
        1 + F.pow(10.0, (F.col("opposing") - F.col("rating")) / ELO_SCALE)
    )
    residual = F.col("points") - F.col("matches") * expected_score
    sides = [
        {"team": F.col("team"), "rating": F.col("rating"), "surprise": residual},
        {"team": F.col("opponent"), "rating": F.col("opposing"), "surprise": -residual},
    ]
    k_factor = F.least(F.lit(ELO_GAIN_PER_MATCH), ELO_GAIN_PER_YEAR / F.sum("matches"))
    return (
        rated.select("matches", explode_variants(sides))
        .unionByName(prior_ratings.table, allowMissingColumns=True)
        .groupBy("team")
        .agg(
            F.sum("matches").alias("matches"),
            (F.max("rating") + F.zeroifnull(k_factor * F.sum("surprise"))).alias(
                "rating"
            ),
        )
    )


def _normal_equations(played: DataFrame, as_of: date) -> DataFrame:
    """Build the normal equations as a sparse symmetric system, one row per pair of linked unknowns.

    `coupling` is the off-diagonal entry. Summed per `team`, `diagonal` and `target` give that
    unknown's diagonal entry (without the penalty) and its right-hand side.
    """
    home = F.col("home_team")
    away = F.col("away_team")
    # Take the margin relative to the team that sorts first, so each pair is aggregated only once.
    weight = time_decay_weight(as_of)
    margin = F.when(home < away, 1).otherwise(-1) * goal_difference()
    pairs = played.groupBy(
        F.least(home, away).alias("first"), F.greatest(home, away).alias("second")
    ).agg(
        F.count("*").alias("matches"),
        F.sum(weight).alias("weight"),
        F.sum(weight * margin).alias("margin"),
    )
    first, second = (
        F.concat(F.lit(_TEAM_PREFIX), team_col) for team_col in ("first", "second")
    )
    weight_col = F.col("weight")
    matches = F.col("matches")
    team_entries = _entries(
        (first, second, -weight_col, weight_col, F.col("margin"), matches),
        (second, first, -weight_col, weight_col, -F.col("margin"), matches),
    )

    is_home = F.col("side") == "home"
    home_weight = (weight * home_advantage()).alias("weight")
    venue_totals = (
        unpivot_by_side(played, home_weight, goal_difference().alias("margin"))
        .groupBy("team")
        .agg(
            F.sum(F.when(is_home, weight_col).otherwise(-weight_col)).alias("coupling"),
            F.sum(F.when(is_home, weight_col).otherwise(0.0)).alias("weight"),
            F.sum(F.when(is_home, weight_col * F.col("margin")).otherwise(0.0)).alias(
                "margin"
            ),
        )
    )
    team = F.concat(F.lit(_TEAM_PREFIX), "team")
    home_node = F.lit(_HOME_EDGE)
    zero = F.lit(0)
    home_advantage_entries = _entries(
        (team, home_node, F.col("coupling"), zero, zero, zero),
        (home_node, team, F.col("coupling"), weight_col, F.col("margin"), zero),
    )
    return pairs.select(team_entries).union(venue_totals.select(home_advantage_entries))


def _entries(*entries: tuple[Column, ...]) -> Column:
    names = ["team", "opponent", "coupling", "diagonal", "target", "matches"]
    return explode_variants(dict(zip(names, entry, strict=True)) for entry in entries)


def _solve_conjugate_gradient(system: TeamGraph) -> DataFrame:
    """Solve for each unknown's `value` using Jacobi-preconditioned conjugate gradients.

    The Chronopoulos and Gear (1989) variant needs one matrix-vector product per iteration and
    computes all its inner products in the same job. The ridge penalty keeps every eigenvalue at or
    above 1, so the residual norm bounds the error of every value.
    """
    residual = F.col("residual")
    precond_residual = residual / (F.col("diagonal") + 1)
    # Matrix times preconditioned residual: the diagonal term is the residual, `pull` is the rest.
    precond_matvec = residual + F.col("pull")
    off_diagonal_sum = F.sum(F.col("coupling") * F.col("guess")).alias("pull")
    metric_exprs = {
        "error": F.sqrt(F.zeroifnull(F.sum(residual * residual))),
        "fit": F.sum(precond_residual * residual),
        "curvature": F.sum(precond_residual * precond_matvec),
    }

    initial_values = dict.fromkeys(["value", "direction", "effect"], F.lit(0.0))
    state = system.teams.withColumnRenamed("target", "residual").withColumns(
        initial_values
    )
    gamma = math.inf
    alpha = 1.0
    checkpointer = IterationCheckpointer()
    for _ in range(MAX_SOLVER_STEPS):
        off_diagonal_df = system.gather(
            state.select("team", precond_residual.alias("guess")), off_diagonal_sum
        )
        state, metrics = checkpointer.store(
            state.join(off_diagonal_df.hint("shuffle_hash"), "team"), **metric_exprs
        )
        logger.info("ratings are within %.6f of their optimum", metrics["error"])
        if metrics["error"] <= RATING_ACCURACY:
            return state
        beta = metrics["fit"] / gamma
        gamma = metrics["fit"]
        alpha = gamma / (metrics["curvature"] - beta * gamma / alpha)
        direction = precond_residual + beta * F.col("direction")
        direction_matvec = precond_matvec + beta * F.col("effect")
        updates = {
            "direction": direction,
            "effect": direction_matvec,
            "value": F.col("value") + alpha * direction,
            "residual": residual - alpha * direction_matvec,
        }
        state = state.withColumns(updates).drop("pull")
    raise RuntimeError(f"the ratings did not settle within {MAX_SOLVER_STEPS} steps")
