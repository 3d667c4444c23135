"""Saving, loading and scoring pairs of networks, one network per side.

A model table has one row per hidden unit, with weights for unscaled inputs. A unit whose input
weights are all zero is constant and stores the intercept. The highest `model_version` is the latest.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.functions.rows import explode_variants
from matchcast.models.perceptron import NUM_INPUTS, Network
from matchcast.operators.features import NETWORK_INPUTS
from matchcast.operators.predictions import RAW_GOALS, with_predicted_scores
from matchcast.operators.summaries import create_small_table
from matchcast.settings import SIDES
from matchcast.sources import files
from matchcast.sources.inputs import read_parquet
from matchcast.sources.schemas import SAVED_NETWORKS

NetworkPair = Mapping[str, Network]

# Both networks are serialised with every scoring task, so their size is checked on load.
MAX_UNITS = 100_000

_UNIT_COLUMNS = [
    "w_home_rank",
    "w_away_rank",
    "w_days_since",
    "w_home_advantage",
    "bias",
    "w_out",
]


def predict_raw_goals(networks: NetworkPair) -> Column:
    """Return a struct of `raw_home` and `raw_away` for rows with all four network inputs.

    The prediction is null for a side that has no network.
    """

    @F.pandas_udf("raw_home double, raw_away double")
    def network_goals(inputs: pd.DataFrame) -> pd.DataFrame:
        features = inputs.to_numpy(dtype=np.float64)
        goals = {
            f"raw_{side}": network.predict(features)
            for side, network in networks.items()
        }
        return pd.DataFrame(goals, index=inputs.index).reindex(columns=RAW_GOALS)

    return network_goals(F.struct(*NETWORK_INPUTS))


def score_networks(networks: NetworkPair, df: DataFrame) -> DataFrame:
    """Add raw goals and predicted scores to rows with all four network inputs."""
    scored_df = df.withColumn("_goals", predict_raw_goals(networks)).select(
        *df.columns, "_goals.*"
    )
    return with_predicted_scores(scored_df)


def score_all_versions(model_df: DataFrame, df: DataFrame) -> DataFrame:
    """Score `df` in a single pass, returning one row per input row and `model_version`."""
    variants = [
        {
            "model_version": F.lit(version),
            "_goals": predict_raw_goals(_networks_for_version(model_df, version)),
        }
        for version in list_saved_versions(model_df)
    ]
    scored_df = df.select("*", explode_variants(variants))
    return with_predicted_scores(
        scored_df.select(*df.columns, "model_version", "_goals.*")
    )


def networks_equal(left: NetworkPair, right: NetworkPair) -> bool:
    """Return whether two network pairs have the same sides and identical weights."""
    return left.keys() == right.keys() and all(
        np.array_equal(left[side].values, right[side].values) for side in left
    )


def list_saved_versions(model_df: DataFrame) -> list[int]:
    """Return the versions in a model table, oldest first."""
    versions = sorted(
        version for (version,) in model_df.select("model_version").distinct().collect()
    )
    if not versions:
        raise InputError("there are no saved networks")
    return versions


def load_networks(model_df: DataFrame, version: int | None = None) -> NetworkPair:
    """Load both networks of one version from a model table, defaulting to the latest version."""
    if version is None:
        version = list_saved_versions(model_df)[-1]
    networks = _networks_for_version(model_df, version)
    if missing_sides := [side for side in SIDES if side not in networks]:
        raise InputError(
            f"model version {version} has no {' or '.join(missing_sides)} network"
        )
    return networks


def save_networks(spark: SparkSession, networks: NetworkPair, path: str) -> int:
    """Append a network pair to the model table at `path` and return its new version number.

    Both networks are written to a single new file, so an interrupted run leaves the table unchanged.
    """
    version, next_unit_id = 1, 1
    if files.exists(spark, path):
        existing_df = read_parquet(spark, path, SAVED_NETWORKS)
        max_values = existing_df.agg(F.max("model_version"), F.max("unit_id")).first()
        version, next_unit_id = ((value or 0) + 1 for value in max_values)
    units = [
        (side, unit) for side in SIDES for unit in _to_units(networks[side]).tolist()
    ]
    rows = [
        (unit_id, version, side, *unit)
        for unit_id, (side, unit) in enumerate(units, next_unit_id)
    ]
    create_small_table(spark, rows, SAVED_NETWORKS.ddl).coalesce(1).write.parquet(
        path, mode="append"
    )
    return version


def copy_missing_versions(model_df: DataFrame, path: str) -> None:
    """Append the versions in `model_df` that are missing from the model table at `path`."""
    spark = model_df.sparkSession
    if files.exists(spark, path):
        versions_df = (
            read_parquet(spark, path, SAVED_NETWORKS).select("model_version").distinct()
        )
        model_df = model_df.join(versions_df, "model_version", "left_anti").select(
            model_df.columns
        )
        if model_df.isEmpty():
            return
    model_df.coalesce(1).write.parquet(path, mode="append")


def _networks_for_version(model_df: DataFrame, version: int) -> NetworkPair:
    units_df = model_df.where(F.col("model_version") == version).orderBy("unit_id")
    rows = units_df.select("side", *_UNIT_COLUMNS).take(MAX_UNITS + 1)
    if len(rows) > MAX_UNITS:
        raise InputError(f"model version {version} has more than {MAX_UNITS} units")
    units_by_side = {
        side: [row[1:] for row in rows if row.side == side] for side in SIDES
    }
    return {
        side: _from_units(np.array(units))
        for side, units in units_by_side.items()
        if units
    }


def _from_units(units: np.ndarray) -> Network:
    weights = units[:, :NUM_INPUTS]
    biases = units[:, NUM_INPUTS]
    output_weights = units[:, NUM_INPUTS + 1]
    has_inputs = weights.any(axis=1)
    intercept = output_weights[~has_inputs] @ np.maximum(biases[~has_inputs], 0.0)
    return Network.of(
        weights[has_inputs], biases[has_inputs], output_weights[has_inputs], intercept
    )


def _to_units(network: Network) -> np.ndarray:
    weights, biases, output_weights, intercept = network.parts
    constant_unit = [*np.zeros(NUM_INPUTS), 1.0, intercept]
    return np.vstack(
        [np.column_stack([weights, biases, output_weights]), constant_unit]
    )
