"""Data-parallel training of the home and away networks.

MLlib has no perceptron regressor, so this uses model averaging (McMahan et al., "Communication-
efficient learning of deep networks from decentralized data", 2017). Matches are hash-partitioned
into shards of bounded size. In each pass, every shard evaluates the shared weights on its rows and
trains from them with mini-batch Adam, and Spark averages the results. Only those averages are
collected to the driver.

Shards and mini-batches depend only on the data and the seed, so training is deterministic across
task retries, resumed runs and clusters.
"""

import hashlib
import io
import json
import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.errors import InputError
from matchcast.models.networks import NetworkPair, networks_equal
from matchcast.models.perceptron import (
    MiniBatchTrainer,
    Network,
    init_random_network,
    add_bias_column,
)
from matchcast.operators.features import LABELS, NETWORK_INPUTS
from matchcast.settings import SEED, SIDES
from matchcast.sources import files

logger = logging.getLogger(__name__)

# Subdirectory of a job's output that holds the training checkpoints.
PROGRESS = "training_progress"

# Decimal sums are exact, so an average does not depend on the order in which tasks finish.
_EXACT = pa.decimal128(38, 18)

_MAX_SHARDS_PER_TASK = 16

# Number of networks that can be trained in lockstep while their weights still fit in the CPU cache.
_NETWORKS_IN_STEP = 16


@dataclass(frozen=True)
class NetworkSettings:
    """Training hyperparameters.

    A side stops early once its loss (half the MSE) has failed to improve by `tolerance` per epoch
    for `patience` consecutive epochs. Each shard holds up to roughly `shard_rows` rows and trains
    independently; the shards' weights are averaged and evaluated every `epochs_per_pass` epochs.
    No setting is adjusted for the number of rows or cores.
    """

    units: int = 100
    max_epochs: int = 1000
    learning_rate: float = 1e-3
    penalty: float = 1e-4
    batch_rows: int = 200
    tolerance: float = 1e-4
    patience: int = 10
    epochs_per_pass: int = 5
    shard_rows: int = 32_768
    seed: int = SEED


@dataclass
class SideTrainingState:
    """Training state of one side's network, with weights for standardised inputs."""

    state: np.ndarray
    best: np.ndarray
    epoch: int = 0
    stalled_epochs: int = 0
    finished: bool = False
    errors: list[tuple[int, float]] = field(default_factory=list)

    @property
    def first_error(self) -> float:
        """The MSE of the initial weights."""
        return self.errors[0][1]

    @property
    def best_error(self) -> float:
        """The lowest training MSE so far, achieved by the weights in `best`."""
        return min((error for _, error in self.errors), default=math.inf)

    def may_stall(self, settings: NetworkSettings) -> bool:
        """Return whether training will stop early unless the next evaluation improves the loss."""
        epochs_since_eval = self.epoch - self.errors[-1][0] if self.errors else 0
        return self.stalled_epochs + epochs_since_eval >= settings.patience

    def record(self, error: float, settings: NetworkSettings) -> None:
        """Record the MSE of the current weights and check the stopping criteria."""
        epochs = self.epoch - self.errors[-1][0] if self.errors else 0
        improvement = (self.best_error - error) / 2
        stalled = (
            0
            if improvement > settings.tolerance * epochs
            else self.stalled_epochs + epochs
        )
        if improvement > 0:
            self.best = self.state[0]
        self.errors.append((self.epoch, error))
        self.stalled_epochs = stalled
        self.finished = (
            self.epoch >= settings.max_epochs or stalled >= settings.patience
        )


@dataclass(frozen=True)
class Profile:
    """Row count, content hash and per-column mean and variance of the training data."""

    rows: int
    content_hash: int
    means: dict[str, float]
    variances: dict[str, float]

    @classmethod
    def of(cls, training: DataFrame) -> "Profile":
        """Profile the data in one pass. All columns hold integers, so the sums are exact."""
        columns = [*NETWORK_INPUTS, *LABELS]
        long_cols = [F.col(name).cast("long") for name in columns]
        row_count, content_hash, sums, sums_of_squares = training.agg(
            F.count("*"),
            F.bit_xor(F.xxhash64("match_id", *columns)),
            F.array(*[F.sum(value) for value in long_cols]),
            F.array(
                *[F.sum((value * value).cast("decimal(38, 0)")) for value in long_cols]
            ),
        ).first()
        if not row_count:
            raise InputError("there are no matches to train the networks on")
        means, variances = {}, {}
        for name, total, sum_of_squares in zip(
            columns, sums, sums_of_squares, strict=True
        ):
            means[name] = total / row_count
            variances[name] = (
                int(sum_of_squares) * row_count - total**2
            ) / row_count**2
        return cls(row_count, content_hash, means, variances)

    @property
    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """The means and standard deviations used to standardise the network inputs."""
        means = [self.means[name] for name in NETWORK_INPUTS]
        stddevs = [math.sqrt(self.variances[name]) or 1.0 for name in NETWORK_INPUTS]
        return np.array(means), np.array(stddevs)


@dataclass(frozen=True)
class TrainingResult:
    """The result of `fit_networks`."""

    profile: Profile
    sides: dict[str, SideTrainingState]

    @property
    def networks(self) -> NetworkPair:
        """Each side's best network, converted to accept unscaled inputs."""
        means, stddevs = self.profile.scaling
        return {
            side: Network(progress.best).reading(-means / stddevs, 1 / stddevs)
            for side, progress in self.sides.items()
        }


@dataclass(frozen=True)
class ShardedRows:
    """Training data, profiled and packed into shards of up to roughly `shard_rows` rows."""

    profile: Profile
    shards: DataFrame
    shard_rows: int


@contextmanager
def sharded(
    training: DataFrame | ShardedRows, settings: NetworkSettings
) -> Iterator[ShardedRows]:
    """Shard the data once for reuse across fits, caching it until the outermost context exits."""
    if isinstance(training, ShardedRows):
        if training.shard_rows != settings.shard_rows:
            raise ValueError(
                f"the rows were packed with shard_rows={training.shard_rows}"
            )
        yield training
        return
    profile = Profile.of(training)
    shards = _packed_shards(
        training, math.ceil(profile.rows / settings.shard_rows)
    ).persist()
    try:
        yield ShardedRows(profile, shards, settings.shard_rows)
    finally:
        shards.unpersist()


def fit_networks(
    training: DataFrame | ShardedRows,
    settings: NetworkSettings = NetworkSettings(),
    *,
    start_from: NetworkPair | None = None,
    progress_dir: str | None = None,
    pause_at_epoch: float = math.inf,
) -> TrainingResult:
    """Fit the home and away networks on the same training data.

    The data must contain `match_id`, the network inputs and both scores. If `progress_dir` is set,
    a checkpoint is written after every pass, and a later call with the same data, settings and
    initial weights resumes from the latest one. `pause_at_epoch` ends this call early.
    """
    with sharded(training, settings) as dataset:
        profile, shards = dataset.profile, dataset.shards
        side_states = _init_training_states(profile, settings, start_from)
        checkpoint_log = None
        if progress_dir:
            run_dir = files.join_path(
                progress_dir, _digest([profile, settings]), _digest(side_states)
            )
            checkpoint_log = _CheckpointLog(shards.sparkSession, run_dir)
            side_states = checkpoint_log.last_saved() or side_states

        while active := {
            side: progress
            for side, progress in side_states.items()
            if not progress.finished
        }:
            epoch = max(progress.epoch for progress in active.values())
            if epoch >= pause_at_epoch:
                break
            next_epoch = min(epoch + settings.epochs_per_pass, settings.max_epochs)
            _run_training_pass(
                shards, profile, settings, active, range(epoch, next_epoch)
            )
            if checkpoint_log:
                checkpoint_log.save(side_states)
    return TrainingResult(profile, side_states)


def find_completed_training(
    training: DataFrame,
    settings: NetworkSettings,
    outcome: NetworkPair,
    progress_dir: str,
) -> TrainingResult | None:
    """Return the completed run on this data and settings that produced `outcome`, if any."""
    spark = training.sparkSession
    profile = Profile.of(training)
    folder = files.join_path(progress_dir, _digest([profile, settings]))
    for run_name in files.list_names(spark, folder):
        side_states = _CheckpointLog(
            spark, files.join_path(folder, run_name)
        ).last_saved()
        if side_states and all(progress.finished for progress in side_states.values()):
            result = TrainingResult(profile, side_states)
            if networks_equal(result.networks, outcome):
                return result
    return None


def _init_training_states(
    profile: Profile, settings: NetworkSettings, start_from: NetworkPair | None
) -> dict[str, SideTrainingState]:
    rng = np.random.default_rng(settings.seed)
    side_states = {}
    for side in SIDES:
        if start_from:
            weights = start_from[side].reading(*profile.scaling).values
        else:
            weights = init_random_network(
                settings.units, profile.means[f"{side}_score"], rng
            ).values
        zero_moment = np.zeros_like(weights)
        side_states[side] = SideTrainingState(
            state=np.stack([weights, zero_moment, zero_moment]), best=weights
        )
    return side_states


def _packed_shards(training: DataFrame, shard_count: int) -> DataFrame:
    """Return one row per shard, whose `matrix` holds the inputs and scores sorted by `match_id`.

    Each pass then sends a task a few serialised matrices instead of converting every row again.
    The matrices are column-major, matching how they are scaled and shuffled. The assignment of
    shards to tasks does not affect the result.
    """
    columns = [*NETWORK_INPUTS, *LABELS]

    def serialise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in (shard for batch in batches for shard in batch["matches"]):
            ids, *values = map(np.asarray, matches.values.flatten())
            sorted_values = np.stack(values).take(ids.argsort(stable=True), axis=1)
            np.save(buffer := io.BytesIO(), sorted_values.T)
            yield pa.record_batch({"matrix": [buffer.getvalue()]})

    num_cores = training.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        shard_count,
        num_cores * math.ceil(shard_count / (num_cores * _MAX_SHARDS_PER_TASK)),
    )
    shard = (
        F.pmod(F.xxhash64("match_id"), F.lit(shard_count)).cast("int").alias("shard")
    )
    # Build the struct before the shuffle so it is collected as one byte block, not per-field objects.
    match = F.struct("match_id", *columns).alias("match")
    partitioned_df = training.select(shard, match).repartitionById(
        num_partitions, "shard"
    )
    # Sending Python one list per shard costs less than half as much as sending one row per match.
    match_list = F.collect_list("match").alias("matches")
    return (
        partitioned_df.groupBy("shard")
        .agg(match_list)
        .mapInArrow(serialise_shards, "matrix binary")
    )


def _run_training_pass(
    shards: DataFrame,
    profile: Profile,
    settings: NetworkSettings,
    side_states: dict[str, SideTrainingState],
    epochs: range,
) -> None:
    """Evaluate each side and train the unfinished ones for `epochs`.

    A single pass does both, except that a side that may stop early is evaluated first, to avoid
    training that would be discarded.
    """
    states = {side: progress.state for side, progress in side_states.items()}
    eval_only = {
        side for side, progress in side_states.items() if progress.may_stall(settings)
    }
    results = _run_pass(shards, profile, settings, states, eval_only, epochs)
    for side, (error, _) in results.items():
        logger.info(
            "%s network, epoch %d: training mse %.6f", side, epochs.start, error
        )
        side_states[side].record(error, settings)
    if pending_states := {
        side: states[side] for side in eval_only if not side_states[side].finished
    }:
        results |= _run_pass(shards, profile, settings, pending_states, set(), epochs)
    for side, (_, state) in results.items():
        if not side_states[side].finished:
            side_states[side].state, side_states[side].epoch = state, epochs.stop


def _run_pass(
    shards: DataFrame,
    profile: Profile,
    settings: NetworkSettings,
    states: dict[str, np.ndarray],
    only_measured: set[str],
    epochs: range,
) -> dict[str, tuple[float, np.ndarray]]:
    """Return each side's MSE before training and its averaged state after `epochs`."""
    means, stddevs = profile.scaling
    total_rows = profile.rows
    label_index = {side: index for index, side in enumerate(SIDES, len(NETWORK_INPUTS))}
    # Saved networks may differ in unit count, and only those of equal size can train in lockstep.
    sides_by_size: dict[int, list[str]] = {}
    for side, state in states.items():
        if side not in only_measured:
            sides_by_size.setdefault(state.size, []).append(side)
    trainer = MiniBatchTrainer(
        epochs,
        settings.batch_rows,
        settings.learning_rate,
        settings.penalty,
        settings.seed,
    )

    def to_weighted_batch(
        shard: np.ndarray, side: str, error: float, state: np.ndarray
    ) -> pa.RecordBatch:
        values = pa.array(np.append(error, state) * (len(shard) / total_rows)).cast(
            _EXACT
        )
        slots = np.arange(len(values))
        return pa.record_batch(
            {"side": [side] * len(slots), "slot": slots, "share": values}
        )

    def train_shard_group(group: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        scaled = [
            add_bias_column((shard[:, : len(NETWORK_INPUTS)] - means) / stddevs)
            for shard in group
        ]
        group_states = [dict(states) for _ in group]
        for sides in sides_by_size.values():
            labels = [
                shard[:, [label_index[side] for side in sides]] for shard in group
            ]
            examples = list(map(np.hstack, zip(scaled, labels, strict=True)))
            trained = trainer.train(
                np.stack([states[side] for side in sides]), examples
            )
            for shard_states, new_states in zip(group_states, trained, strict=True):
                shard_states.update(zip(sides, new_states, strict=True))
        for shard, inputs, shard_states in zip(
            group, scaled, group_states, strict=True
        ):
            for side, state in states.items():
                error = Network(state[0]).mean_squared_error(
                    inputs, shard[:, label_index[side]]
                )
                yield to_weighted_batch(shard, side, error, shard_states[side])

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_groups: dict[tuple[int, int], list[np.ndarray]] = {}
        for serialised in (matrix for batch in batches for matrix in batch["matrix"]):
            shard = np.load(io.BytesIO(serialised.as_py()))
            batch_layout = trainer.batching(shard)
            pending_groups.setdefault(batch_layout, []).append(shard)
            if len(pending_groups[batch_layout]) * len(states) >= _NETWORKS_IN_STEP:
                yield from train_shard_group(pending_groups.pop(batch_layout))
        for group in pending_groups.values():
            yield from train_shard_group(group)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_results := list(train_shards(batches)):
            grouped = pa.Table.from_batches(shard_results).group_by(
                ["side", "slot"], use_threads=False
            )
            yield from grouped.aggregate([("share", "sum")]).to_batches()

    decimal_type = f"decimal({_EXACT.precision}, {_EXACT.scale})"
    averages = sorted(
        shards.mapInArrow(
            train_partition, f"side string, slot long, share_sum {decimal_type}"
        )
        .groupBy("side", "slot")
        .agg(F.sum("share_sum").cast("double").alias("value"))
        .collect()
    )
    results = {}
    for side, state in states.items():
        error, *values = (row.value for row in averages if row.side == side)
        results[side] = error, np.reshape(values, state.shape)
    return results


class _CheckpointLog:
    """One small JSON checkpoint per pass, in a folder keyed by data, settings and initial state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        names = files.list_names(spark, self._folder)
        self._saves = [name for name in names if name.endswith(".json")]

    def last_saved(self) -> dict[str, SideTrainingState] | None:
        if not self._saves:
            return None
        checkpoint = json.loads(
            files.read_text(self._spark, files.join_path(self._folder, self._saves[-1]))
        )
        for progress in checkpoint.values():
            progress.update(
                state=np.array(progress["state"]), best=np.array(progress["best"])
            )
        return {
            side: SideTrainingState(**progress) for side, progress in checkpoint.items()
        }

    def save(self, side_states: dict[str, SideTrainingState]) -> None:
        name = f"pass-{len(self._saves):06d}.json"
        files.write_text(
            self._spark, files.join_path(self._folder, name), _to_json(side_states)
        )
        self._saves.append(name)


def _digest(value) -> str:
    return hashlib.sha256(_to_json(value).encode()).hexdigest()[:16]


def _to_json(value) -> str:
    def to_serialisable(obj):
        return obj.tolist() if isinstance(obj, np.ndarray) else asdict(obj)

    return json.dumps(value, default=to_serialisable)
