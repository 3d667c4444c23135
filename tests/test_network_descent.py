"""Tests that vectorized training of several networks matches training each one independently."""

import math
import tracemalloc

import numpy as np
import pytest

from matchcast.models.network_training import NetworkSettings, fit_networks
from matchcast.models.perceptron import (
    MiniBatchTrainer,
    Network,
    adam_step,
    init_random_network,
    add_bias_column,
)

DESCENT_CONFIG = MiniBatchTrainer(
    range(2, 4), batch_rows=20, learning_rate=0.01, penalty=0.1, seed=3
)


def train_locally(state, inputs, labels):
    state = state.copy()
    steps_per_epoch = math.ceil(len(labels) / DESCENT_CONFIG.batch_rows)
    for epoch in DESCENT_CONFIG.epochs:
        indices = np.random.default_rng([DESCENT_CONFIG.seed, epoch]).permutation(
            len(labels)
        )
        for step, batch in enumerate(
            np.array_split(indices, steps_per_epoch), epoch * steps_per_epoch + 1
        ):
            gradient = Network(state[0]).gradient(
                inputs[batch], labels[batch], DESCENT_CONFIG.penalty
            )
            adam_step(state, gradient, step, DESCENT_CONFIG.learning_rate)
    return state


@pytest.mark.parametrize("sizes", [(81, 93, 100), (7, 7), (1, 1)])
def test_vectorized_training_keeps_shards_and_sides_independent(sizes):
    rng = np.random.default_rng(0)
    states = np.zeros((2, 3, 55))
    states[:, 0] = [init_random_network(9, 0.5, rng).values for _ in states]
    shards = [
        np.hstack([add_bias_column(rng.normal(size=(n, 4))), rng.random((n, 2))])
        for n in sizes
    ]
    for shard, trained_states in zip(
        shards, DESCENT_CONFIG.train(states, shards), strict=True
    ):
        assert np.array_equal(trained_states, DESCENT_CONFIG.train(states, [shard])[0])
        for state, labels, trained_state in zip(
            states, shard[:, 5:].T, trained_states, strict=True
        ):
            assert trained_state == pytest.approx(
                train_locally(state, shard[:, :4], labels), abs=1e-12
            )


def test_adam_step_with_buffer_gives_same_result_without_temporary_arrays():
    state, (gradient, buffer) = np.split(
        np.random.default_rng(0).random((5, 50_000)), [3]
    )
    adam_step(expected := state.copy(), gradient, 3, 0.01)
    tracemalloc.start()
    try:
        adam_step(state, gradient, 3, 0.01, buffer)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(state, expected) and peak_bytes < gradient.nbytes


def test_vectorized_training_reuses_hidden_layer_buffer():
    rng = np.random.default_rng(0)
    num_units = 100
    num_rows = 1_000
    states = np.zeros((2, 3, 6 * num_units + 1))
    states[:, 0] = [init_random_network(num_units, 0.5, rng).values for _ in states]
    shards = [
        np.hstack([add_bias_column(x[:, :4]), x[:, 4:]])
        for x in rng.normal(size=(8, num_rows, 6))
    ]
    tracemalloc.start()
    try:
        DESCENT_CONFIG._replace(batch_rows=num_rows).train(states, shards)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    separate_buffers_bytes = (
        len(states) * len(shards) * num_units * num_rows * states.itemsize
    )
    assert peak_bytes < separate_buffers_bytes / 2


def test_gradient_matches_reference_backpropagation():
    rng = np.random.default_rng(0)
    network = init_random_network(100, 0.5, rng)
    inputs = rng.normal(size=(200, 4))
    labels = rng.random(200)
    weights, biases, output_weights, _ = network.parts
    hidden = np.maximum(inputs @ weights.T + biases, 0)
    errors = network.predict(inputs) - labels
    deltas = np.outer(errors, output_weights) * (hidden > 0)
    gradient_sum = Network.of(
        deltas.T @ inputs, deltas.sum(axis=0), errors @ hidden, errors.sum()
    ).values
    assert network.gradient(inputs, labels, 0.0) == pytest.approx(
        gradient_sum / len(labels), abs=1e-14
    )


def test_network_without_hidden_units_learns_intercept():
    shard = np.ones((30, 6))
    ((trained_state,),) = DESCENT_CONFIG.train(np.zeros((1, 3, 1)), [shard])
    assert trained_state == pytest.approx(
        train_locally(np.zeros((3, 1)), shard[:, :4], shard[:, 5])
    )
    assert trained_state[0, 0] > 0


def test_sides_with_different_hidden_sizes_both_improve(spark):
    feature_exprs = [
        "id % 7 home_team_rank",
        "id % 5 away_team_rank",
        "id days_since",
        "1 home_advantage",
    ]
    label_exprs = ["id % 7 home_score", "id % 5 away_score"]
    train_df = spark.range(2_000).selectExpr(
        "id match_id", *feature_exprs, *label_exprs
    )
    rng = np.random.default_rng(0)
    initial_networks = {
        "home": init_random_network(3, 0.0, rng),
        "away": init_random_network(8, 0.0, rng),
    }
    result = fit_networks(
        train_df,
        NetworkSettings(max_epochs=2, shard_rows=50),
        start_from=initial_networks,
    )
    assert [len(network.parts[1]) for network in result.networks.values()] == [3, 8]
    assert all(side.best_error < side.first_error for side in result.sides.values())
