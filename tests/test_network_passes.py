"""Tests that network training passes avoid redundant computation."""

import io

import numpy as np
import pytest

from matchcast.models import network_training
from matchcast.models.network_training import (
    NetworkSettings,
    SideTrainingState,
    fit_networks,
)
from matchcast.models.networks import networks_equal
from matchcast.models.perceptron import init_random_network, add_bias_column
from matchcast.plans.neural_jobs import resume_neural_training
from tests.support import get_query_plan


@pytest.fixture
def rows(spark):
    feature_exprs = [
        "id % 7 home_team_rank",
        "id % 5 away_team_rank",
        "id days_since",
        "1 home_advantage",
    ]
    label_exprs = ["id % 7 home_score", "id % 5 away_score"]
    return spark.range(1_000).selectExpr("id match_id", *feature_exprs, *label_exprs)


def test_matmul_mse_matches_mse_of_predictions():
    rng = np.random.default_rng(0)
    network = init_random_network(9, 0.5, rng)
    inputs = rng.random((700, 4))
    labels = rng.random(700)
    expected = pytest.approx(
        np.mean((network.predict(inputs) - labels) ** 2), rel=1e-12
    )
    assert network.mean_squared_error(add_bias_column(inputs), labels) == expected


def test_shard_mse_uses_few_matmuls_with_aligned_buffers(monkeypatch):
    rng = np.random.default_rng(0)
    network = init_random_network(9, 0.5, rng)
    inputs = rng.random((4, 3001)).T
    labels = rng.random(3001)
    expected = pytest.approx(
        np.mean((network.predict(inputs) - labels) ** 2), rel=1e-12
    )
    original_matmul, alignment_offsets = np.matmul, []

    def spy_matmul(left, right, out):
        alignment_offsets.append(out.ctypes.data % 64)
        return original_matmul(left, right, out=out)

    monkeypatch.setattr(np, "matmul", spy_matmul)
    assert network.mean_squared_error(add_bias_column(inputs), labels) == expected
    assert alignment_offsets == [0] * 4


def test_shards_share_partitions_and_keep_all_matches_sorted(spark, rows):
    parallelism = spark.sparkContext.defaultParallelism
    shards_df = network_training._packed_shards(rows, 3 * parallelism)
    assert shards_df.rdd.getNumPartitions() == parallelism
    ids_per_shard = [
        np.load(io.BytesIO(matrix))[:, 2].tolist() for (matrix,) in shards_df.collect()
    ]
    assert len(ids_per_shard) > parallelism and all(
        ids == sorted(ids) for ids in ids_per_shard
    )
    assert sorted(np.concatenate(ids_per_shard)) == list(range(1_000))


def test_shards_use_single_shuffle_and_column_major_layout(rows, capsys):
    shards_df = network_training._packed_shards(rows, 5)
    plan = get_query_plan(shards_df, capsys)
    assert "collect_list" in plan and plan.count(") Exchange") == 1
    shards = [np.load(io.BytesIO(matrix)) for (matrix,) in shards_df.collect()]
    assert len(shards) == 5 and all(shard.flags.f_contiguous for shard in shards)
    expected = [[n % 7, n % 5, n, 1, n % 7, n % 5] for n in range(1_000)]
    assert sorted(np.concatenate(shards).tolist()) == sorted(expected)


def test_match_structs_are_built_before_shuffle_and_collect_list(rows, capsys):
    plan = get_query_plan(network_training._packed_shards(rows, 5), capsys)
    assert plan.index("struct(") < plan.index(") Exchange")
    assert "collect_list(struct(" not in plan


def test_final_pass_only_evaluates(rows, monkeypatch):
    original_run_pass = network_training._run_pass
    trained_epochs = []

    def spy_run_pass(*args):
        *_, states, eval_only_sides, epochs = args
        trained_epochs.append(len(states.keys() - eval_only_sides) * len(epochs))
        return original_run_pass(*args)

    monkeypatch.setattr(network_training, "_run_pass", spy_run_pass)
    fit_networks(rows, NetworkSettings(learning_rate=0.0))
    assert trained_epochs == [10, 10, 0]


def test_evaluating_before_training_yields_same_networks(rows, monkeypatch):
    settings = NetworkSettings(max_epochs=2, epochs_per_pass=1)
    expected = fit_networks(rows, settings).networks
    monkeypatch.setattr(SideTrainingState, "may_stall", lambda *_: True)
    assert networks_equal(fit_networks(rows, settings).networks, expected)


def test_resume_training_packs_shards_once(spark, league, monkeypatch):
    original_pack_shards = network_training._packed_shards
    shard_dfs = []

    def spy_pack_shards(*args):
        shard_dfs.append(original_pack_shards(*args))
        return shard_dfs[-1]

    monkeypatch.setattr(network_training, "_packed_shards", spy_pack_shards)
    results = resume_neural_training(spark, league, epochs=2, stop_after=1).collect()
    assert len(results) == 6 and all(
        row.unbroken_mse == row.resumed_mse for row in results
    )
    assert [df.is_cached for df in shard_dfs] == [False]


def test_presharded_rows_stay_cached_after_fit_and_yield_same_networks(rows):
    settings = NetworkSettings(max_epochs=1, shard_rows=300)
    expected = fit_networks(rows, settings).networks
    with network_training.sharded(rows, settings) as sharded_rows:
        assert networks_equal(fit_networks(sharded_rows, settings).networks, expected)
        assert sharded_rows.shards.is_cached
        with pytest.raises(ValueError, match="shard_rows=300"):
            fit_networks(sharded_rows, NetworkSettings(shard_rows=50))
