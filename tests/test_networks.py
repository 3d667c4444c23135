"""Tests for neural network math, distributed training, persistence and jobs."""

import math
from dataclasses import replace

import numpy as np
import pytest

from matchcast.errors import InputError
from matchcast.models import network_training
from matchcast.models.network_training import NetworkSettings, fit_networks
from matchcast.models.networks import (
    load_networks,
    networks_equal,
    save_networks,
    list_saved_versions,
)
from matchcast.models.perceptron import Network, adam_step, init_random_network
from matchcast.plans import datasets, datasets_sql, neural_jobs, serving
from matchcast.plans.evaluation import saved_network_backtest
from matchcast.plans.steps import mse
from matchcast.settings import DEFAULT_AS_OF, SIDES
from matchcast.sources.inputs import Inputs
from matchcast.sources.scratch import materialize
from tests.league import generate_league_tables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    rows_of,
    run_sql,
    write_tables,
)

FAST_SETTINGS = NetworkSettings(max_epochs=4, epochs_per_pass=1, shard_rows=3_000)


@pytest.fixture(scope="module")
def training_rows(spark, league):
    return materialize(
        datasets.load_network_matches(Inputs(spark, league), DEFAULT_AS_OF)
    )


@pytest.fixture
def example():
    rng = np.random.default_rng(0)
    return (
        init_random_network(7, 0.5, rng),
        rng.normal(size=(30, 4)),
        rng.normal(size=30),
    )


def count_ranked_matches(input_dir, since):
    sql = f"SELECT count(*) FROM {datasets_sql.ranked_matches(since)}"
    return run_sql(input_dir, sql).fetchall()[0][0]


def test_gradient_matches_finite_differences(example):
    network, inputs, labels = example

    def loss(params):
        hidden_weights, _, output_weights, _ = Network(params).parts
        errors = Network(params).predict(inputs) - labels
        penalty = 0.3 * (np.sum(hidden_weights**2) + output_weights @ output_weights)
        return (errors @ errors + penalty) / (2 * len(labels))

    perturbations = 1e-6 * np.eye(len(network.values))
    numerical_grad = [
        (loss(network.values + h) - loss(network.values - h)) / 2e-6
        for h in perturbations
    ]
    assert network.gradient(inputs, labels, 0.3) == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_first_adam_step_moves_every_parameter_by_the_learning_rate():
    state = np.zeros((3, 2))
    adam_step(state, np.array([5.0, -0.1]), step=1, learning_rate=0.01)
    assert state[0] == pytest.approx([-0.01, 0.01], rel=1e-4)


def test_input_scaling_can_be_folded_into_weights(example):
    network, inputs, _ = example
    offset = np.array([1.0, -2.0, 300.0, 0.0])
    scale = np.array([2.0, 0.5, 100.0, 1.0])
    expected = network.predict(offset + scale * inputs)
    assert network.reading(offset, scale).predict(inputs) == pytest.approx(expected)


def test_batch_predictions_match_single_row_predictions(example):
    network, inputs, _ = example
    single_row_predictions = [network.predict(row[None])[0] for row in inputs]
    assert network.predict(inputs).tolist() == single_row_predictions


def test_save_and_load_preserves_weights_and_increments_version(spark, tmp_path):
    rng = np.random.default_rng(1)
    network_pairs = [
        {side: init_random_network(100, 1.2, rng) for side in SIDES} for _ in range(2)
    ]
    path = str(tmp_path / "saved_networks")
    assert [save_networks(spark, pair, path) for pair in network_pairs] == [1, 2]
    units_df = Inputs(spark, str(tmp_path)).networks()
    assert rows_of(units_df, "unit_id") == [(unit_id,) for unit_id in range(1, 405)]
    assert networks_equal(load_networks(units_df, 1), network_pairs[0])
    assert networks_equal(load_networks(units_df), network_pairs[1])


@pytest.mark.parametrize(
    ("kept", "complaint"), [(0, "no saved networks"), (21, "no away network")]
)
def test_missing_network_raises_input_error(spark, kept, complaint):
    with pytest.raises(InputError, match=complaint):
        load_networks(
            make_dataframe(
                spark,
                "saved_networks",
                generate_league_tables()["saved_networks"][:kept],
            )
        )


def test_backtest_covers_available_sides_of_each_version(spark, league, tmp_path):
    model_dir = write_tables(
        tmp_path, saved_networks=generate_league_tables()["saved_networks"][:21]
    )
    backtest_df = saved_network_backtest(spark, league, model_dir=model_dir)
    assert {row[:2] for row in backtest_df.collect()} == {
        (1, "home"),
        (1, "away"),
        (2, "home"),
    }


def test_training_depends_on_seed_but_not_on_partitioning(training_rows):
    baseline = fit_networks(training_rows, FAST_SETTINGS)
    assert baseline.profile.rows > FAST_SETTINGS.shard_rows
    repartitioned = fit_networks(training_rows.repartition(7), FAST_SETTINGS)
    assert networks_equal(baseline.networks, repartitioned.networks)
    reseeded = fit_networks(training_rows, replace(FAST_SETTINGS, seed=7))
    assert not networks_equal(baseline.networks, reseeded.networks)


@pytest.mark.parametrize("rows", [40, 4_000])
def test_learning_rate_and_epochs_per_pass_are_independent_of_row_count(spark, rows):
    feature_exprs = [
        "3 home_team_rank",
        "9 away_team_rank",
        "0 days_since",
        "1 home_advantage",
    ]
    constant_df = spark.range(rows).selectExpr(
        "id match_id", *feature_exprs, "9 home_score", "9 away_score"
    )
    initial_networks = dict.fromkeys(
        SIDES, Network.of(np.ones((1, 4)), np.array([-99.0]), np.zeros(1), 0.0)
    )
    settings = NetworkSettings(max_epochs=10, batch_rows=rows, shard_rows=250)
    result = fit_networks(constant_df, settings, start_from=initial_networks)
    # With a constant gradient, Adam moves the intercept by the learning rate at each step.
    assert result.networks["home"].parts[-1] == pytest.approx(10 * 0.001, rel=0.01)
    assert [epoch for epoch, _ in result.sides["home"].errors] == [0, 5, 10]


def test_early_stopping_after_ten_epochs_without_improvement(training_rows):
    result = fit_networks(training_rows, NetworkSettings(learning_rate=0.0))
    assert [side.epoch for side in result.sides.values()] == [10, 10]


def test_shard_cache_eviction_does_not_affect_training(
    spark, training_rows, monkeypatch
):
    baseline = fit_networks(training_rows, FAST_SETTINGS)
    original_run_pass = network_training._run_pass

    def clear_cache_and_run_pass(*args):
        spark.catalog.clearCache()
        return original_run_pass(*args)

    monkeypatch.setattr(network_training, "_run_pass", clear_cache_and_run_pass)
    assert networks_equal(
        fit_networks(training_rows, FAST_SETTINGS).networks, baseline.networks
    )


def test_training_resumes_from_checkpoint_without_repeating_epochs(
    training_rows, tmp_path, monkeypatch
):
    baseline = fit_networks(training_rows, FAST_SETTINGS)
    original_run_pass = network_training._run_pass
    start_epochs = []

    def fail_on_third_pass(*args):
        start_epochs.append(args[-1].start)
        if len(start_epochs) == 3:
            raise ConnectionError("lost the cluster")
        return original_run_pass(*args)

    monkeypatch.setattr(network_training, "_run_pass", fail_on_third_pass)
    with pytest.raises(ConnectionError):
        fit_networks(training_rows, FAST_SETTINGS, progress_dir=str(tmp_path))
    resumed = fit_networks(training_rows, FAST_SETTINGS, progress_dir=str(tmp_path))
    assert start_epochs == [0, 1, 2, 2, 3, 4]
    assert networks_equal(resumed.networks, baseline.networks)

    fit_networks(
        training_rows.where("match_id > 5"), FAST_SETTINGS, progress_dir=str(tmp_path)
    )
    assert start_epochs[6:] == [0, 1, 2, 3, 4]


def test_empty_training_set_raises_input_error(training_rows):
    with pytest.raises(InputError, match="no matches"):
        fit_networks(training_rows.limit(0))


@pytest.mark.parametrize("tables", ["sample", "league"])
def test_forecast_correlates_with_rank_gap_and_beats_baseline(
    spark, request, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    report_df = neural_jobs.neural_forecast(spark, input_dir, str(tmp_path))
    layout_cols = ["fixture_id", "home_team", "away_team", "page", "line_no"]
    assert rows_of(report_df, *layout_cols) == rows_of(
        serving.load_and_predict(spark, input_dir), *layout_cols
    )
    report_pdf = spark.read.parquet(str(tmp_path / "report")).toPandas()
    rank_gap = report_pdf.away_team_rank - report_pdf.home_team_rank
    assert (report_pdf.raw_home - report_pdf.raw_away).corr(rank_gap) > 0.8
    assert (
        report_pdf.groupby(["home_team_rank", "away_team_rank"])
        .raw_home.nunique()
        .max()
        == 1
    )
    errors = spark.read.parquet(str(tmp_path / "holdout_errors")).collect()
    assert [row.mse < row.baseline_mse for row in errors] == [True, True]


def test_holdout_errors_match_written_predictions(spark, league, tmp_path):
    errors_df = neural_jobs.neural_holdout_errors(
        spark, league, str(tmp_path), network=FAST_SETTINGS
    )
    holdout_pdf = spark.read.parquet(str(tmp_path / "holdout_predictions")).toPandas()
    usable_count = count_ranked_matches(league, 1970)
    for row in errors_df.collect():
        residuals = holdout_pdf[f"raw_{row.side}"] - holdout_pdf[f"{row.side}_score"]
        assert (
            row.holdout_rows
            == len(holdout_pdf)
            == math.ceil(usable_count / 5)
            == usable_count - row.train_rows
        )
        assert row.mse == pytest.approx((residuals**2).mean())


def test_training_stops_when_loss_plateaus(spark, league):
    for _, loss_curve in (
        neural_jobs.fit_neural(spark, league).toPandas().groupby("side")
    ):
        assert 1 < loss_curve.epoch.max() < 1000
        assert loss_curve.train_mse.iloc[-1] == pytest.approx(
            loss_curve.train_mse.iloc[-2], abs=0.01
        )
        assert loss_curve.train_mse.iloc[-1] < loss_curve.train_mse.iloc[0] - 0.1


def test_saved_model_predicts_without_match_history(spark, league, tmp_path):
    model_dir = str(tmp_path / "models")
    for row in neural_jobs.train_and_save(
        spark, league, model_dir, network=FAST_SETTINGS
    ).collect():
        assert (
            row.usable_rows
            == count_ranked_matches(league, 1900)
            > count_ranked_matches(league, 1970)
        )
        assert row.train_rows == row.usable_rows - math.ceil(row.usable_rows / 5)
        assert row.epochs == 4 and row.train_mse < row.constant_mse

    tables = {
        name: generate_league_tables()[name] for name in ("fixtures", "team_rankings")
    }
    serving_dir = write_tables(tmp_path / "serving", **tables)
    serving.load_and_predict(spark, serving_dir, str(tmp_path), model_dir=model_dir)
    end_to_end_df = neural_jobs.train_then_predict(spark, league, network=FAST_SETTINGS)
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert rows_of(report_df, *end_to_end_df.columns) == rows_of(end_to_end_df)


def test_resumed_training_matches_uninterrupted_mse(spark, league, tmp_path):
    comparison_pdf = neural_jobs.resume_neural_training(
        spark, league, str(tmp_path)
    ).toPandas()
    assert comparison_pdf.unbroken_mse.equals(comparison_pdf.resumed_mse)
    for _, loss_curve in comparison_pdf.groupby("side"):
        assert loss_curve.epoch.tolist() == list(range(11))
        assert loss_curve.after_restart.tolist() == [False] * 6 + [True] * 5
        assert loss_curve.resumed_mse.iloc[-1] < loss_curve.resumed_mse.iloc[0]
    assert Inputs(spark, str(tmp_path)).networks().count() == 202


def test_refit_adds_improved_version_and_keeps_previous_versions(
    spark, league, tmp_path
):
    refit_df = neural_jobs.refit_saved_networks(
        spark, league, str(tmp_path), network=FAST_SETTINGS
    )
    saved_df = Inputs(spark, str(tmp_path)).networks()
    assert (
        rows_of(saved_df.where("model_version < 3"))
        == generate_league_tables()["saved_networks"]
    )
    assert all(
        row.new_version == 3 and row.mse_after < row.mse_before
        for row in refit_df.collect()
    )

    refit_paths = {
        name: f"{league}/{name}" for name in ("match_results", "team_rankings")
    }
    refit_paths["saved_networks"] = str(tmp_path / "saved_networks")
    for source, mse_col in ((league, "mse_before"), (refit_paths, "mse_after")):
        expected = rows_of(mse(spark, source), "side", "matches", "raw_mse")
        assert_same_rows(rows_of(refit_df, "side", "train_rows", mse_col), expected)


def test_refit_is_idempotent_and_new_settings_start_from_latest_version(
    spark, league, tmp_path
):
    def run_refit(**options):
        return rows_of(
            neural_jobs.refit_saved_networks(spark, league, str(tmp_path), **options)
        )

    first_refit = run_refit(network=FAST_SETTINGS)
    assert (
        run_refit(network=FAST_SETTINGS)
        == run_refit(network=FAST_SETTINGS, model_dir=str(tmp_path))
        == first_refit
    )
    assert list_saved_versions(Inputs(spark, str(tmp_path)).networks()) == [1, 2, 3]
    next_refit = run_refit(network=replace(FAST_SETTINGS, max_epochs=1))
    assert [row[1] for row in next_refit] == [4, 4]
    assert [row[3] for row in next_refit] == pytest.approx(
        [row[4] for row in first_refit]
    )


def test_refit_keeps_initial_weights_when_training_diverges(spark, league):
    divergent_settings = NetworkSettings(learning_rate=50.0, max_epochs=1)
    for row in neural_jobs.refit_saved_networks(
        spark, league, network=divergent_settings
    ).collect():
        assert row.mse_after == row.mse_before
