"""Jobs that train, evaluate and save the neural networks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.models.network_training import (
    PROGRESS,
    NetworkSettings,
    ShardedRows,
    TrainingResult,
    find_completed_training,
    fit_networks,
    sharded,
)
from matchcast.models.networks import (
    NetworkPair,
    copy_missing_versions,
    load_networks,
    save_networks,
    list_saved_versions,
    score_networks,
)
from matchcast.operators.features import LABELS
from matchcast.operators.predictions import (
    PREDICTED_SCORES,
    RAW_GOALS,
    compute_errors_with_baseline,
)
from matchcast.operators.ranks import MATCH_DAY_RANK_COLUMNS
from matchcast.operators.splits import Split, split_holdout
from matchcast.operators.summaries import create_small_table
from matchcast.plans import datasets
from matchcast.plans.serving import REPORT, write_forecast_report, load_and_predict
from matchcast.session import run_concurrently
from matchcast.settings import DEFAULT_AS_OF, NEURAL_SINCE, SAVED_NETWORKS_SINCE, SIDES
from matchcast.sources.inputs import Inputs, Source, read_parquet
from matchcast.sources.outputs import Outputs
from matchcast.sources.schemas import SAVED_NETWORKS
from matchcast.sources.scratch import materialize


def neural_forecast(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train and evaluate the networks, then write a paginated `report` of predicted scores.

    The networks are trained on 80% of the ranked matches since 1970. The rest is held out for
    `holdout_predictions` and `holdout_errors`. Fixtures with an unranked team are excluded.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    fixtures = datasets.load_scorable_fixtures(inputs, as_of)
    networks, _ = _train_and_evaluate(inputs, outputs, as_of, network)
    return write_forecast_report(networks, fixtures, outputs).drop(
        *MATCH_DAY_RANK_COLUMNS
    )


def neural_holdout_errors(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Return the holdout MSE per side for the unrounded predictions and a constant baseline."""
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    _, errors = _train_and_evaluate(inputs, outputs, as_of, network)
    return errors


def fit_neural(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Fit the networks and return each side's training MSE at every evaluated epoch."""
    result = fit_networks(
        _load_holdout_split(Inputs(spark, source), as_of, NEURAL_SINCE).training,
        network,
    )
    loss_curves = [
        (side, *point) for side in SIDES for point in result.sides[side].errors
    ]
    return create_small_table(
        spark, loss_curves, "side string, epoch int, train_mse double"
    )


def train_and_save(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train the networks on the match history since 1900 and save them as the latest version.

    The version is added to `saved_networks` in the output directory, which prediction jobs take
    as their `model_dir`. An interrupted run leaves the previous version in use, and a rerun
    resumes from the checkpoint in `training_progress`.
    """
    split = _load_holdout_split(Inputs(spark, source), as_of, SAVED_NETWORKS_SINCE)
    result = _train_and_save(Outputs(spark, output_dir), split.training, network)
    profile = result.profile
    usable_row_count = profile.rows + split.holdout.count()
    summary = [
        (
            side,
            usable_row_count,
            profile.rows,
            run.epoch,
            run.best_error,
            profile.variances[label],
        )
        for (side, run), label in zip(result.sides.items(), LABELS, strict=True)
    ]
    return create_small_table(
        spark,
        summary,
        "side string, usable_rows long, train_rows long, epochs int, "
        "train_mse double, constant_mse double",
    )


def train_then_predict(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Run `train_and_save` and then `load_and_predict`, which never reads the match history.

    The two stages share only the `models` directory. Returns each scored fixture's ranks and
    predicted goals.
    """
    outputs = Outputs(spark, output_dir)
    model_dir = outputs.path("models")
    train_and_save(spark, source, model_dir, as_of, network)
    load_and_predict(spark, source, outputs.folder, as_of, model_dir)
    report = spark.read.parquet(outputs.path(REPORT))
    return report.select(
        "fixture_id", *MATCH_DAY_RANK_COLUMNS, *RAW_GOALS, *PREDICTED_SCORES
    )


def resume_neural_training(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    epochs: int = 10,
    stop_after: int = 5,
) -> DataFrame:
    """Check checkpoint recovery by comparing an uninterrupted and a resumed run, epoch by epoch.

    The runs share only their input rows. The resumed run restores its state solely from the
    checkpoint in `training_progress`, and its networks are written to `saved_networks`.
    """
    models = Outputs(spark, output_dir)
    split = _load_holdout_split(Inputs(spark, source), as_of, SAVED_NETWORKS_SINCE)
    settings = NetworkSettings(max_epochs=epochs, epochs_per_pass=1, patience=epochs)

    def stop_and_resume(rows: ShardedRows) -> TrainingResult:
        fit_networks(
            rows,
            settings,
            progress_dir=models.path(PROGRESS),
            pause_at_epoch=stop_after,
        )
        return _train_and_save(models, rows, settings)

    with sharded(split.training, settings) as rows:
        # Populate the cache first, or both runs would compute the same shards concurrently.
        rows.shards.count()
        uninterrupted, resumed = run_concurrently(
            spark, lambda: fit_networks(rows, settings), lambda: stop_and_resume(rows)
        )
    comparison = [
        (
            side,
            epoch,
            resumed.profile.rows,
            epoch > stop_after,
            uninterrupted_mse,
            resumed_mse,
        )
        for side in SIDES
        for (epoch, uninterrupted_mse), (_, resumed_mse) in zip(
            uninterrupted.sides[side].errors, resumed.sides[side].errors, strict=True
        )
    ]
    return create_small_table(
        spark,
        comparison,
        "side string, epoch int, train_rows long, after_restart boolean, "
        "unbroken_mse double, resumed_mse double",
    )


def refit_saved_networks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    network: NetworkSettings = NetworkSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Fine-tune the latest networks on all ranked matches since 1900 and save a new version.

    Missing versions are first copied from `model_dir` or the input to `saved_networks` in the
    output directory. Training then warm-starts from the latest version there. If that version was
    produced by this same refit, no version is added and its metrics are returned again.
    Training keeps the best weights, so neither side's training error can increase.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    networks_path = outputs.path(SAVED_NETWORKS.name)
    copy_missing_versions(inputs.networks(model_dir), networks_path)
    saved_networks = read_parquet(spark, networks_path, SAVED_NETWORKS)
    version = list_saved_versions(saved_networks)[-1]
    latest_networks = load_networks(saved_networks, version)
    rows = materialize(
        datasets.load_network_matches(inputs, as_of, SAVED_NETWORKS_SINCE)
    )
    progress_dir = outputs.path(PROGRESS)

    result = find_completed_training(rows, network, latest_networks, progress_dir)
    if not result:
        result = fit_networks(
            rows, network, start_from=latest_networks, progress_dir=progress_dir
        )
        version = save_networks(spark, result.networks, networks_path)
    summary = [
        (side, version, result.profile.rows, run.first_error, run.best_error)
        for side, run in result.sides.items()
    ]
    return create_small_table(
        spark,
        summary,
        "side string, new_version int, train_rows long, mse_before double, mse_after double",
    )


def _load_holdout_split(inputs: Inputs, as_of: date, since: date) -> Split:
    return split_holdout(datasets.load_network_matches(inputs, as_of, since))


def _train_and_save(
    models: Outputs, rows: DataFrame | ShardedRows, settings: NetworkSettings
) -> TrainingResult:
    result = fit_networks(rows, settings, progress_dir=models.path(PROGRESS))
    save_networks(models.spark, result.networks, models.path(SAVED_NETWORKS.name))
    return result


def _train_and_evaluate(
    inputs: Inputs, outputs: Outputs, as_of: date, settings: NetworkSettings
) -> tuple[NetworkPair, DataFrame]:
    split = _load_holdout_split(inputs, as_of, NEURAL_SINCE)
    networks = fit_networks(
        split.training, settings, progress_dir=outputs.path(PROGRESS)
    ).networks
    scored = outputs.write(
        "holdout_predictions", score_networks(networks, split.holdout)
    )
    errors = compute_errors_with_baseline(scored, split.training).select(
        "side",
        "train_rows",
        "holdout_rows",
        F.col("raw_mse").alias("mse"),
        "baseline_mse",
    )
    return networks, outputs.report("holdout_errors", errors)
