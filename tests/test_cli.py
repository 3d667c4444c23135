"""Tests for the command-line interface."""

from datetime import date, timedelta

import pytest

from matchcast.catalog import JOBS
from matchcast.cli import main
from matchcast.operators.predictions import REPORT_HEADING
from matchcast.plans.rankings import rank_on_date
from tests.support import day, read_text, rows_of, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_is_written_under_job_name(spark, awkward, tmp_path):
    main(
        [
            "rank_on_date",
            "--input",
            awkward,
            "--output",
            str(tmp_path),
            "--as-of",
            "2021-01-01",
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "rank_on_date"))
    assert rows_of(output_df) == rows_of(
        rank_on_date(spark, awkward, day("2021-01-01"))
    )


def test_train_then_predict_from_fixtures_csv(spark, league, tmp_path, capsys):
    fixtures_csv = tmp_path / "next games.csv"
    fixtures_csv.write_text("home_team,away_team\nTeam 1,Team 38\nTeam 1,Stranger\n")
    models_dir = str(tmp_path / "models")
    main(
        [
            "train_and_save",
            "--input",
            league,
            "--output",
            models_dir,
            "--max-epochs",
            "10",
        ]
    )
    input_args = [
        "--input",
        league,
        "--table",
        f"fixtures={fixtures_csv}",
        "--models",
        models_dir,
    ]
    main(["load_and_predict", *input_args, "--output", str(tmp_path)])
    (row,) = spark.read.parquet(str(tmp_path / "report")).collect()
    assert row.predicted_home_score > row.predicted_away_score
    assert row.line in capsys.readouterr().out


def test_as_of_date_defaults_to_today(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, match_results=[(1, date.today() - timedelta(days=3))]
    )
    main(["days_since", "--input", data_dir, "--output", data_dir])
    assert rows_of(spark.read.parquet(f"{data_dir}/days_since")) == [(1, 3)]


@pytest.mark.parametrize(
    "job", ["load_and_predict", "neural_forecast", "train_then_predict"]
)
def test_prediction_jobs_write_text_report_with_heading(spark, league, tmp_path, job):
    epoch_args = [] if job == "load_and_predict" else ["--max-epochs", "1"]
    main([job, "--input", league, "--output", str(tmp_path), *epoch_args])
    lines = rows_of(spark.read.parquet(str(tmp_path / "report")), "fixture_id", "line")
    text = read_text(tmp_path / "report_text").replace("\f", "")
    assert len(lines) > 100 and text.splitlines() == REPORT_HEADING + [
        line for _, line in lines
    ]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["team_stats", "--input", str(tmp_path)])
    assert exc_info.value.code == 2
    assert "table match_results not found" in capsys.readouterr().err
