"""Convert raw goal predictions (`raw_home`, `raw_away`) to scores, error metrics and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from matchcast.functions.rows import explode_variants
from matchcast.functions.scores import round_score, format_score_line
from matchcast.functions.statistics import mae, mse
from matchcast.operators.ordering import with_row_number
from matchcast.operators.summaries import create_small_table, summarize
from matchcast.settings import SIDES

RAW_GOALS = ["raw_home", "raw_away"]
PREDICTED_SCORES = ["predicted_home_score", "predicted_away_score"]

# The report title (Norwegian for "predicted results of upcoming matches") and its separator line.
REPORT_HEADING = ["Predikerte resultater for kommende kamper", "-" * 80]

# Lines per report page. The first page leaves room for the heading.
FIRST_PAGE_LINES = 35
PAGE_LINES = 37


def with_predicted_scores(scored_df: DataFrame) -> DataFrame:
    """Add home and away scores by rounding the raw goal predictions."""
    return scored_df.withColumns(
        {f"predicted_{side}_score": round_score(f"raw_{side}") for side in SIDES}
    )


def compute_errors_per_side(
    scored_df: DataFrame, *group_cols: str, count_as: str
) -> DataFrame:
    """Compute the scored row count, `raw_mse`, `rounded_mse` and `rounded_mae` per group and `side`."""
    side_projections = [
        {
            "side": F.lit(side),
            "actual": F.col(f"{side}_score"),
            "raw": F.col(f"raw_{side}"),
        }
        for side in SIDES
    ]
    metrics = {count_as: F.count("*"), **_errors(F.col("actual"), F.col("raw"))}
    return (
        scored_df.select(*group_cols, explode_variants(side_projections))
        .filter(F.col("raw").isNotNull())
        .groupBy(*group_cols, "side")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )


def compute_mean_scores(train_df: DataFrame) -> Row:
    """Return the row count (`rows`) and the unweighted mean `home` and `away` scores."""
    mean_scores = [F.avg(f"{side}_score").alias(side) for side in SIDES]
    return train_df.agg(F.count("*").alias("rows"), *mean_scores).first()


def compute_errors_with_baseline(
    scored_df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Compute holdout errors per side, along with a baseline that predicts the training mean.

    Always returns two rows. The errors are null if the holdout set is empty.
    """
    mean_scores = compute_mean_scores(train_df)
    side_metrics = [
        {
            "side": F.lit(side),
            "train_rows": F.lit(mean_scores.rows).cast("long"),
            "holdout_rows": F.count("*"),
            **_errors(F.col(f"{side}_score"), F.col(f"raw_{side}")),
            "baseline_mse": mse(F.col(f"{side}_score"), F.lit(mean_scores[side])),
        }
        for side in SIDES
    ]
    return summarize(scored_df, side_metrics)


def paginate(
    predictions_df: DataFrame, order_by: str = "fixture_id", within: Sequence[str] = ()
) -> DataFrame:
    """Add each prediction's report `line`, `page` and `line_no`, paginating per `within` group."""
    numbered_df = with_row_number(predictions_df, [order_by], "_number", within)
    row_number = F.col("_number")
    # Count the space reserved for the heading as lines so that all pages have the same length.
    line_index = row_number - 1 + (PAGE_LINES - FIRST_PAGE_LINES)
    line_no = F.when(row_number <= FIRST_PAGE_LINES, row_number).otherwise(
        line_index % PAGE_LINES + 1
    )
    return numbered_df.select(
        *predictions_df.columns,
        (F.floor(line_index / PAGE_LINES) + 1).cast("int").alias("page"),
        line_no.cast("int").alias("line_no"),
        format_score_line().alias("line"),
    )


def render_pages(report_df: DataFrame) -> DataFrame:
    """Return each `page` with its `score_lines` count and `text`. Page 1 is always included."""
    heading_rows = [
        (1, i - len(REPORT_HEADING), line) for i, line in enumerate(REPORT_HEADING)
    ]
    heading_df = create_small_table(
        report_df.sparkSession, heading_rows, "page int, line_no int, line string"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return (
        heading_df.union(report_df.select(heading_df.columns))
        .groupBy("page")
        .agg(
            F.count_if(F.col("line_no") > 0).cast("int").alias("score_lines"),
            F.array_join(sorted_lines, "\n").alias("text"),
        )
    )


def render_report_text(report_df: DataFrame) -> DataFrame:
    """Render the report as text in page order, with a form feed before each page after the first."""
    form_feed = F.when(F.col("page") > 1, "\f").otherwise("")
    return (
        render_pages(report_df)
        .orderBy("page")
        .select(F.concat(form_feed, "text").alias("text"))
    )


def _errors(actual: Column, raw_prediction: Column) -> dict[str, Column]:
    return {
        "raw_mse": mse(actual, raw_prediction),
        "rounded_mse": mse(actual, F.rint(raw_prediction)),
        "rounded_mae": mae(actual, F.rint(raw_prediction)),
    }
