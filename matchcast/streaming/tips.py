"""Streaming job that settles tips against match results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import has_scores
from matchcast.operators import tips
from matchcast.operators.features import LABELS
from matchcast.operators.feed import get_latest_messages
from matchcast.sources import schemas
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.keyed_table import DELETED, KeyedTable
from matchcast.sources.outputs import Outputs
from matchcast.streaming.runner import TriggerConfig, run_stream

_TIP_COLUMNS = ["tip_id", "match_id", "submitted_at", "home_goals", "away_goals"]
_RESULT_COLUMNS = ["match_id", "message_id", "withdrawn", "date", *LABELS]


def stream_tip_settlement(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update `settled_tips` as tips and results arrive in either order.

    A stream-stream join cannot retract rows, so both sides are stored in tables. Each batch settles
    new tips against all known results and resettles existing tips whose result changed. A verdict
    is deleted if its result is withdrawn or incomplete. All three tables are range-partitioned by
    match ID, and a batch reads only the partitions containing its matches.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    complete_tips = tips.filter_complete_tips(
        inputs.stream(schemas.LEAGUE_TIPS, pace.files_per_batch)
    )
    latest_results = get_latest_messages(
        inputs.stream(schemas.RESULT_FEED, pace.files_per_batch)
    )
    events = complete_tips.select(_TIP_COLUMNS).unionByName(
        latest_results.select(_RESULT_COLUMNS), allowMissingColumns=True
    )
    tips_table = KeyedTable(outputs, "received_tips", ["tip_id"], pace.by_match)
    results_table = KeyedTable(outputs, "deciding_results", ["match_id"], pace.by_match)
    settled_table = KeyedTable(outputs, "settled_tips", ["tip_id"], pace.by_match)
    tips_table.merge(
        spark.createDataFrame([], events.select(_TIP_COLUMNS).schema), version=0
    )

    def apply_batch(batch: DataFrame, version: int) -> None:
        is_tip = F.col("tip_id").isNotNull()
        new_tips = batch.filter(is_tip).select(_TIP_COLUMNS)
        changed_results = batch.filter(~is_tip).select(_RESULT_COLUMNS)
        tips_table.merge(new_tips, version)
        results_table.merge(changed_results, version)

        tips_to_settle = tips.with_results(new_tips, results_table.read(near=new_tips))
        existing_tips = tips_table.read(before=version, near=changed_results)
        tips_to_resettle = tips.with_results(existing_tips, changed_results)
        is_valid_result = ~F.col("withdrawn") & F.col("date").isNotNull() & has_scores()
        verdicts = tips_to_settle.unionByName(tips_to_resettle).withColumns(
            {"verdict": tips.verdict(), DELETED: ~is_valid_result}
        )
        settled_table.merge(
            verdicts.select("tip_id", "match_id", "message_id", "verdict", DELETED),
            version,
        )

    run_stream(settled_table.name, events, apply_batch, outputs, pace)
    return settled_table.read()
