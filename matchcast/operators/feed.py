"""Operators for the results change feed, whose messages insert, update and delete matches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.joins import sparse_join
from matchcast.sources.schemas import RESULT_COLUMNS


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each match, ordered by `sent_at`, then `message_id`.

    `messages` is the number of feed rows for the match. The result does not depend on the order of
    the feed, which may be a batch or streaming DataFrame.
    """
    latest_message = F.max(
        F.struct("sent_at", "message_id", "withdrawn", *RESULT_COLUMNS)
    )
    return (
        feed.groupBy("match_id")
        .agg(latest_message.alias("newest"), F.count("*").alias("messages"))
        .select("match_id", "newest.*", "messages")
    )


def apply_feed(
    matches: DataFrame, feed: DataFrame, examine: Column | None = None
) -> DataFrame:
    """Upsert each match's latest message into `matches` and drop withdrawn matches.

    Columns missing from the feed are preserved. `change` is 'kept' for a match with no message,
    'updated' for an existing match and 'inserted' for a new one. If `examine` is given, `BYPASSED`
    flags most of the kept matches, and no flagged row meets that condition. The flagged and
    unflagged rows can each be read with a single scan of `matches`.
    """
    latest_messages = get_latest_messages(feed).select(
        "match_id", F.struct("withdrawn", *RESULT_COLUMNS).alias("_message")
    )
    message = F.col("_message")
    updates = {name: message[name] for name in RESULT_COLUMNS}
    updates["change"] = F.when(F.col("change").isNull(), "inserted").otherwise(
        "updated"
    )
    existing_df = matches.withColumn("change", F.lit("kept"))
    return (
        sparse_join(existing_df, latest_messages, ["match_id"], "full", also=examine)
        .filter(~message["withdrawn"].eqNullSafe(True))
        .withColumns(
            {
                name: F.nvl2(message, value, F.col(name))
                for name, value in updates.items()
            }
        )
        .drop("_message")
    )


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream by `message_id`, keeping the first arrival.

    On a stream, `dropDuplicates` shuffles every copy of a message to one task. Deduplicating each
    Arrow batch before the shuffle keeps a burst of redeliveries from stalling that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["message_id"], return_index=True)
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["message_id"]
    )
