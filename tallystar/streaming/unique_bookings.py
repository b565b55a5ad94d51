"""Deduplicate a stream of bookings, regardless of how far apart the duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from tallystar.sources.store import TableStore
from tallystar.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)

UNIQUE_BOOKINGS = "unique_bookings"

# Deduplication key: entries that match on all of these columns are the same booking.
BOOKING_COLUMNS = (
    "user_id",
    "backlog_id",
    "story_id",
    "task_id",
    "date",
    "minutesspent",
)


def deduplicate_bookings(
    entries: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append each previously unseen booking to `UNIQUE_BOOKINGS`, with one of its entry ids.

    Seen bookings are tracked by a streaming aggregation. Unlike ``dropDuplicates``, it combines
    duplicates before the shuffle, so a booking submitted millions of times does not cause skew.
    """
    # In a stream, current_timestamp() is the batch timestamp and is stable across replays.
    new_bookings = (
        entries.withColumn("batch_time", current_timestamp())
        .groupBy(*BOOKING_COLUMNS)
        .agg(
            F.min("id").alias("entry_id"),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .filter("is_new")
        .select("entry_id", *BOOKING_COLUMNS)
    )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        store.append(UNIQUE_BOOKINGS, batch)

    return start_foreach_batch(
        new_bookings, target, process_batch, trigger, output_mode="update"
    )
