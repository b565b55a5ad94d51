"""Detect users whose booked time exceeds a limit in any seven-day window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.dates import month_label
from tallystar.functions.measures import total
from tallystar.scratch import materialize
from tallystar.sources.store import TableStore, repartition_by_label
from tallystar.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
    get_affected_partitions,
)

OVERLOADED_WINDOWS = "overloaded_windows"


def monitor_overload(
    entries: DataFrame,
    target: str,
    limit_minutes: int = 50 * 60,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Track each user's sliding seven-day windows that exceed the limit in `OVERLOADED_WINDOWS`.

    Spark keeps all window totals in streaming state and emits those updated by each batch. A
    window is deleted from the table when a correction brings it back within the limit.
    """
    windows = (
        entries.dropna(subset=["user_id", "date"])
        .groupBy("user_id", window("date", "7 days", "1 day"))
        .agg(
            total("minutesspent").alias("spent_minutes"),
            count("*").alias("entry_count"),
        )
        .selectExpr(
            "user_id",
            "to_date(window.start) AS window_start",
            "spent_minutes",
            "entry_count",
        )
    )
    month = month_label("window_start")

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        # A stateful stream's session has AQE disabled, so it would not rebalance output files.
        changed = materialize(batch, store.spark)
        months = get_affected_partitions(changed, month)
        overloaded = changed.filter(col("spent_minutes") > limit_minutes)
        if (existing := store.get(OVERLOADED_WINDOWS, months)) is not None:
            unchanged = existing.join(changed, ["user_id", "window_start"], "left_anti")
            overloaded = unchanged.unionByName(overloaded)
        store.replace_parts(
            OVERLOADED_WINDOWS, repartition_by_label(overloaded, month), months
        )

    return start_foreach_batch(
        windows, target, process_batch, trigger, output_mode="update"
    )
