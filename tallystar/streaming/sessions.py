"""Sessionize time entries. Late-arriving entries may extend or merge existing sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.dates import month_label
from tallystar.operators.joins import lookup
from tallystar.parallel import run_in_parallel
from tallystar.reports.timesheets import get_timed_entries
from tallystar.sources.store import TableStore, repartition_by_label
from tallystar.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)

WORK_SESSIONS = "work_sessions"

# One row per session and task, so distinct task counts can be recomputed after a merge.
_SESSION_TASKS = "work_session_tasks"
_SESSION_KEY = ("user_id", "session_start", "session_end")
_MONTH_SPANS = "month_spans"


def maintain_work_sessions(
    entries: DataFrame,
    target: str,
    gap_minutes: int = 30,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally maintain `WORK_SESSIONS`. A gap of ``gap_minutes`` or more ends a session.

    Sessions are partitioned by start month. The store tracks the time span of each partition,
    so a batch rewrites only the months that it could affect.
    """
    month = month_label("session_start")

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        intervals = get_timed_entries(batch).selectExpr(
            "user_id",
            "date AS session_start",
            "ends AS session_end",
            "task_id",
            "1L AS entry_count",
            "minutesspent AS spent_minutes",
        )
        batch_spans = _get_month_spans(intervals)
        existing_spans = store.properties.get(_MONTH_SPANS, {})
        months = batch_spans.keys() | {
            label
            for label, (existing_start, existing_end) in existing_spans.items()
            for start, end in batch_spans.values()
            if start <= existing_end + gap_minutes
            and existing_start <= end + gap_minutes
        }
        if (existing := store.get(_SESSION_TASKS, months)) is not None:
            intervals = existing.unionByName(intervals)
        session_tasks = merge_sessions(intervals, gap_minutes)
        store.replace_parts(
            _SESSION_TASKS, repartition_by_label(session_tasks, month), months
        )

        merged = store.read(_SESSION_TASKS, months)
        sessions = merged.groupBy(*_SESSION_KEY).agg(
            *_session_aggregates(), count("task_id").alias("task_count")
        )
        updated_spans, _ = run_in_parallel(
            store.spark,
            lambda: _get_month_spans(merged),
            lambda: store.replace_parts(
                WORK_SESSIONS, repartition_by_label(sessions, month), months
            ),
        )
        unchanged_spans = {
            label: span for label, span in existing_spans.items() if label not in months
        }
        store.properties[_MONTH_SPANS] = unchanged_spans | updated_spans

    return start_foreach_batch(entries, target, process_batch, trigger)


def merge_sessions(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's intervals less than the gap apart, returning one row per session and task.

    Intervals starting in the same ``gap_minutes`` bucket always share a session. Pre-aggregating
    them bounds each user's window partition by the number of time buckets, not of entries.
    """
    bucket = floor(_to_minute_index("session_start") / gap_minutes).alias("slot")
    buckets = intervals.groupBy("user_id", bucket).agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    latest_end = F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("first") < latest_end + expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    session_window = Window.partitionBy("user_id", "session_no")
    bounds = (
        buckets.withColumn("opens", when(continues_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(user_window))
        .select(
            struct("user_id", "slot").alias("user_slot"),
            F.min("first").over(session_window).alias("first"),
            F.max("last").over(session_window).alias("last"),
        )
    )
    return (
        lookup(
            intervals,
            bounds,
            struct("user_id", bucket),
            ["first", "last"],
            key="user_slot",
        )
        .withColumns({"session_start": col("first"), "session_end": col("last")})
        .groupBy(*_SESSION_KEY, "task_id")
        .agg(*_session_aggregates())
    )


def _session_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("entry_count", "spent_minutes")]


def _to_minute_index(timestamp_col: str) -> Column:
    return expr(f"({timestamp_col} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL 1 MINUTE")


def _get_month_spans(intervals: DataFrame) -> dict[str, list[int]]:
    """Return the first and last minute index covered by the intervals, keyed by start month."""
    spans = intervals.groupBy(month_label("session_start")).agg(
        F.min(_to_minute_index("session_start")), F.max(_to_minute_index("session_end"))
    )
    return {label: [start, end] for label, start, end in spans.collect()}
