"""Emit one alert per task, for the first entry at which time spent exceeds the estimate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.measures import total
from tallystar.operators.joins import lookup
from tallystar.operators.running import with_running_total
from tallystar.parallel import run_in_parallel
from tallystar.scratch import materialize
from tallystar.sources.store import TableStore
from tallystar.streaming.runner import (
    IDS_PER_PARTITION,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    add_to_totals,
    start_foreach_batch,
    id_range_partition,
    get_affected_partitions,
)

OVERRUN_ALERTS = "overrun_alerts"
TASK_MINUTES = "task_minutes"


def monitor_overruns(
    entries: DataFrame,
    tasks: DataFrame,
    target: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ids_per_part: int = IDS_PER_PARTITION,
) -> StreamingQuery:
    """Append to `OVERRUN_ALERTS` in the batch that causes an overrun.

    Batches must arrive in ascending order of entry id. Alerts are neither retracted nor repeated
    when corrections lower the total. `TASK_MINUTES` holds each task's cumulative minutes and alert
    count. A batch reads and rewrites only the affected partitions of ``ids_per_part`` task ids.
    """
    estimates = tasks.filter("originalestimate > 0")

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        task_entries = batch.dropna(subset=["task_id"]).select(
            "id", "task_id", "minutesspent"
        )
        partition_expr = id_range_partition(store, "task_id", ids_per_part)
        partitions = get_affected_partitions(task_entries, partition_expr)
        candidates = _get_overrun_candidates(
            task_entries, estimates, store.get(TASK_MINUTES, partitions)
        )
        alerts = materialize(
            _find_first_overruns(task_entries, materialize(candidates))
        )
        deltas = task_entries.groupBy("task_id").agg(
            total("minutesspent").alias("minutes")
        )
        deltas = lookup(
            deltas, alerts, "task_id", ["1L AS alerts"], key="task_id"
        ).fillna(0)
        run_in_parallel(
            store.spark,
            lambda: store.append(OVERRUN_ALERTS, alerts),
            lambda: add_to_totals(
                store,
                TASK_MINUTES,
                deltas,
                ["minutes", "alerts"],
                partition_expr,
                partitions,
            ),
        )

    return start_foreach_batch(entries, target, process_batch, trigger)


def _get_overrun_candidates(
    task_entries: DataFrame, estimates: DataFrame, totals: DataFrame | None
) -> DataFrame:
    """Return unalerted tasks that could overrun in this batch; only their entries need sorting."""
    positive_by_task = task_entries.filter("minutesspent > 0").groupBy("task_id")
    tasks = positive_by_task.agg(F.sum("minutesspent").alias("gain"))
    estimate_exprs = ["CAST(originalestimate AS bigint) AS estimate_minutes"]
    tasks = lookup(tasks, estimates, "task_id", estimate_exprs, how="inner")
    if totals is None:
        tasks = tasks.withColumn("so_far", lit(0))
    else:
        tasks = lookup(
            tasks, totals, "task_id", ["minutes AS so_far", "alerts"], key="task_id"
        )
        tasks = tasks.fillna(0).filter("alerts = 0")
    return tasks.filter("so_far + gain > estimate_minutes")


def _find_first_overruns(task_entries: DataFrame, candidates: DataFrame) -> DataFrame:
    lookup_cols = ["estimate_minutes", "so_far"]
    joined = lookup(
        task_entries, candidates, "task_id", lookup_cols, key="task_id", how="inner"
    )
    return (
        with_running_total(joined, "in_batch", col("minutesspent"), ["task_id"], ["id"])
        .filter("so_far + in_batch > estimate_minutes")
        .groupBy("task_id")
        .agg(
            F.min("id").alias("entry_id"),
            F.min("estimate_minutes").alias("estimate_minutes"),
            expr("min_by(so_far + in_batch, id) AS spent_minutes"),
        )
    )
