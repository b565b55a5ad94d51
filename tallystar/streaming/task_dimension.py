"""Maintain the task dimension from a stream of exported rows, keeping the latest row per task."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tallystar.operators.dimension import upsert_partitions
from tallystar.plans.states import state_name
from tallystar.plans.warehouse import TASKS
from tallystar.sources.schemas import TRACKER_SCHEMAS
from tallystar.sources.store import TableStore
from tallystar.streaming.runner import (
    IDS_PER_PARTITION,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
    id_range_partition,
    get_affected_partitions,
)

TIMESTAMPED_TASK_SCHEMA = StructType(
    [*TRACKER_SCHEMAS["tasks"], StructField("exported_at", TimestampNTZType())]
)


def maintain_task_dimension(
    tasks: DataFrame,
    target: str,
    clock: Callable[[], datetime] = datetime.now,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ids_per_part: int = IDS_PER_PARTITION,
) -> StreamingQuery:
    """Upsert `TIMESTAMPED_TASK_SCHEMA` rows into ``di_task``. Rows may arrive out of order.

    ``seen_at`` is the export time of a task's current values. Rows are never deleted. A batch
    reads and rewrites only the affected partitions of ``ids_per_part`` task ids.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        versions = batch.select(
            col("id").alias("task_id"),
            col("name").alias("task_name"),
            state_name("state").alias("task_state"),
            col("exported_at").alias("seen_at"),
        )
        partition_expr = id_range_partition(store, "task_id", ids_per_part)
        partitions = get_affected_partitions(versions, partition_expr)
        if (existing := store.get(TASKS.table, partitions)) is not None:
            matched = existing.join(versions, "task_id", "left_semi")
            versions = versions.unionByName(matched.select(*versions.columns))
        # Break ties by value so conflicting rows from the same export resolve deterministically.
        latest = F.max(struct("seen_at", "task_name", "task_state")).alias("newest")
        staged = versions.groupBy("task_id").agg(latest).select("task_id", "newest.*")
        staged = staged.select(*versions.columns)
        upsert_partitions(
            store, TASKS, staged, clock(), part=partition_expr, parts=partitions
        )

    return start_foreach_batch(tasks, target, process_batch, trigger)
