"""Maintain the hours fact table from streaming entries; the other five source tables are static."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.dates import UNDATED, date_from_parts, month_label
from tallystar.operators.dimension import upsert_partitions
from tallystar.operators.joins import lookup, semi_join_children, anti_join_children
from tallystar.parallel import run_in_parallel
from tallystar.plans import hours, warehouse
from tallystar.plans.extract import extract_tasks
from tallystar.plans.rejects import REJECTED_HOURS, validate_tasks, get_rejected_entries
from tallystar.plans.repair import RepairedExport
from tallystar.plans.warehouse import FACT_FOREIGN_KEYS, HOURS, STORIES, TASKS
from tallystar.scratch import materialize, scratch_scope
from tallystar.sources.export import TrackerExport
from tallystar.sources.store import TableStore, repartition_by_label
from tallystar.streaming.daily_minutes import DAILY_MINUTES, add_daily_minutes
from tallystar.streaming.runner import (
    IDS_PER_PARTITION,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
    id_range_partition,
    get_affected_partitions,
)

# Every bookable task, with its story's surrogate key and its `validate_tasks` result.
_MEMBERS = "possible_tasks"

# Surrogate keys are sparser than tracker ids, so their partition ranges are wider by this factor.
_SURROGATE_SPACING = 16


def maintain_hours_fact(
    entries: DataFrame,
    tracker: TrackerExport,
    target: str,
    clock: Callable[[], datetime] = datetime.now,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ids_per_part: int = IDS_PER_PARTITION,
) -> StreamingQuery:
    """Keep the warehouse in ``target`` equivalent to an initial load of all entries received.

    The first run loads the dimensions and a zero-hour row for every task. Each batch then inserts
    missing placeholder tasks, stages facts for the tasks it references, deletes their zero-hour
    rows, and quarantines entries it cannot load. Facts are partitioned by month; tasks and undated
    facts by id range (see `IDS_PER_PARTITION`). A batch rewrites only the affected partitions.
    The entries in ``tracker`` are never read.
    """
    store = TableStore(tracker.spark, target)
    task_partition = id_range_partition(store, "task_id", ids_per_part)
    undated_partition = concat(
        lit(f"{UNDATED}-"),
        id_range_partition(store, f"t_id div {_SURROGATE_SPACING}", ids_per_part),
    )
    if HOURS.table not in store:
        with scratch_scope():
            _initialize_warehouse(
                store,
                RepairedExport(tracker),
                clock(),
                task_partition,
                undated_partition,
            )
    elif _MEMBERS not in store:
        raise FileExistsError(
            f"{target} holds a warehouse that is refreshed from full exports."
        )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        load_time = clock()
        task_refs = batch.select(
            hours.booked_task_id().alias("task_id"), "user_id"
        ).dropna()
        id_ranges = get_affected_partitions(task_refs, task_partition)
        task_refs = hours.join_users(task_refs, tracker.users)
        tasks = semi_join_children(
            store.read(_MEMBERS, id_ranges), task_refs, "task_id", key="task_id"
        )
        tasks = materialize(tasks)
        months, *_ = run_in_parallel(
            store.spark,
            lambda: add_daily_minutes(store, batch, tracker.users),
            lambda: _add_direct_hours_tasks(
                store, tasks, id_ranges, load_time, task_partition
            ),
            lambda: store.append(
                REJECTED_HOURS, get_rejected_entries(batch, tracker.users, tasks)
            ),
        )
        keyed_tasks = _with_task_keys(tasks, store.read(TASKS.table, id_ranges))
        _upsert_facts(store, keyed_tasks, months, load_time, undated_partition)

    return start_foreach_batch(entries, target, process_batch, trigger)


def _initialize_warehouse(
    store: TableStore,
    repaired: RepairedExport,
    load_time: datetime,
    task_partition: Column,
    undated_partition: Column,
) -> None:
    extract_tasks(store, repaired)
    run_in_parallel(
        store.spark,
        lambda: warehouse.load_tasks(store, load_time),
        lambda: warehouse.load_stories(store, load_time),
    )
    tasks = validate_tasks(repaired.possible_tasks, store.read("ex_story"))
    tasks = lookup(
        tasks, store.read(STORIES.table), "story_id", ["id AS s_id"], key="story_id"
    )
    run_in_parallel(
        store.spark,
        lambda: store.replace_parts(
            _MEMBERS, repartition_by_label(tasks, task_partition)
        ),
        lambda: store.replace_parts(
            TASKS.table, repartition_by_label(store.read(TASKS.table), task_partition)
        ),
    )
    keyed_tasks = _with_task_keys(store.read(_MEMBERS), store.read(TASKS.table))
    zero_rows = hours.build_effort_facts(
        hours.build_zero_hour_rows(keyed_tasks), keyed_tasks, list(FACT_FOREIGN_KEYS)
    )
    partitions = get_affected_partitions(keyed_tasks, undated_partition)
    upsert_partitions(
        store, HOURS, zero_rows, load_time, part=undated_partition, parts=partitions
    )
    store.commit()


def _with_task_keys(tasks: DataFrame, task_dim: DataFrame) -> DataFrame:
    """Return the tasks that can have facts, with their surrogate key ``t_id``."""
    tasks = tasks.dropna(subset=["s_id"])
    select_exprs = ["id AS t_id"]
    return materialize(
        lookup(tasks, task_dim, "task_id", select_exprs, key="task_id", how="inner")
    )


def _add_direct_hours_tasks(
    store: TableStore,
    tasks: DataFrame,
    id_ranges: set[str],
    load_time: datetime,
    task_partition: Column,
) -> None:
    placeholders = warehouse.stage_tasks(tasks.filter("task_id < 0"))
    missing = placeholders.join(
        store.read(TASKS.table, id_ranges), "task_id", "left_anti"
    )
    if partitions := get_affected_partitions(missing, task_partition):
        upsert_partitions(
            store, TASKS, missing, load_time, part=task_partition, parts=partitions
        )


def _upsert_facts(
    store: TableStore,
    tasks: DataFrame,
    months: set[str],
    load_time: datetime,
    undated_partition: Column,
) -> None:
    """Upsert facts for the given tasks and months, and delete the tasks' zero-hour rows."""
    totals = store.read(DAILY_MINUTES, months | {UNDATED})
    staged = materialize(
        hours.build_effort_facts_single_shuffle(totals, tasks, list(FACT_FOREIGN_KEYS))
    )

    # A fact with a null date and user name has the same key as the zero-hour row and overwrites it.
    has_zero_row_key = "date_year IS NULL AND user_full_name IS NULL"
    zero_rows = store.read(
        HOURS.table, get_affected_partitions(tasks, undated_partition)
    ).filter(has_zero_row_key)
    booked_tasks = anti_join_children(
        tasks, staged.filter(has_zero_row_key), "t_id", key="t_id"
    )
    to_delete = materialize(zero_rows.join(booked_tasks, "t_id", "left_semi"))

    partition_expr = when(isnull("date_year"), undated_partition).otherwise(
        month_label(date_from_parts())
    )
    partitions = get_affected_partitions(
        staged.union(to_delete.select(*staged.columns)), partition_expr
    )
    if partitions:
        upsert_partitions(
            store,
            HOURS,
            staged,
            load_time,
            part=partition_expr,
            parts=partitions,
            retired=to_delete,
        )
