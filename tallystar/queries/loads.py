"""Queries for initial warehouse loads, refreshes and post-refresh audits."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from tallystar.operators.dimension import LoadAction, read_with_outcome
from tallystar.operators.hooks import purge_vanished
from tallystar.operators.joins import lookup, union_all
from tallystar.plans import extract, monthly, refresh, warehouse
from tallystar.plans.adoption import adopt_warehouse
from tallystar.plans.hours import DAY_AND_USER, MEASURES
from tallystar.plans.load_log import LOAD_LOG
from tallystar.plans.preview import preview_stories
from tallystar.plans.refresh import HOURS_VIEW, Milestone
from tallystar.plans.repair import RepairedExport
from tallystar.plans.states import DONE, STATE_NAMES
from tallystar.plans.upgrades import Upgrade, get_added_columns, apply_upgrades
from tallystar.plans.warehouse import (
    HOURS,
    STORIES,
    STORY_COLUMN_MAPPING,
    TASK_COLUMN_MAPPING,
    TASKS,
)
from tallystar.queries.exports import (
    CURRENT_EXPORT_TIME,
    MIN_SOURCE_ID,
    NEXT_DAY_TIME,
    PREVIOUS_EXPORT_TIME,
    read_current_export,
    in_order,
    read_legacy_tables,
    create_store,
    create_target_folder,
    read_previous_export,
)
from tallystar.reports import warehouse_audit
from tallystar.sources.export import TrackerExport
from tallystar.sources.store import TableStore

FACT_KEY = ("story_id", "task_id", *DAY_AND_USER)
LOAD_TRACE = ("outcome", "lastupdated", "id", "first_id")

WITH_PRODUCT_AND_PARENT = Upgrade(
    2, STORIES, {name: name for name in ("product_id", "product_name", "parent_name")}
)


class _SimulatedInterruptError(Exception):
    """Raised to simulate an interrupted refresh."""


def hours_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on an empty warehouse and return the published hours view."""
    refresh.refresh_warehouse(
        read_current_export(spark, folder),
        create_target_folder(spark),
        CURRENT_EXPORT_TIME,
    )
    return spark.table(HOURS_VIEW)


def task_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the task dimension after its initial load."""
    return _load_tasks(
        read_current_export(spark, folder),
        CURRENT_EXPORT_TIME,
        create_target_folder(spark),
    ).read(TASKS.table)


def story_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the story dimension after its initial load."""
    store = _load_stories(
        read_current_export(spark, folder),
        CURRENT_EXPORT_TIME,
        create_target_folder(spark),
    )
    return store.read(STORIES.table)


def hours_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours fact table after its initial load, with surrogate and natural keys."""
    store = refresh.refresh_warehouse(
        read_current_export(spark, folder),
        create_target_folder(spark),
        CURRENT_EXPORT_TIME,
    )
    facts = warehouse.with_natural_ids(store.read(HOURS.table), store)
    return facts.select("id", "lastupdated", "s_id", "t_id", *FACT_KEY, *MEASURES)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load both exports in order and return the hours view, retaining source-deleted rows."""
    _refresh_in_order(spark, folder)
    return spark.table(HOURS_VIEW)


def refresh_task_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Load both exports and return the task dimension with each row's second-load outcome."""
    target = create_target_folder(spark)
    initial_store, refreshed_store = (
        _load_tasks(*run, target) for run in in_order(spark, folder)
    )
    tasks = with_initial_id(
        read_with_outcome(refreshed_store, TASKS),
        initial_store.read(TASKS.table),
        TASKS.keys,
    )
    return tasks.select(*TASK_COLUMN_MAPPING, *LOAD_TRACE)


def refresh_story_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Load both exports and return the story dimension with each row's second-load outcome."""
    target = create_target_folder(spark)
    initial_store, refreshed_store = (
        _load_stories(*run, target) for run in in_order(spark, folder)
    )
    stories = with_initial_id(
        read_with_outcome(refreshed_store, STORIES),
        initial_store.read(STORIES.table),
        STORIES.keys,
    )
    return stories.select(*STORY_COLUMN_MAPPING, *LOAD_TRACE)


def refresh_hours_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Load both exports and return the hours fact table with each row's second-load outcome."""
    initial_store, refreshed_store = _refresh_in_order(spark, folder)
    facts = with_initial_id(
        read_with_outcome(refreshed_store, HOURS),
        initial_store.read(HOURS.table),
        HOURS.keys,
    )
    return warehouse.with_natural_ids(facts, refreshed_store).select(
        *FACT_KEY, *MEASURES, *LOAD_TRACE
    )


def refresh_unchanged_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same export twice and return the load log with each table's row count per run."""
    export = read_current_export(spark, folder)
    target = create_target_folder(spark)
    table_stats = []
    for run_no, load_time in enumerate((CURRENT_EXPORT_TIME, NEXT_DAY_TIME), start=1):
        store = refresh.refresh_warehouse(export, target, load_time)
        table_stats += [
            store.read(dimension.table).selectExpr(
                f"{run_no} AS run_no",
                f"'{dimension.table}' AS table_name",
                "count(*) AS stored_rows",
                "max(lastupdated) AS latest_update",
            )
            for dimension in warehouse.WAREHOUSE_TABLES
        ]
    load_log = store.read(LOAD_LOG).drop("load_time", "last_id")
    return load_log.join(union_all(table_stats), ["run_no", "table_name"])


def refresh_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the hours view by project after an interrupted refresh and after its restart."""

    def interrupt_before_fact_load(milestone: Milestone) -> None:
        if milestone is Milestone.DIMENSIONS_LOADED:
            raise _SimulatedInterruptError

    def summarize_by_project(phase: str) -> DataFrame:
        view = refresh.open_hours_view(spark, target)
        return view.groupBy(lit(phase).alias("moment"), "project_id").agg(
            count("*").alias("report_rows"),
            count_distinct("story_id").alias("story_count"),
            count_distinct("task_id").alias("task_count"),
            count_if(col("task_state") == STATE_NAMES[DONE]).alias("done_rows"),
            F.sum("effort_spent_minutes").alias("spent_minutes"),
        )

    export = read_current_export(spark, folder)
    target = create_target_folder(spark)
    refresh.refresh_warehouse(
        read_previous_export(spark, folder), target, PREVIOUS_EXPORT_TIME
    )
    with suppress(_SimulatedInterruptError):
        refresh.refresh_warehouse(
            export, target, CURRENT_EXPORT_TIME, on_progress=interrupt_before_fact_load
        )
    interrupted_summary = summarize_by_project("stopped")
    refresh.refresh_warehouse(export, target, CURRENT_EXPORT_TIME)
    return interrupted_summary.unionByName(summarize_by_project("restarted"))


def refresh_with_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Load both exports, purging source-deleted rows; return the view with fact load times."""
    _, store = _refresh_in_order(spark, folder, after_load=purge_vanished)
    view = replace(warehouse.HOURS_STAR, shown=["lastupdated"]).read(store)
    return view.selectExpr("* EXCEPT (lastupdated)", "lastupdated")


def refresh_changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Report which months of daily totals the current export added, replaced, removed or kept."""
    store = create_store(spark)
    for export, _ in in_order(spark, folder):
        monthly.refresh_months(store, export.entries)
    return monthly.summarize_month_refresh(store)


def upgrade_warehouse_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Return the story dimension after adding product and parent columns between two loads."""
    target = create_target_folder(spark)
    upgrades = [WITH_PRODUCT_AND_PARENT]
    initial_store = _load_stories(
        read_previous_export(spark, folder), PREVIOUS_EXPORT_TIME, target
    )
    upgraded_store = TableStore(spark, target)
    apply_upgrades(upgraded_store, upgrades)
    upgraded_store.commit()
    refreshed_store = _load_stories(
        read_current_export(spark, folder), CURRENT_EXPORT_TIME, target, upgrades
    )
    stories = with_initial_id(
        read_with_outcome(refreshed_store, STORIES),
        initial_store.read(STORIES.table),
        STORIES.keys,
    )
    return stories.select("story_id", *WITH_PRODUCT_AND_PARENT.columns, *LOAD_TRACE)


def adopt_legacy_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate and refresh a legacy warehouse; return the view with fact ids and load times."""
    export = read_current_export(spark, folder)
    target = create_target_folder(spark)
    adopt_warehouse(
        read_legacy_tables(spark, folder),
        export,
        target,
        CURRENT_EXPORT_TIME,
        MIN_SOURCE_ID,
    )
    store = refresh.refresh_warehouse(export, target, CURRENT_EXPORT_TIME)
    view = replace(warehouse.HOURS_STAR, shown=["id", "lastupdated"]).read(store)
    return view.selectExpr("* EXCEPT (id, lastupdated)", "id", "lastupdated")


def minutes_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the minutes in the refreshed hours view against the source, by month."""
    _, store = _refresh_in_order(spark, folder)
    return warehouse_audit.minutes_reconciliation(
        store, read_current_export(spark, folder).entries
    )


def stale_fact_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts retained by a refresh but no longer in the source, each with its cause."""
    _, store = _refresh_in_order(spark, folder)
    return warehouse_audit.stale_fact_causes(store)


def legacy_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Compute legacy story hashes (undelimited concatenation) and flag the changes they miss."""
    previous_stories, current_stories = (
        preview_stories(RepairedExport(export)) for export, _ in in_order(spark, folder)
    )
    return warehouse_audit.audit_concat_hashes(
        previous_stories, current_stories, "story_id"
    )


def with_initial_id(
    rows: DataFrame, initial_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each natural key's surrogate id from the initial load, to show that ids are stable."""
    natural_key = struct(*keys)
    initial_ids = initial_rows.select(natural_key.alias("natural_key"), "id")
    return lookup(rows, initial_ids, natural_key, ["id AS first_id"], key="natural_key")


def _refresh_in_order(
    spark: SparkSession, folder: str, after_load: LoadAction | None = None
) -> list[TableStore]:
    """Load both exports into one new warehouse and return its snapshot after each run."""
    target = create_target_folder(spark)
    return [
        refresh.refresh_warehouse(export, target, load_time, after_load=after_load)
        for export, load_time in in_order(spark, folder)
    ]


def _load_tasks(export: TrackerExport, load_time: datetime, target: str) -> TableStore:
    store = TableStore(export.spark, target)
    extract.extract_members(store, RepairedExport(export))
    warehouse.load_tasks(store, load_time)
    store.commit()
    return store


def _load_stories(
    export: TrackerExport,
    load_time: datetime,
    target: str,
    upgrades: Sequence[Upgrade] = (),
) -> TableStore:
    store = TableStore(export.spark, target)
    apply_upgrades(store, upgrades)
    extract.extract_tasks(store, RepairedExport(export))
    warehouse.load_stories(store, load_time, added=get_added_columns(upgrades, STORIES))
    store.commit()
    return store
