"""Queries for the extract tables, built by repairing each level of an export's hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.joins import union_all
from tallystar.plans import extract, placeholders
from tallystar.plans.backlogs import check_parent_links
from tallystar.plans.rejects import REJECTED_HOURS, validate_tasks, get_rejected_entries
from tallystar.plans.repair import RepairedExport
from tallystar.queries.exports import (
    read_current_export,
    create_store,
    read_previous_export,
    repair_current_export,
)


def split_backlogs(spark: SparkSession, folder: str) -> DataFrame:
    """Split backlogs into product, project and sprint tables and flag broken parent links."""
    store = create_store(spark)
    extract.extract_backlogs(store, read_current_export(spark, folder))
    store.commit()
    return check_parent_links(
        *map(store.read, ("ex_product", "ex_project", "ex_sprint"))
    )


def conform_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Return stories with state names, labels, parent name and missing hierarchy levels filled."""
    return _extract_stories(repair_current_export(spark, folder))


def conform_stories_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the stories of the previous export, whose legacy schema has no sprint column."""
    return _extract_stories(RepairedExport(read_previous_export(spark, folder)))


def conform_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return tasks with effort defaults, sprint and story, plus a placeholder per empty story."""
    store = create_store(spark)
    extract.extract_tasks(store, repair_current_export(spark, folder))
    store.commit()
    return store.read("ex_task")


def conform_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals linked to a task and story, plus a zero row per task with no hours."""
    store = create_store(spark)
    extract.extract_hours(store, repair_current_export(spark, folder))
    store.commit()
    return store.read("ex_hourentry")


def rejected_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine time entries that cannot load into the fact table; return them with a reason."""
    store = create_store(spark)
    repaired_export = repair_current_export(spark, folder)
    entries = repaired_export.export.entries
    users = repaired_export.export.users
    stories = union_all(
        [repaired_export.placed_stories, repaired_export.placeholder_stories]
    )
    tasks = validate_tasks(repaired_export.possible_tasks, stories)
    store.replace(REJECTED_HOURS, get_rejected_entries(entries, users, tasks))
    store.commit()
    return store.read(REJECTED_HOURS).selectExpr(
        "id AS entry_id", "reason", "minutesspent", "date", "user_id"
    )


def placeholder_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return every placeholder the repair creates, with its stable id and descending dense id."""
    return placeholders.placeholder_members(repair_current_export(spark, folder))


def _extract_stories(repaired_export: RepairedExport) -> DataFrame:
    store = create_store(repaired_export.export.spark)
    extract.extract_stories(store, repaired_export)
    store.commit()
    return store.read("ex_story")
