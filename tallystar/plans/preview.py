"""Preview the output of an export's initial load without writing a warehouse.

Reports on a single export need neither surrogate keys nor hashes, so they use these cheaper plans.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date, trunc, zeroifnull

from tallystar.functions.dates import date_parts, month_parts
from tallystar.functions.measures import total
from tallystar.operators.checks import is_complete
from tallystar.operators.joins import lookup, union_all
from tallystar.plans import hours
from tallystar.plans.repair import RepairedExport
from tallystar.plans.warehouse import (
    STORY_REQUIRED_COLUMNS,
    STORY_COLUMN_MAPPING,
    TASK_REQUIRED_COLUMNS,
    TASK_COLUMN_MAPPING,
    stage_stories,
)
from tallystar.scratch import materialize


def preview_stories(repaired: RepairedExport) -> DataFrame:
    """Return the rows of the story dimension, without its metadata columns."""
    return stage_stories(repaired.all_stories).filter(
        is_complete(STORY_REQUIRED_COLUMNS)
    )


def preview_hours_view(repaired: RepairedExport) -> DataFrame:
    """Return the rows of the hours view."""
    zero_hour_tasks = hours.tasks_without_hours(
        repaired.listed_tasks, repaired.known_entries
    )
    entries = repaired.export.entries
    num_partitions = hours.estimate_num_partitions(
        entries, entries.count() + repaired.export.tasks.count()
    )
    daily_totals = hours.daily_minutes(repaired.known_entries, num_partitions)
    return _build_hours_view(
        repaired,
        union_all([daily_totals, hours.build_zero_hour_rows(zero_hour_tasks)]),
        num_partitions,
    )


def preview_time_spent(repaired: RepairedExport) -> DataFrame:
    """Return a cheaper subset of the hours view for reports on time spent.

    Omitting estimates and effort left means the entries are aggregated only once, and omitting
    zero-hour rows means they are scanned only once.
    """
    hours_df = repaired.known_entries.select(
        *hours.TARGET_COLUMNS,
        *date_parts("date"),
        "user_full_name",
        zeroifnull("minutesspent").alias("minutes_spent"),
    )
    view = _build_hours_view(repaired, hours_df)
    return view.drop(
        *(name for name in hours.MEASURES if not name.startswith("effort_spent"))
    )


def preview_monthly_time(repaired: RepairedExport) -> DataFrame:
    """Return the hours view's time spent per task, month and user, including zero-hour rows.

    The entries are scanned once and aggregated before any join.
    """
    month = trunc(to_date("date"), "month").alias("month")
    totals = repaired.export.entries.groupBy(
        hours.booked_task_id().alias("task_id"), month, "user_id"
    )
    totals = totals.agg(total("minutesspent").alias("effort_spent_minutes"))
    totals = materialize(hours.join_users(totals, repaired.export.users))
    zero_hour_tasks = hours.tasks_without_hours(repaired.listed_tasks, totals)
    monthly_df = union_all(
        [totals, zero_hour_tasks.selectExpr("task_id", "0L AS effort_spent_minutes")]
    )
    monthly_df = monthly_df.select(
        "task_id", *month_parts("month"), "user_full_name", "effort_spent_minutes"
    )
    return lookup(
        monthly_df,
        _get_fact_eligible_tasks(repaired),
        "task_id",
        STORY_COLUMN_MAPPING,
        key="task_id",
        how="inner",
    )


def _get_fact_eligible_tasks(repaired: RepairedExport) -> DataFrame:
    """Return the tasks that can have facts, joined to their story's columns."""
    tasks = repaired.possible_tasks.withColumnRenamed("state", "task_state").drop(
        "sprint_id"
    )
    story_cols = [name for name in STORY_COLUMN_MAPPING if name != "story_id"]
    return lookup(
        tasks.filter(is_complete(TASK_REQUIRED_COLUMNS)),
        preview_stories(repaired),
        "story_id",
        story_cols,
        key="story_id",
        how="inner",
    )


def _build_hours_view(
    repaired: RepairedExport, hours_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    dimension_cols = [*STORY_COLUMN_MAPPING, *TASK_COLUMN_MAPPING]
    facts = hours.build_effort_facts(
        hours_df, _get_fact_eligible_tasks(repaired), dimension_cols, num_partitions
    )
    return facts.select(*hours.MEASURES, *hours.DAY_AND_USER, *dimension_cols)
