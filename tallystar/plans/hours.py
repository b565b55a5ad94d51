"""Aggregation of individual hour entries into daily facts."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    pmod,
    to_date,
    when,
    xxhash64,
)

from tallystar.functions.dates import DATE_PARTS, date_from_parts, date_parts
from tallystar.functions.measures import minutes_to_hours, total
from tallystar.operators.joins import lookup, semi_join_children, anti_join_children
from tallystar.plans.tasks import direct_hours_task_id

TARGET_COLUMNS = ("backlog_id", "story_id", "task_id")
DAY_AND_USER = (*DATE_PARTS, "user_full_name")
HOUR_COLUMNS = ("minutes_spent", *TARGET_COLUMNS, *DAY_AND_USER)

_EFFORTS = ("original_estimate", "effort_left", "effort_spent")
MEASURES = tuple(
    f"{effort}_{unit}" for effort in _EFFORTS for unit in ("minutes", "hours")
)

# Approximate number of rows that one Spark task aggregates in memory.
ROWS_PER_SLICE = 400_000

_TASK_BUCKETS = 4096


def estimate_num_partitions(rows: DataFrame, row_count: int) -> int:
    """Return the number of partitions needed for ``row_count`` rows, at least one per core."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(row_count / ROWS_PER_SLICE),
    )


def join_users(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_full_name`` to the entries, dropping those without a known user."""
    return lookup(
        entries, users, "user_id", ["fullname AS user_full_name"], how="inner"
    )


def daily_minutes(
    known_entries: DataFrame,
    num_partitions: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Sum minutes and count entries per original target, day and user name.

    Users with the same name are merged. ``num_partitions``, from `estimate_num_partitions`, sets
    the partition count for the aggregation. The ``carry`` columns are passed through, and must be
    functionally dependent on the target, day and user name.
    """
    group_cols = (*carry, *TARGET_COLUMNS, "day", "user_full_name")
    output_cols = (*carry, *TARGET_COLUMNS, *date_parts("day"), "user_full_name")
    return (
        _repartition_by_keys(
            known_entries.withColumn("day", to_date("date")), group_cols, num_partitions
        )
        .groupBy(*group_cols)
        .agg(
            total("minutesspent").alias("minutes_spent"),
            count("*").alias("entry_count"),
        )
        .select(*output_cols, "minutes_spent", "entry_count")
    )


def booked_task_id() -> Column:
    """Return the row's task id, falling back to the id of its story's direct-hours task."""
    return coalesce("task_id", direct_hours_task_id("story_id"))


def join_task_story(
    hours: DataFrame, tasks: DataFrame, dealt_by: str | None = None
) -> DataFrame:
    """Set each row's ``task_id`` and ``story_id`` from its booked task; keep unmatched rows as is.

    For ``dealt_by``, see `lookup`.
    """
    join_key = booked_task_id()
    lookup_cols = ["struct(task_id, story_id) AS booked"]
    joined = lookup(
        hours,
        tasks,
        join_key,
        lookup_cols,
        key="task_id",
        spread_nulls_by=DAY_AND_USER,
        dealt_by=dealt_by,
    )
    resolved_ids = {
        name: expr(f"IF(booked IS NULL, {name}, booked.{name})")
        for name in ("task_id", "story_id")
    }
    return joined.withColumns(resolved_ids).select(*HOUR_COLUMNS)


def daily_minutes_with_story(
    entries: DataFrame, users: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Apply `daily_minutes` and `join_task_story` to known users' entries in a single shuffle.

    The aggregation and the task join share one partitioning. Only skewed tasks with more than
    `ROWS_PER_SLICE` entries, found by an initial count, are spread out and shuffled twice.
    """
    row_count, skewed_ids = _find_skewed_tasks(
        entries.select(booked_task_id().alias("booked"))
    )
    known_entries = join_users(entries, users)
    is_skewed = booked_task_id().isin(skewed_ids).eqNullSafe(True)
    partition_key = coalesce(booked_task_id(), xxhash64(*DAY_AND_USER))
    non_skewed = (
        known_entries.filter(~is_skewed)
        .select(*TARGET_COLUMNS, *date_parts("date"), "user_full_name", "minutesspent")
        .repartition(estimate_num_partitions(entries, row_count), partition_key)
        .withColumns({"place": partition_key, "date": date_from_parts()})
    )
    totals = join_task_story(
        daily_minutes(non_skewed, carry=["place"]), tasks, dealt_by="place"
    )
    if skewed_ids:
        totals = totals.union(
            join_task_story(daily_minutes(known_entries.filter(is_skewed)), tasks)
        )
    return totals


def stories_with_direct_hours(stories: DataFrame, hours: DataFrame) -> DataFrame:
    """Return stories with time booked without a task. Works before or after `join_task_story`."""
    is_direct = isnull("task_id") | (col("task_id") == direct_hours_task_id("story_id"))
    return semi_join_children(stories, hours.filter(is_direct), "story_id")


def tasks_without_hours(tasks: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the tasks that have no booked time."""
    return anti_join_children(tasks, hours, "task_id", key="task_id")


def build_zero_hour_rows(tasks: DataFrame) -> DataFrame:
    """Build an undated row of 0 minutes for each task, so that it appears in the hours view."""
    return tasks.selectExpr(
        "0L AS minutes_spent",
        "CAST(NULL AS bigint) AS backlog_id",
        "story_id",
        "task_id",
        *(f"CAST(NULL AS int) AS {part}" for part in DATE_PARTS),
        "CAST(NULL AS string) AS user_full_name",
    )


def build_effort_facts(
    hours: DataFrame,
    members: DataFrame,
    member_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute `MEASURES` per task, day and user name, preceded by the task's ``member_cols``.

    ``members`` has one row per fact-eligible task, with its estimate and effort left; unmatched
    hours are dropped. A task determines its story, so this one join serves both dimensions.

    Estimate and effort left are repeated on every fact of a task, multiplied by the number of
    ``hours`` rows aggregated into it. They are non-additive task attributes and must not be summed.

    ``num_partitions``, from `estimate_num_partitions`, sets the aggregation's partition count.
    """
    booked = _repartition_by_keys(
        _select_booked_minutes(hours), ("booked", *DAY_AND_USER), num_partitions
    )
    return _compute_measures(booked, members, member_cols)


def build_effort_facts_single_shuffle(
    hours: DataFrame,
    members: DataFrame,
    member_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Like `build_effort_facts` with one shuffle instead of two, for ``hours`` cheap to rescan.

    The aggregation and the member join share one partitioning. Only skewed tasks with more than
    `ROWS_PER_SLICE` rows, found by an initial count, are spread out and shuffled twice.

    ``members`` is not shuffled if it already has ``num_partitions`` partitions by ``task_id``.
    """
    booked = _select_booked_minutes(hours).dropna(subset=["booked"])
    row_count, skewed_ids = _find_skewed_tasks(booked)
    num_partitions = num_partitions or estimate_num_partitions(booked, row_count)
    non_skewed = booked.filter(~col("booked").isin(skewed_ids)).repartition(
        num_partitions, "booked"
    )
    facts = _compute_measures(non_skewed, members, member_cols)
    return facts.union(
        build_effort_facts(
            hours.filter(booked_task_id().isin(skewed_ids)), members, member_cols
        )
    )


def _find_skewed_tasks(rows: DataFrame) -> tuple[int, list[int]]:
    """Return the row count and the ``booked`` task ids with more than `ROWS_PER_SLICE` rows.

    Rows are counted per hash bucket first, so per-task counts are needed only in large buckets.
    """
    bucket = pmod(F.hash("booked"), _TASK_BUCKETS)
    row_count, large_buckets = _get_large_group_stats(rows, bucket)
    if not large_buckets:
        return row_count, []
    _, skewed_ids = _get_large_group_stats(
        rows.filter(bucket.isin(large_buckets)), col("booked")
    )
    return row_count, skewed_ids


def _get_large_group_stats(rows: DataFrame, key: Column) -> tuple[int, list[int]]:
    group_counts = rows.groupBy(key.alias("key")).count()
    return group_counts.agg(
        total("count"), collect_list(when(col("count") > ROWS_PER_SLICE, col("key")))
    ).first()


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys`` if ``num_partitions`` is given.

    Spark sizes partitions by compressed bytes, but an aggregation needs many times that in memory.
    """
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def _select_booked_minutes(hours: DataFrame) -> DataFrame:
    return hours.select(
        booked_task_id().alias("booked"), *DAY_AND_USER, "minutes_spent"
    )


def _compute_measures(
    booked: DataFrame, members: DataFrame, member_cols: Sequence[str]
) -> DataFrame:
    daily_totals = booked.groupBy("booked", *DAY_AND_USER).agg(
        F.sum("minutes_spent").alias("effort_spent_minutes"), count("*").alias("merged")
    )
    lookup_cols = [*member_cols, "original_estimate", "effort_left"]
    return (
        lookup(daily_totals, members, "booked", lookup_cols, key="task_id", how="inner")
        .selectExpr(
            "*",
            "merged * original_estimate AS original_estimate_minutes",
            "merged * effort_left AS effort_left_minutes",
        )
        .withColumns(
            {f"{name}_hours": minutes_to_hours(f"{name}_minutes") for name in _EFFORTS}
        )
        .select(*member_cols, *MEASURES, *DAY_AND_USER)
    )
