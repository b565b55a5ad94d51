"""Booking activity reports: active users and tasks, booking durations and inferred teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
)

from tallystar.functions.dates import MONTH_PARTS, month_parts
from tallystar.operators.components import connected_components
from tallystar.operators.joins import lookup
from tallystar.scratch import materialize

DAILY_ACTIVITY = "daily_activity"

# Each theta sketch retains at most 2^13 hashes (64 KB), giving a standard error of 1.1%.
_HLL_LG_CONFIG_K = 13
_DISTINCT_COUNT_COLUMNS = {"active_users": "user_id", "active_tasks": "task_id"}

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def daily_activity(entries_df: DataFrame) -> DataFrame:
    """Return the entry count and mergeable sketches of distinct users and tasks per day.

    Theta sketches retain the smallest hashes, so row order and duplicates do not affect them.
    """
    sketches = (
        theta_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    return (
        entries_df.dropna(subset=["date"])
        .groupBy(to_date("date").alias("day"))
        .agg(count("*").alias("entry_count"), *sketches)
    )


def estimate_active_counts(daily_df: DataFrame) -> DataFrame:
    """Estimate active users and tasks per day, month, year and overall from `daily_activity`."""
    periods_expr = """stack(4, 'day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year'),
                          'all', NULL) AS (grain, period_start)"""
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, _HLL_LG_CONFIG_K)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    )
    return (
        daily_df.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(F.sum("entry_count").alias("entry_count"), *estimates)
    )


def compute_booking_quantiles(entries_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of booking duration per target type and month."""
    target_expr = """CASE WHEN task_id IS NOT NULL THEN 'task'
                     WHEN story_id IS NOT NULL THEN 'story'
                     WHEN backlog_id IS NOT NULL THEN 'backlog'
                     ELSE 'none' END AS target"""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "minutesspent", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        entries_df.dropna(subset=["minutesspent"])
        .groupBy(expr(target_expr), *month_parts("date"))
        .agg(
            count("*").alias("entry_count"),
            quantiles.alias("quantiles"),
            F.max("minutesspent").alias("max_minutes"),
        )
        .selectExpr(
            "target",
            *MONTH_PARTS,
            "entry_count",
            *(
                f"quantiles[{index}] AS p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
            "max_minutes",
        )
    )


def team_components(
    entries_df: DataFrame, users_df: DataFrame, max_users_per_task: int = 20
) -> DataFrame:
    """Assign each user to a team, defined as a connected component of users who share tasks.

    Tasks with more than ``max_users_per_task`` users are excluded because they represent general
    overhead and do not indicate team membership.
    """
    task_users_df = entries_df.filter("task_id IS NOT NULL AND minutesspent > 0")
    task_users_df = task_users_df.select("task_id", "user_id").distinct()
    task_users_df = materialize(
        lookup(task_users_df, users_df, "user_id", [], how="inner")
    )
    shared_tasks_df = materialize(
        task_users_df.groupBy("task_id")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("users"))
        .filter(col("users").between(2, max_users_per_task))
    )
    # Linking a task's users to its lowest user ID gives the same components as linking all pairs.
    edges_df = lookup(
        task_users_df,
        shared_tasks_df,
        "task_id",
        ["first_user AS a"],
        key="task_id",
        how="inner",
    )
    teams_df = materialize(
        connected_components(users_df, edges_df.selectExpr("a", "user_id AS b"))
    )
    team_sizes_df = materialize(teams_df.groupBy("component").count())
    return lookup(
        teams_df, team_sizes_df, "component", ["count"], key="component"
    ).selectExpr("id AS user_id", "component AS team_id", "count AS team_size")
