"""Story flow metrics per project: progress, cycle time and work in progress."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lead

from tallystar.functions.dates import date_from_parts, week_start
from tallystar.functions.measures import share, total
from tallystar.plans.states import BLOCKED, DONE, STATE_NAMES


def project_status(story_dimension: DataFrame) -> DataFrame:
    """Aggregate story counts, points and value per project, excluding placeholder stories."""
    is_done = _is_in_state(DONE)
    return (
        story_dimension.filter("story_id > 0")
        .groupBy("project_id", "project_name")
        .agg(
            count("*").alias("story_count"),
            count_if(is_done).alias("done_count"),
            count_if(_is_in_state(BLOCKED)).alias("blocked_count"),
            expr("count_if(NOT story_points_present) AS unestimated_count"),
            expr("count_if(sprint_id < 0) AS unplanned_count"),
            total("story_points").alias("total_points"),
            total("story_points", where=is_done).alias("done_points"),
            total("story_value").alias("total_value"),
            total("story_value", where=is_done).alias("done_value"),
        )
        .withColumn("done_share", share("done_points", "total_points"))
    )


def story_cycle_time(view: DataFrame) -> DataFrame:
    """Compute per-project cycle time of completed stories, in days from first to last booking.

    Percentiles are exact. They are computed from a histogram of cycle times, whose size is
    bounded by the date range rather than the number of stories.
    """
    cycle_times = (
        _get_worked_days(view.filter(_is_in_state(DONE)))
        .groupBy("project_id", "story_id")
        .agg(expr("datediff(max(day), min(day)) + 1 AS days"))
    )
    project_window = Window.partitionBy("project_id")
    histogram = (
        cycle_times.groupBy("project_id", "days")
        .count()
        .withColumn("up_to", F.sum("count").over(project_window.orderBy("days")))
        .withColumn("stories", F.sum("count").over(project_window))
    )
    return histogram.groupBy("project_id").agg(
        F.sum("count").alias("story_count"),
        expr("sum(count * days) / sum(count) AS mean_days"),
        *(
            expr(
                f"min(days) FILTER (WHERE 100 * up_to >= {percentile} * stories) AS p{percentile}_days"
            )
            for percentile in (50, 85)
        ),
        F.max("days").alias("max_days"),
    )


def weekly_work_in_progress(view: DataFrame) -> DataFrame:
    """Count open, started, finished and idle stories per project and week.

    Placeholder stories are excluded. A story is open from its first booked week to its last.
    The open count is a running sum of starts minus finishes, which avoids exploding each story
    into one row per week.
    """
    story_window = Window.partitionBy("project_id", "story_id")
    active_weeks = (
        _get_worked_days(view.filter("story_id > 0"))
        .select("project_id", "story_id", week_start("day").alias("week"))
        .distinct()
        .withColumns(
            {
                "first": F.min("week").over(story_window),
                "last": F.max("week").over(story_window),
            }
        )
        .groupBy("project_id", "week")
        .agg(
            count("*").alias("active"),
            expr("count_if(week = first) AS started"),
            expr("count_if(week = last) AS finished"),
        )
    )
    week_window = Window.partitionBy("project_id").orderBy("week")
    fill_end_expr = "IF(still_open > 0, next_week - 7, week)"
    return (
        active_weeks.withColumn(
            "still_open", expr("sum(started - finished)").over(week_window)
        )
        .withColumn("next_week", lead("week").over(week_window))
        .selectExpr(
            "*", f"explode(sequence(0, datediff({fill_end_expr}, week), 7)) AS days_on"
        )
        .selectExpr(
            "project_id",
            "week + days_on AS week_start",
            "still_open + IF(days_on = 0, finished, 0) AS open_stories",
            "IF(days_on = 0, started, 0) AS started",
            "IF(days_on = 0, finished, 0) AS finished",
            "still_open + IF(days_on = 0, finished - active, 0) AS idle",
        )
    )


def _is_in_state(state_code: int) -> Column:
    return col("story_state") == STATE_NAMES[state_code]


def _get_worked_days(view: DataFrame) -> DataFrame:
    worked_df = view.filter("date_year IS NOT NULL AND effort_spent_minutes > 0")
    return worked_df.withColumn("day", date_from_parts())
