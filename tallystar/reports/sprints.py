"""Sprint velocity, burndown and scope change reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    to_date,
)

from tallystar.functions.measures import total
from tallystar.operators.conform import has_column
from tallystar.operators.diff import pair_versions
from tallystar.operators.joins import lookup, union_all
from tallystar.operators.running import with_group_row_number
from tallystar.plans.backlogs import SPRINT, filter_by_type, select_projects, sprints
from tallystar.plans.states import DONE
from tallystar.scratch import materialize
from tallystar.sources.export import TrackerExport


def sprint_velocity(export: TrackerExport, window_size: int = 3) -> DataFrame:
    """Compute planned and completed points for each sprint in a project, including empty sprints.

    ``sprint_no`` orders a project's sprints by start date, nulls last. ``velocity`` is the moving
    average of completed points over up to ``window_size`` sprints, ending with the current one.
    """
    stories_by_sprint = _get_sprint_stories(export).groupBy("sprint_id")
    points_df = stories_by_sprint.agg(
        count("*").alias("story_count"),
        count_if(isnull("storypoints")).alias("unestimated_count"),
        total("storypoints").alias("planned_points"),
        total("storypoints", where=col("state") == DONE).alias("done_points"),
    )
    measure_cols = points_df.columns[1:]
    sprints_df = filter_by_type(export.backlogs, SPRINT).selectExpr(
        "id AS sprint_id",
        "parent_id AS project_id",
        "startdate IS NULL AS undated",
        "startdate",
    )
    sprints_df = lookup(
        sprints_df, select_projects(export.backlogs), "project_id", [], how="inner"
    )
    sprints_df = lookup(
        sprints_df, points_df, "sprint_id", measure_cols, key="sprint_id"
    ).fillna(0, measure_cols)
    numbered_df = with_group_row_number(
        sprints_df, "own_no", ["project_id"], ["undated", "startdate", "sprint_id"]
    )

    # Explode each sprint into the averages it contributes to, avoiding a project-wide window.
    sprint_cols = ["sprint_id", *measure_cols]
    return (
        numbered_df.selectExpr(
            "*", f"explode(sequence(own_no, own_no + {window_size - 1})) AS sprint_no"
        )
        .groupBy("project_id", "sprint_no")
        .agg(
            *(
                expr(f"max({name}) FILTER (WHERE sprint_no = own_no) AS {name}")
                for name in sprint_cols
            ),
            avg("done_points").alias("velocity"),
        )
        .dropna(subset=["sprint_id"])
        .select(
            "sprint_id",
            "project_id",
            col("sprint_no").cast("int"),
            *measure_cols,
            "velocity",
        )
    )


def sprint_burndown(export: TrackerExport) -> DataFrame:
    """Compute estimated, spent and remaining task minutes for each day of each dated sprint.

    A task belongs to its story's sprint, or to its own sprint if it has no story. Time booked
    before the sprint starts counts against the estimate, and remaining minutes may be negative.
    """
    tasks = lookup(
        export.tasks, export.stories, "story_id", ["struct(iteration_id) AS story"]
    )
    sprint_id_expr = "IF(story IS NULL, iteration_id, story.iteration_id) AS sprint_id"
    tasks = tasks.selectExpr("id", sprint_id_expr, "originalestimate AS estimate")
    tasks = materialize(tasks.dropna(subset=["sprint_id"]))

    daily_task_minutes = (
        export.entries.dropna(subset=["task_id", "date"])
        .groupBy("task_id", to_date("date").alias("work_day"))
        .agg(total("minutesspent").alias("spent"))
    )
    calendar = (
        filter_by_type(export.backlogs, SPRINT)
        .selectExpr(
            "id", "to_date(startdate) AS first_day", "to_date(enddate) AS last_day"
        )
        .filter("first_day <= last_day")
        .selectExpr(
            "*", "explode(sequence(0, datediff(last_day, first_day))) AS days_on"
        )
        .selectExpr(
            "id AS sprint_id", "first_day + days_on AS work_day", "true AS in_sprint"
        )
    )
    event_dfs = [
        calendar,
        tasks,
        lookup(daily_task_minutes, tasks, "task_id", ["sprint_id"], how="inner"),
    ]
    daily_totals = (
        union_all(event_dfs)
        .groupBy("sprint_id", "work_day")
        .agg(
            bool_or("in_sprint").alias("in_sprint"),
            total("estimate").alias("estimate"),
            total("spent").alias("spent_minutes"),
        )
    )
    # There is now one row per sprint and day, so the date range bounds each window partition.
    sprint_window = Window.partitionBy("sprint_id")
    total_estimate = F.sum("estimate").over(sprint_window)
    cumulative_spent = F.sum("spent_minutes").over(sprint_window.orderBy("work_day"))
    return (
        daily_totals.withColumn("estimate_minutes", total_estimate)
        .withColumn("remaining_minutes", total_estimate - cumulative_spent)
        .filter("in_sprint")
        .select(
            "sprint_id",
            "work_day",
            "estimate_minutes",
            "spent_minutes",
            "remaining_minutes",
        )
    )


def sprint_scope_change(before: TrackerExport, after: TrackerExport) -> DataFrame:
    """Compute the points added, removed and re-estimated in each sprint between two exports.

    ``carried_points`` is the portion of ``removed_points`` that moved to another sprint. The
    exports may use different story schemas.
    """
    columns = ("id", "sprint_id", "coalesce(storypoints, 0L) AS points")
    old_df, new_df = (
        _get_sprint_stories(export).selectExpr(*columns) for export in (before, after)
    )
    was_in_sprint = expr("old.sprint_id <=> sprint_id")
    is_in_sprint = expr("new.sprint_id <=> sprint_id")
    affected_sprints_expr = (
        "explode(array_distinct(array(old.sprint_id, new.sprint_id))) AS sprint_id"
    )
    return (
        pair_versions(old_df, new_df, ["id"])
        .selectExpr("old", "new", affected_sprints_expr)
        .dropna(subset=["sprint_id"])
        .groupBy("sprint_id")
        .agg(
            total("old.points", where=was_in_sprint).alias("old_points"),
            total("new.points", where=~was_in_sprint).alias("added_points"),
            total("old.points", where=~is_in_sprint).alias("removed_points"),
            total("old.points", where=~is_in_sprint & isnotnull("new")).alias(
                "carried_points"
            ),
            total(expr("new.points - old.points"), was_in_sprint & is_in_sprint).alias(
                "reestimated_points"
            ),
            total("new.points", where=is_in_sprint).alias("new_points"),
        )
    )


def _get_sprint_stories(export: TrackerExport) -> DataFrame:
    """Return stories in an existing sprint with their ``sprint_id``, for either story schema."""
    join_key = (
        "iteration_id" if has_column(export.stories, "iteration_id") else "backlog_id"
    )
    return lookup(
        export.stories,
        sprints(export.backlogs),
        join_key,
        ["id AS sprint_id"],
        how="inner",
    )
