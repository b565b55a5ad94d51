"""Report queries on the current export and on changes since the previous export."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.preview import preview_monthly_time, preview_stories
from tallystar.queries.exports import (
    get_booked_hours,
    read_current_export,
    create_store,
    read_previous_export,
    repair_current_export,
)
from tallystar.reports import (
    activity,
    changes,
    effort,
    flow,
    sprints,
    story_tree,
    timesheets,
)


def project_sprint_month_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and unplanned time spent per project, sprint and month."""
    return effort.project_sprint_month_hours(
        preview_monthly_time(repair_current_export(spark, folder))
    )


def backlog_hours_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up all booked time to sprints, projects and products."""
    return effort.backlog_hours_rollup(read_current_export(spark, folder))


def story_estimate_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Return the estimate, time spent and remaining effort per story."""
    return effort.story_estimate_vs_actual(read_current_export(spark, folder))


def label_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return time per label, both in full and split evenly across each story's labels."""
    return effort.label_hours(read_current_export(spark, folder))


def top_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three users by booked time per project and quarter."""
    return effort.top_contributors(get_booked_hours(spark, folder))


def project_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return done, blocked and unestimated story counts, points and value per project."""
    return flow.project_status(preview_stories(repair_current_export(spark, folder)))


def story_cycle_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return cycle time percentiles, in days, for each project's completed stories."""
    return flow.story_cycle_time(get_booked_hours(spark, folder))


def weekly_work_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Count in-progress, started, finished and idle stories per project and week."""
    return flow.weekly_work_in_progress(get_booked_hours(spark, folder))


def sprint_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Return planned and completed points per sprint, with a three-sprint moving average."""
    return sprints.sprint_velocity(read_current_export(spark, folder))


def sprint_burndown(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sprint's estimate with its booked time for each day."""
    return sprints.sprint_burndown(read_current_export(spark, folder))


def sprint_scope_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return points added, removed and re-estimated per sprint between the two exports."""
    return sprints.sprint_scope_change(
        read_previous_export(spark, folder), read_current_export(spark, folder)
    )


def weekly_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    """Return booked time per user, project and week, pivoted by day of the week."""
    return timesheets.weekly_timesheet(get_booked_hours(spark, folder))


def daily_minutes_folded_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily minutes per user name, ignoring case and accents."""
    export = read_current_export(spark, folder)
    return timesheets.daily_minutes_folded_names(export.entries, export.users)


def overlapping_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find time entries that overlap an earlier entry by the same user."""
    return timesheets.overlapping_bookings(read_current_export(spark, folder).entries)


def timesheet_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of three or more consecutive working days in an active user's bookings."""
    export = read_current_export(spark, folder)
    return timesheets.timesheet_gaps(export.entries, export.users)


def booking_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, weighted 2% sample of each user's time entries."""
    return timesheets.booking_audit_sample(read_current_export(spark, folder).entries)


def monthly_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each user's monthly totals between the two exports."""
    previous_export = read_previous_export(spark, folder)
    current_export = read_current_export(spark, folder)
    return changes.monthly_restatement(previous_export.entries, current_export.entries)


def state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count story and task state transitions between the two exports."""
    return changes.state_transitions(
        read_previous_export(spark, folder), read_current_export(spark, folder)
    )


def story_tree_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each story's root, flagging missing parents and cycles."""
    return story_tree.story_tree_roots(read_current_export(spark, folder).stories)


def story_ancestor_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the bridge table linking each story to all of its ancestors."""
    store = create_store(spark)
    story_tree.write_story_bridge(store, read_current_export(spark, folder).stories)
    store.commit()
    return store.read(story_tree.STORY_BRIDGE)


def story_subtree_effort(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up points and booked time through the story hierarchy."""
    return story_tree.story_subtree_effort(read_current_export(spark, folder))


def team_components(spark: SparkSession, folder: str) -> DataFrame:
    """Infer teams as connected components of users who share tasks."""
    export = read_current_export(spark, folder)
    return activity.team_components(export.entries, export.users)


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active users and tasks per period from persisted daily sketches."""
    store = create_store(spark)
    store.replace(
        activity.DAILY_ACTIVITY,
        activity.daily_activity(read_current_export(spark, folder).entries),
    )
    store.commit()
    return activity.estimate_active_counts(store.read(activity.DAILY_ACTIVITY))


def approx_booking_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate booking duration percentiles per month and target type."""
    return activity.compute_booking_quantiles(
        read_current_export(spark, folder).entries
    )
