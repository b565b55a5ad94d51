"""Prediction queries that return actual values alongside the predictions for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallystar.models import forecast, story_points, task_effort
from tallystar.models.unusual_bookings import score_time_entries
from tallystar.models.work_patterns import work_patterns
from tallystar.operators.joins import lookup
from tallystar.queries.exports import (
    get_booked_hours,
    read_current_export,
    read_previous_export,
)
from tallystar.scratch import materialize, create_scratch_folder

# The first Monday after the previous export, which leaves four weeks of actuals for evaluation.
FORECAST_CUTOFF = date(2024, 12, 2)


def predict_task_effort(spark: SparkSession, folder: str) -> DataFrame:
    """Predict total minutes for tasks that were unfinished or absent in the previous export."""
    model_path = f"{create_scratch_folder(spark, 'model')}/task_effort"
    history = materialize(
        task_effort.get_finished_tasks(read_previous_export(spark, folder))
    )
    task_effort.train_effort_model(history, model_path)
    return task_effort.predict_effort(
        _get_tasks_not_in_history(spark, folder, history), model_path
    ).select(
        "task_id",
        "predicted_minutes",
        task_effort.baseline_minutes(history).alias("baseline_minutes"),
        "actual_minutes",
    )


def predict_task_overrun(spark: SparkSession, folder: str) -> DataFrame:
    """Predict overrun risk for estimated tasks unfinished or absent in the previous export."""
    model_path = f"{create_scratch_folder(spark, 'model')}/task_overrun"
    is_estimated = "originalestimate > 0"
    history = materialize(
        task_effort.get_finished_tasks(read_previous_export(spark, folder)).filter(
            is_estimated
        )
    )
    task_effort.train_overrun_model(history, model_path)
    tasks = _get_tasks_not_in_history(spark, folder, history).filter(is_estimated)
    return task_effort.predict_overrun(tasks, model_path).selectExpr(
        "task_id", "risk", "actual_minutes > originalestimate AS overran"
    )


def suggest_story_points(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest story points for stories that had none in the previous export."""
    history = read_previous_export(spark, folder).stories.filter("storypoints > 0")
    stories = read_current_export(spark, folder).stories.join(
        history, "id", "left_anti"
    )
    model = story_points.train_points_model(history)
    return story_points.suggest_points(stories, model).selectExpr(
        "id AS story_id",
        "suggested_points",
        "IF(storypoints > 0, storypoints, NULL) AS actual_points",
    )


def forecast_project_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each project's booked minutes for the four weeks from `FORECAST_CUTOFF`."""
    return forecast.forecast_project_minutes(
        get_booked_hours(spark, folder), FORECAST_CUTOFF
    )


def cluster_work_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into four groups by their share of early, late and weekend time entries."""
    export = read_current_export(spark, folder)
    return work_patterns(export.entries, export.users)


def unusual_booking_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all time entries by anomaly score relative to their user's and task's other entries."""
    export = read_current_export(spark, folder)
    return score_time_entries(export.entries, export.tasks, export.users)


def _get_tasks_not_in_history(
    spark: SparkSession, folder: str, history: DataFrame
) -> DataFrame:
    """Return current tasks not in ``history``, with ``actual_minutes`` for those now finished."""
    export = read_current_export(spark, folder)
    unseen_tasks = export.tasks.join(history, "id", "left_anti").withColumnRenamed(
        "id", "task_id"
    )
    return lookup(
        unseen_tasks,
        task_effort.get_finished_tasks(export),
        "task_id",
        ["actual_minutes"],
    )
