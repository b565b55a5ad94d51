"""Tests evaluating model predictions on held-out data."""

from datetime import date, timedelta
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, make_ym_interval, pmod, when

from tallystar.models import task_effort
from tallystar.models.forecast import forecast_project_minutes
from tallystar.models.story_points import (
    POINT_SCALE,
    suggest_points,
    train_points_model,
)
from tallystar.models.unusual_bookings import score_time_entries
from tallystar.models.work_patterns import SHARE_CONDITIONS, work_patterns
from tallystar.queries import predictions
from tallystar.queries.exports import read_current_export
from tallystar.sources.schemas import TRACKER_SCHEMAS
from tests.comparing import assert_rows
from tests.exports import march_datetime, make_rows


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def repartitioned(spark, data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("repartitioned")
    for filename in map(
        "".join, product(TRACKER_SCHEMAS, (".parquet", "_prev.parquet"))
    ):
        df = spark.read.parquet(str(data_dir / "sf0.001" / filename))
        df.repartition(3).write.parquet(str(folder / filename))
    return str(folder)


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted / actual)).mean()


def test_effort_prediction_outperforms_baseline_estimates(spark, sample):
    pdf = predictions.predict_task_effort(spark, sample).toPandas()
    assert (
        np.isfinite(pdf.predicted_minutes).all() and (pdf.predicted_minutes > 0).all()
    )
    labeled_pdf = pdf.dropna()
    assert len(labeled_pdf) > 100
    baseline_error = mean_absolute_log_error(
        labeled_pdf.baseline_minutes, labeled_pdf.actual_minutes
    )
    assert (
        mean_absolute_log_error(
            labeled_pdf.predicted_minutes, labeled_pdf.actual_minutes
        )
        < 0.85 * baseline_error
    )


def test_overrun_risk_meets_auc_and_calibration_thresholds(spark, sample):
    pdf = predictions.predict_task_overrun(spark, sample).toPandas()
    assert pdf.risk.between(0, 1).all()
    labeled_pdf = pdf.dropna().astype({"overran": bool})
    positives = labeled_pdf.risk[labeled_pdf.overran].to_numpy()
    negatives = labeled_pdf.risk[~labeled_pdf.overran].to_numpy()
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 > 0.75
    assert abs(labeled_pdf.risk.mean() - labeled_pdf.overran.mean()) < 0.15


def test_task_models_use_defaults_without_training_data(table, tmp_path):
    train_df = table("name string, originalestimate int, actual_minutes long")
    tasks_df = table(
        "name string, originalestimate int", (None, None), ("", -5), ("New", 2**31 - 1)
    )
    effort_path = str(tmp_path / "effort")
    overrun_path = str(tmp_path / "overrun")
    task_effort.train_effort_model(train_df, effort_path)
    task_effort.train_overrun_model(train_df, overrun_path)
    scored_df = task_effort.predict_overrun(
        task_effort.predict_effort(tasks_df, effort_path), overrun_path
    )
    assert_rows(scored_df.select("predicted_minutes", "risk"), [(60.0, 0.5)] * 3)


def test_suggested_points_outperform_best_constant_baseline(spark, sample):
    pdf = predictions.suggest_story_points(spark, sample).toPandas()
    assert pdf.suggested_points.isin(POINT_SCALE).all()
    labeled_pdf = pdf.dropna()
    baseline_error = min(
        mean_absolute_log_error(points, labeled_pdf.actual_points)
        for points in POINT_SCALE
    )
    assert (
        mean_absolute_log_error(labeled_pdf.suggested_points, labeled_pdf.actual_points)
        < 0.75 * baseline_error
    )


def test_points_model_uses_full_text_and_ignores_case(table):
    schema = "name string, description string, storypoints int"
    filler = "and so on " * 6000
    train_df = table(schema, *[("Change", "tiny", 1), ("Change", "huge", 13)] * 20)
    stories_df = table(
        schema, (None, f"{filler} HUGE", None), ("", f"{filler} Tiny", None)
    )
    suggested_df = suggest_points(stories_df, train_points_model(train_df))
    assert_rows(suggested_df.select("name", "suggested_points"), [(None, 13), ("", 1)])


def test_points_model_uses_rare_terms_in_large_vocabulary(table):
    schema = "name string, description string, storypoints int"
    common_text = " ".join(
        f"word{a}{b}{c}" for a, b, c in product(ascii_lowercase[:18], repeat=3)
    )
    examples = [("tiny", 1), ("huge", 21)] * 20 + [("usual", 5)] * 30
    train_df = table(
        schema, *((name, common_text, points) for name, points in examples)
    )
    suggested_df = suggest_points(train_df.distinct(), train_points_model(train_df))
    assert_rows(suggested_df.select("name", "suggested_points"), set(examples))


def test_overrun_model_distinguishes_very_large_estimates(table, tmp_path):
    rows = [("Work", estimate, 200_000) for estimate in (70_000, 9_000_000)] * 50
    train_df = table("name string, originalestimate int, actual_minutes long", *rows)
    task_effort.train_overrun_model(train_df, str(tmp_path / "model"))
    scored_df = task_effort.predict_overrun(
        train_df.distinct(), str(tmp_path / "model")
    )
    risk_by_estimate = dict(scored_df.select("originalestimate", "risk").collect())
    assert risk_by_estimate[70_000] > 0.9 and risk_by_estimate[9_000_000] < 0.1


@pytest.mark.parametrize(
    "query",
    [
        predictions.predict_task_effort,
        predictions.predict_task_overrun,
        predictions.suggest_story_points,
        predictions.forecast_project_minutes,
    ],
)
def test_predictions_are_independent_of_partitioning(
    spark, data_dir, repartitioned, query
):
    first_df, second_df = (
        query(spark, folder) for folder in (str(data_dir / "sf0.001"), repartitioned)
    )
    assert set(first_df.collect()) == set(second_df.collect())


def test_forecast_outperforms_weekly_mean_baseline(spark, sample):
    pdf = predictions.forecast_project_minutes(spark, sample).toPandas()
    assert (pdf.forecast_minutes >= 0).all()
    baseline_error = (pdf.baseline_minutes - pdf.actual_minutes).abs().sum()
    assert (
        pdf.forecast_minutes - pdf.actual_minutes
    ).abs().sum() < 0.85 * baseline_error


def test_forecast_uses_only_data_before_cutoff(table):
    cutoff = date(2024, 6, 3)
    week_starts = {week: cutoff + timedelta(weeks=week) for week in range(-30, 4)}
    rows = [
        (1, *day.timetuple()[:3], 100 if week < 0 else 9999)
        for week, day in week_starts.items()
    ]
    schema = """project_id long, date_year int, date_month int, date_day int,
                 effort_spent_minutes long"""
    hours_df = table(schema, *rows, (2, 2024, 6, 2, -50), (3, 2024, 6, 3, 50))
    forecasts_df = forecast_project_minutes(hours_df, cutoff).select(
        "project_id", "forecast_minutes"
    )
    assert_rows(forecasts_df, [(1, 100.0), (2, 0.0)] * 4)


def test_work_pattern_clusters_are_compact_and_deterministic(spark, sample):
    export = read_current_export(spark, sample)
    clustered_df = work_patterns(export.entries, export.users)
    pdf = clustered_df.toPandas()
    features = pdf[list(SHARE_CONDITIONS)].to_numpy()
    centroids = pdf.groupby("pattern")[list(SHARE_CONDITIONS)].mean()
    assert list(centroids.index) == [0, 1, 2, 3]

    squared_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.pattern).mean() >= 0.95
    within_cluster_errors = squared_distances[np.arange(len(pdf)), pdf.pattern]
    assert (
        within_cluster_errors.sum()
        <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    )
    assert_rows(
        work_patterns(export.entries.repartition(7), export.users),
        clustered_df.collect(),
    )


def test_injected_anomalies_rank_first_with_expected_reason(export):
    normal_entries = [
        (
            n,
            45 + n % 4 * 15,
            None,
            None,
            1 + n % 5,
            march_datetime(4 + n % 9, 9 + n % 3),
            1 + n % 2,
        )
        for n in range(1, 201)
    ]
    anomalies = {
        (301, 6000, None, None, 1, march_datetime(5), 1): "length_for",
        (
            302,
            60,
            None,
            None,
            2,
            march_datetime(5).replace(year=2023),
            1,
        ): "date_for_task",
        (303, 60, None, None, 3, march_datetime(5, 22), 2): "hour_for_user",
        (304, 60, None, None, 77, march_datetime(5), 1): "unknown_task",
        (305, None, None, None, 4, march_datetime(5), 1): "no_minutes",
        (306, 60, None, None, 4, march_datetime(5), None): "unknown_user",
    }
    source = export(
        {
            "hourentries": make_rows("hourentries", *normal_entries, *anomalies),
            "tasks": make_rows("tasks", *([task_id] for task_id in range(1, 6))),
            "tracker_users": make_rows("tracker_users", [1], [2]),
        }
    )
    scored_df = score_time_entries(source.entries, source.tasks, source.users)
    ranked_rows = scored_df.sort("review_rank").collect()
    assert [row.review_rank for row in ranked_rows] == list(range(1, 207))
    reasons = {row.entry_id: row.reason for row in ranked_rows[: len(anomalies)]}
    assert all(reasons[row[0]].startswith(reason) for row, reason in anomalies.items())
    assert ranked_rows[len(anomalies)].score < 2


def test_detects_most_data_entry_errors_with_few_false_positives(spark, sample):
    export = read_current_export(spark, sample)
    valid_df = (
        export.entries.where(
            "minutesspent <> 0 AND date IS NOT NULL AND story_id IS NULL"
        )
        .join(export.users.selectExpr("id AS user_id"), "user_id")
        .join(export.tasks.selectExpr("id AS task_id"), "task_id")
    )
    # Inject synthetic errors: an hours/minutes mix-up (60x the duration) and the wrong year.
    bucket = pmod(F.hash("id"), lit(400))
    entries_df = valid_df.withColumns(
        {
            "minutesspent": col("minutesspent") * when(bucket == 0, 60).otherwise(1),
            "date": col("date") - make_ym_interval((bucket == 1).cast("int")),
        }
    )
    scored_df = score_time_entries(
        entries_df, export.tasks, export.users
    ).withColumnRenamed("entry_id", "id")
    flag_rates_df = scored_df.groupBy(bucket < 2).agg(
        avg((col("score") >= 4).cast("int"))
    )
    flag_rates = dict(flag_rates_df.collect())
    assert flag_rates[True] > 0.8 and flag_rates[False] < 0.01
