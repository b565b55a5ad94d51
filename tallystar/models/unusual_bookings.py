"""Anomaly detection for time entries that look mistyped or misattributed.

Each entry is compared with the *other* entries of its user and its task (leave-one-out), so that an
outlier cannot mask itself. Statistics from few entries are shrunk towards a global prior. Profiles
consist only of sums, so no window function is needed, however many entries a task has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    element_at,
    expr,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tallystar.operators.joins import lookup
from tallystar.operators.running import with_row_number
from tallystar.parallel import run_in_parallel
from tallystar.scratch import materialize

# Per-entry features. Corrections have negative minutes, so length uses the absolute value.
_FEATURES = {
    "length": "ln(abs(CAST(minutesspent AS double)))",
    "hour": "hour(date) + minute(date) / 60",
    "day": "CAST(unix_date(to_date(date)) AS double)",
}

# Weight of the global prior in each user and task profile, as a number of pseudo-observations.
_PRIOR_WEIGHT = 3

# Lower bounds on the prior standard deviation, in log minutes, hours and days respectively.
_MIN_STDDEV = {"length": 0.3, "hour": 1.0, "day": 14.0}

# Score of an entry that fails a data quality check, on the z-score scale.
_DEFECT_SCORE = 4.0
_DEFECT_CONDITIONS = {
    "no_minutes": "coalesce(minutesspent, 0) = 0",
    "no_date": "date IS NULL",
    "no_target": "coalesce(task_id, story_id, backlog_id) IS NULL",
    "unknown_user": "user_exists IS NULL",
    "unknown_task": "task_id IS NOT NULL AND task_exists IS NULL",
    "other_story_than_task": "task_exists AND story_id IS NOT NULL AND NOT story_id <=> task_story",
}


def score_time_entries(
    entries: DataFrame, tasks: DataFrame, users: DataFrame
) -> DataFrame:
    """Return every entry with an anomaly ``score``, its ``reason`` and a 1-based ``review_rank``.

    The score is the entry's largest absolute z-score: duration relative to its user and its task,
    time of day relative to its user, or date relative to its task. Entries that score 4 or more
    should be reviewed.
    """
    features_df = entries.drop("description").withColumns(
        {feature: expr(expression) for feature, expression in _FEATURES.items()}
    )
    by_user = _build_profiles(features_df, "user", ["length", "hour"])
    by_user = lookup(by_user, users, "user_id", ["true AS user_exists"])
    by_task = _build_profiles(features_df, "task", ["length", "day"])
    by_task = lookup(
        by_task, tasks, "task_id", ["true AS task_exists", "story_id AS task_story"]
    )
    by_user, by_task, global_stats = run_in_parallel(
        entries.sparkSession,
        lambda: materialize(by_user),
        lambda: materialize(by_task),
        lambda: _compute_global_stats(features_df),
    )
    for key, profiles in (("user_id", by_user), ("task_id", by_task)):
        features_df = lookup(
            features_df, profiles, key, profiles.drop(key).columns, key=key
        )

    signals = {
        "length_for_user": _leave_one_out_z_score(
            "user", "length", *global_stats["length"]
        ),
        "length_for_task": _leave_one_out_z_score(
            "task", "length", *global_stats["length"]
        ),
        "hour_for_user": _leave_one_out_z_score("user", "hour", *global_stats["hour"]),
        "date_for_task": _leave_one_out_z_score(
            "task", "day", None, _MIN_STDDEV["day"]
        ),
        **{
            reason: when(expr(condition), _DEFECT_SCORE)
            for reason, condition in _DEFECT_CONDITIONS.items()
        },
    }
    max_signal_index = expr("int(array_position(signals, array_max(signals)))")
    scored = features_df.withColumn("signals", array(*signals.values())).select(
        col("id").alias("entry_id"),
        "user_id",
        "task_id",
        "date",
        "minutesspent",
        expr("rint(array_max(signals) * 100) / 100 AS score"),
        element_at(lit(list(signals)), max_signal_index).alias("reason"),
    )
    # Ranking samples its input before reading it, so materialize to avoid computing scores twice.
    with_sort_key = materialize(scored).withColumn("highest_first", -col("score"))
    ranked = with_row_number(
        with_sort_key, "review_rank", ["highest_first", "entry_id"]
    )
    return ranked.drop("highest_first")


def _build_profiles(
    features_df: DataFrame, entity: str, features: list[str]
) -> DataFrame:
    moments = (
        expr(f"{moment} AS {entity}_{feature}_{name}")
        for feature in features
        for name, moment in (
            ("count", f"count({feature})"),
            ("sum", f"sum({feature})"),
            ("squares", f"sum({feature} * {feature})"),
        )
    )
    return (
        features_df.dropna(subset=[f"{entity}_id"])
        .groupBy(f"{entity}_id")
        .agg(*moments)
    )


def _compute_global_stats(features_df: DataFrame) -> dict[str, tuple[float, float]]:
    """Return the mean and standard deviation of ``length`` and ``hour`` across all entries."""
    features = ("length", "hour")
    stats = features_df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return {
        feature: (
            round(mean or 0.0, 6),
            max(round(stddev or 0.0, 6), _MIN_STDDEV[feature]),
        )
        for feature, (mean, stddev) in zip(features, stats)
    }


def _leave_one_out_z_score(
    entity: str, feature: str, prior_mean: float | None, prior_stddev: float
) -> Column:
    """Return the absolute z-score against the entity's other entries, or null without a baseline."""
    value = col(feature)
    other_count = col(f"{entity}_{feature}_count") - 1
    other_sum = col(f"{entity}_{feature}_sum") - value
    other_sum_squares = col(f"{entity}_{feature}_squares") - value * value
    other_mean = try_divide(other_sum, other_count)
    squared_deviations = greatest(other_sum_squares - other_sum * other_mean, lit(0.0))

    effective_count = other_count + _PRIOR_WEIGHT
    mean = (
        other_mean
        if prior_mean is None
        else (other_sum + _PRIOR_WEIGHT * prior_mean) / effective_count
    )
    return F.abs(value - mean) / sqrt(
        (squared_deviations + _PRIOR_WEIGHT * prior_stddev**2) / effective_count
    )
