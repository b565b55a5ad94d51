"""Forecast the weekly time booked on each project.

A forecast is the project's recent level, an exponentially weighted mean, damped for each week ahead
because projects eventually end. The smoothing and damping factors are tuned by backtesting on
earlier cutoffs, pooled across all projects.
"""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    struct,
    when,
)

from tallystar.functions.dates import date_from_parts
from tallystar.functions.measures import total
from tallystar.scratch import materialize

HORIZON_WEEKS = 4

_LEVEL_WEEKS = 8
_BACKTEST_CUTOFFS = (-4, -8, -12)
_SMOOTHING_FACTORS = (0.5, 0.3, 0.7, 0.85)
_DAMPING_FACTORS = (1.0, 0.95, 0.9)


def forecast_project_minutes(view: DataFrame, cutoff: date) -> DataFrame:
    """Forecast `HORIZON_WEEKS` weeks from ``cutoff``, a Monday, using only earlier rows.

    Each row also has the project's historical weekly mean as a baseline, and the actual minutes.
    """
    if cutoff.weekday() != 0:
        raise ValueError(f"Weeks start on Monday, and {cutoff} is none.")
    projects = materialize(_build_weekly_history(view, cutoff))
    smoothing, damping = _tune_parameters(projects)
    params = {"origin": lit(0), "memory": lit(smoothing), "fade": lit(damping)}
    return _compute_forecasts(projects.withColumns(params)).select(
        "project_id",
        date_add(lit(cutoff), col("ahead") * 7).alias("week_start"),
        "forecast_minutes",
        expr("earlier_minutes / -first_week AS baseline_minutes"),
        "actual_minutes",
    )


def _build_weekly_history(view: DataFrame, cutoff: date) -> DataFrame:
    """Return projects started before the cutoff (week 0), with a map of nearby weeks to minutes."""
    week = floor(datediff(date_from_parts(), lit(cutoff)) / 7).cast("int")
    in_window = col("week").between(
        min(_BACKTEST_CUTOFFS) - _LEVEL_WEEKS, HORIZON_WEEKS - 1
    )
    weekly_minutes = collect_list(when(in_window, struct("week", "minutes")))
    return (
        view.dropna(subset=["date_year"])
        .groupBy("project_id", week.alias("week"))
        .agg(F.sum("effort_spent_minutes").alias("minutes"))
        .groupBy("project_id")
        .agg(
            F.min("week").alias("first_week"),
            total("minutes", where=col("week") < 0).alias("earlier_minutes"),
            map_from_entries(weekly_minutes).alias("weeks"),
        )
        .filter("first_week < 0")
    )


def _tune_parameters(projects: DataFrame) -> tuple[float, float]:
    """Grid-search smoothing and damping for the lowest backtest error; ties go to the first pair."""
    param_grid = list(product(_SMOOTHING_FACTORS, _DAMPING_FACTORS))
    candidates = ", ".join(
        f"({index} AS choice, {smoothing}D AS memory, {damping}D AS fade)"
        for index, (smoothing, damping) in enumerate(param_grid)
    )
    backtests = (
        projects.withColumn("origin", explode(lit(list(_BACKTEST_CUTOFFS))))
        .filter("first_week < origin")
        .selectExpr("*", f"inline(array({candidates}))")
    )
    # Round to whole minutes so that the sum is order-independent and the result deterministic.
    error = expr("sum(round(abs(forecast_minutes - actual_minutes))) AS error")
    best = (
        _compute_forecasts(backtests)
        .groupBy("choice")
        .agg(error)
        .orderBy("error", "choice")
        .first()
    )
    return param_grid[best.choice if best else 0]


def _compute_forecasts(projects: DataFrame) -> DataFrame:
    """Forecast each week ``ahead`` of ``origin``, smoothed by ``memory`` and damped by ``fade``."""
    lags = range(1, _LEVEL_WEEKS + 1)
    weighted_sum = " + ".join(
        f"pow(memory, {lag}) * zeroifnull(weeks[origin - {lag}])" for lag in lags
    )
    total_weight = " + ".join(
        f"IF(origin - {lag} < first_week, 0, pow(memory, {lag}))" for lag in lags
    )
    return projects.selectExpr(
        "*",
        f"greatest(({weighted_sum}) / ({total_weight}), 0) AS level",
        f"explode(sequence(0, {HORIZON_WEEKS - 1})) AS ahead",
    ).selectExpr(
        "*",
        "level * pow(fade, ahead + 1) AS forecast_minutes",
        "coalesce(weeks[origin + ahead], 0) AS actual_minutes",
    )
