"""Predict a task's effort and overrun risk from its name and its estimate.

Estimate bias depends on the type of work, which the task name reflects: debugging tends to overrun
and reviewing does not. Both models learn that bias from finished tasks.
"""

from math import log

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tallystar.models.wording import (
    NUM_HASH_FEATURES,
    fit_text_regression,
    prefixed_tokens,
)
from tallystar.operators.joins import lookup
from tallystar.plans.states import DONE
from tallystar.sources.export import TrackerExport

DEFAULT_MINUTES = 60

# An estimate above half a working year may be a typo. It is kept but flagged, so that the models
# can fit these outliers separately without skewing the fit for other tasks.
_MAX_PLAUSIBLE_ESTIMATE_MINUTES = 1000 * 60

_NUMERIC_FEATURES = ("is_estimated", "log_estimate", "is_implausible", "log_excess")


def get_finished_tasks(export: TrackerExport) -> DataFrame:
    """Return done tasks with positive total booked time, adding it as ``actual_minutes``."""
    actuals = export.entries.groupBy("task_id").agg(
        F.sum("minutesspent").alias("actual_minutes")
    )
    done_tasks = export.tasks.filter(col("state") == DONE)
    positive_actuals = actuals.filter("actual_minutes > 0")
    return lookup(
        done_tasks,
        positive_actuals,
        "id",
        ["actual_minutes"],
        key="task_id",
        how="inner",
    )


def train_effort_model(
    finished_tasks: DataFrame, path: str, num_features: int = NUM_HASH_FEATURES
) -> None:
    """Fit a regression on the log minutes of `get_finished_tasks` and save it to a new ``path``."""
    examples = _with_features(finished_tasks).withColumn(
        "label", F.log("actual_minutes")
    )
    regression = LinearRegression(solver="l-bfgs")
    priors = [log(DEFAULT_MINUTES)]
    fit_text_regression(
        examples, regression, priors, _NUMERIC_FEATURES, shrinkage=2, width=num_features
    ).save(path)


def predict_effort(tasks: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_minutes`` (at least 1) using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(_with_features(tasks))
    minutes = greatest(F.round(exp("prediction"), 1), lit(1.0))
    return scored.select(*tasks.columns, minutes.alias("predicted_minutes"))


def baseline_minutes(finished_tasks: DataFrame) -> Column:
    """Return the baseline: the task's own estimate, or else the geometric mean of finished tasks."""
    # Average as decimals because, unlike doubles, their sum is order-independent.
    geometric_mean = finished_tasks.agg(
        exp(avg(F.log("actual_minutes").cast("decimal(25,15)")))
    ).scalar()
    estimate = when(col("originalestimate") > 0, col("originalestimate").cast("double"))
    return coalesce(estimate, geometric_mean, lit(float(DEFAULT_MINUTES)))


def train_overrun_model(
    finished_tasks: DataFrame, path: str, num_features: int = NUM_HASH_FEATURES
) -> None:
    """Fit an overrun classifier on finished tasks with estimates and save it to a new ``path``."""
    is_overrun = expr("CAST(actual_minutes > originalestimate AS double)")
    examples = _with_features(finished_tasks.filter("originalestimate > 0")).withColumn(
        "label", is_overrun
    )
    classifier = LogisticRegression(tol=1e-4)
    fit_text_regression(
        examples,
        classifier,
        [0.0, 1.0],
        _NUMERIC_FEATURES,
        shrinkage=1,
        width=num_features,
    ).save(path)


def predict_overrun(tasks: DataFrame, path: str) -> DataFrame:
    """Add ``risk``, the probability of exceeding the estimate, using the model at ``path``."""
    scored = PipelineModel.load(path).transform(_with_features(tasks))
    risk = F.round(vector_to_array(col("probability"))[1], 5)
    return scored.select(*tasks.columns, risk.alias("risk"))


def _with_features(tasks: DataFrame) -> DataFrame:
    estimate = zeroifnull("originalestimate")
    is_estimated = estimate > 0
    is_implausible = estimate > _MAX_PLAUSIBLE_ESTIMATE_MINUTES
    # Given a plausible estimate, terms only correct its bias; otherwise they predict the full size.
    prefix = when(is_estimated & ~is_implausible, "bias").otherwise("size")
    return tasks.withColumns(
        {
            "terms": prefixed_tokens(col("name"), prefix),
            "is_estimated": is_estimated.cast("double"),
            "log_estimate": zeroifnull(F.log(estimate / DEFAULT_MINUTES)),
            "is_implausible": is_implausible.cast("double"),
            "log_excess": greatest(
                F.log(estimate / _MAX_PLAUSIBLE_ESTIMATE_MINUTES), lit(0.0)
            ),
        }
    )
