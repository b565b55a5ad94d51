"""Predict points for unestimated stories, using a model trained on the text of estimated ones."""

from itertools import pairwise
from math import log

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tallystar.models.wording import (
    NUM_HASH_FEATURES,
    fit_text_regression,
    prefixed_tokens,
)

POINT_SCALE = (1, 2, 3, 5, 8, 13, 21)
DEFAULT_POINTS = 3


def train_points_model(
    stories: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> PipelineModel:
    """Fit a regression on log story points, using only stories with a positive estimate."""
    estimated = stories.filter("storypoints > 0").withColumn(
        "label", F.log("storypoints")
    )
    regression = LinearRegression(solver="l-bfgs")
    priors = [log(DEFAULT_POINTS)]
    return fit_text_regression(
        _with_terms(estimated), regression, priors, shrinkage=2, width=num_features
    )


def suggest_points(stories: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``suggested_points``, the `POINT_SCALE` value nearest the prediction on a log scale."""
    scale_index = sum(
        (col("prediction") > log(lower * upper) / 2).cast("int")
        for lower, upper in pairwise(POINT_SCALE)
    )
    points = lit(list(POINT_SCALE))[scale_index].alias("suggested_points")
    return model.transform(_with_terms(stories)).select(*stories.columns, points)


def _with_terms(stories: DataFrame) -> DataFrame:
    terms = (
        prefixed_tokens(col(column), lit(column)) for column in ("name", "description")
    )
    return stories.withColumn("terms", concat(*terms))
