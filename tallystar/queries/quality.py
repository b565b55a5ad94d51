"""Data quality checks and cleaning for an export before it is loaded."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import checks, conform
from tallystar.queries.exports import read_current_export
from tallystar.reports import source_quality


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stories with empty strings replaced by null."""
    return conform.empty_to_null(read_current_export(spark, folder).stories)


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, too-long and out-of-range values in all six tables."""
    return checks.check_columns(
        read_current_export(spark, folder), source_quality.COLUMN_LIMITS
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids and names, including same-name users whose hours the view would merge."""
    return checks.check_unique(
        read_current_export(spark, folder), source_quality.UNIQUE_KEYS
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that reference a missing row or a backlog at the wrong level."""
    return checks.check_foreign_keys(
        read_current_export(spark, folder), source_quality.FOREIGN_KEYS
    )


def hierarchy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose hierarchy references the repair will override with inherited values."""
    return source_quality.hierarchy_conflicts(read_current_export(spark, folder))
