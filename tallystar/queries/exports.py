"""Read the queries' input folder: this month's export and last month's (suffixed ``_prev``)."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.preview import preview_time_spent
from tallystar.plans.repair import RepairedExport
from tallystar.plans.warehouse import WAREHOUSE_TABLES
from tallystar.scratch import create_scratch_folder
from tallystar.sources.export import TrackerExport
from tallystar.sources.store import TableStore

PREVIOUS_EXPORT_TIME = datetime(2024, 12, 1)
CURRENT_EXPORT_TIME = datetime(2025, 1, 1)
NEXT_DAY_TIME = datetime(2025, 1, 2)

# In the legacy loader's tables, ids below this value belong to placeholder rows.
MIN_SOURCE_ID = 1


def read_current_export(spark: SparkSession, folder: str) -> TrackerExport:
    """Read the export taken at `CURRENT_EXPORT_TIME`."""
    return TrackerExport.from_parquet(spark, folder)


def read_previous_export(spark: SparkSession, folder: str) -> TrackerExport:
    """Read the export taken at `PREVIOUS_EXPORT_TIME`."""
    return TrackerExport.from_parquet(spark, folder, "_prev")


def in_order(
    spark: SparkSession, folder: str
) -> Iterator[tuple[TrackerExport, datetime]]:
    """Yield both exports with their timestamps, in chronological order."""
    yield read_previous_export(spark, folder), PREVIOUS_EXPORT_TIME
    yield read_current_export(spark, folder), CURRENT_EXPORT_TIME


def read_legacy_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the legacy loader's warehouse tables, stored in the folder with a ``legacy_`` prefix."""
    table_names = (dimension.table for dimension in WAREHOUSE_TABLES)
    return {
        name: spark.read.parquet(f"{folder}/legacy_{name}.parquet")
        for name in table_names
    }


def repair_current_export(spark: SparkSession, folder: str) -> RepairedExport:
    """Return the repaired tables of the current export."""
    return RepairedExport(read_current_export(spark, folder))


def get_booked_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return time spent from the current export's hours view, excluding zero rows for idle tasks."""
    return preview_time_spent(
        RepairedExport(read_current_export(spark, folder).open_all())
    )


def create_target_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder for a query's tables."""
    return create_scratch_folder(spark, "warehouse")


def create_store(spark: SparkSession) -> TableStore:
    """Create an empty store for a query's tables."""
    return TableStore(spark, create_target_folder(spark))
