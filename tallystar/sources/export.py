"""Access to a full export of the project tracker."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.parallel import run_in_parallel
from tallystar.sources.schemas import OPTIONAL_COLUMNS, TRACKER_SCHEMAS, conform_schema


class TrackerExport(Mapping[str, DataFrame]):
    """The six tracker tables by name, each lazily loaded and validated against its schema."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, suffix: str = ""
    ) -> "TrackerExport":
        """Create an export from tables stored in ``folder`` as ``<table><suffix>.parquet``."""
        return cls(
            spark, lambda table: spark.read.parquet(f"{folder}/{table}{suffix}.parquet")
        )

    def open_all(self) -> "TrackerExport":
        """Eagerly open and validate all six tables in parallel."""
        run_in_parallel(
            self.spark, *(partial(self.__getitem__, table) for table in self)
        )
        return self

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            schema = TRACKER_SCHEMAS[table]
            optional_cols = OPTIONAL_COLUMNS.get(table, ())
            self._opened[table] = conform_schema(
                self._open_table(table), schema, optional_cols
            )
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(TRACKER_SCHEMAS)

    def __len__(self) -> int:
        return len(TRACKER_SCHEMAS)

    @property
    def backlogs(self) -> DataFrame:
        """Products, projects and sprints."""
        return self["backlogs"]

    @property
    def stories(self) -> DataFrame:
        """User stories. Exports from older tracker versions have no ``iteration_id`` column."""
        return self["stories"]

    @property
    def labels(self) -> DataFrame:
        """Story labels."""
        return self["story_labels"]

    @property
    def tasks(self) -> DataFrame:
        """Tasks with their effort estimates."""
        return self["tasks"]

    @property
    def entries(self) -> DataFrame:
        """Hour entries, by far the largest table."""
        return self["hourentries"]

    @property
    def users(self) -> DataFrame:
        """User accounts."""
        return self["tracker_users"]
