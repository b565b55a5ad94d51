import os
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar import TableStore, TrackerExport, build_session
from tests.exports import Tables, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(folder / "scratch"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes code that treats a local timestamp as an instant.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def store(spark, target) -> TableStore:
    return TableStore(spark, target)


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""

    def make_df(ddl: str, *rows: Sequence) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return make_df


@pytest.fixture
def export(spark, tmp_path) -> Callable[..., TrackerExport]:
    """Return a factory that builds an export from rows for each table."""
    export_ids = count()

    def make_export(tables: Tables, older_layout: bool = False) -> TrackerExport:
        folder = write_export(
            tmp_path / f"export{next(export_ids)}", tables, "", older_layout
        )
        return TrackerExport.from_parquet(spark, folder)

    return make_export


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing so small tables use all shuffle partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
