"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.files import COMPRESSION, Folder

_scope_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` and return its path.

    The folder is removed at the end of the enclosing `scratch_scope`, or else of the application.
    """
    folder = Folder(
        spark, f"{_get_scratch_root(spark)}/tallystar-{purpose}-{uuid4().hex}"
    )
    folder.create_temporary()
    if (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit."""
    tracked_folders: list[Folder] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            folder.remove_temporary()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table, truncating its lineage and giving Spark size statistics.

    The table is read back in the ``spark`` session, which defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )
