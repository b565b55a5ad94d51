"""A Parquet table store with atomic multi-table commits.

Parquet cannot be updated in place, so every write goes to a new folder. A commit is a small JSON
manifest listing the folders that make up each table. Other readers see the previous commit until
the manifest is written, so a run that fails partway leaves the committed tables unchanged.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.functions.names import quote_identifiers
from tallystar.sources.files import COMPRESSION, Folder

_PARTITION_COLUMN = "tallystar_part"


def with_partition_label(df: DataFrame, partition_label: Column) -> DataFrame:
    """Add the partition label column. Labels must not be null or empty."""
    return df.withColumn(_PARTITION_COLUMN, partition_label)


def repartition_by_label(df: DataFrame, partition_label: Column) -> DataFrame:
    """Apply `with_partition_label` and rebalance by label to produce evenly sized files."""
    return with_partition_label(df, partition_label).hint(
        "rebalance", _PARTITION_COLUMN
    )


def sort_within_partitions(labelled_df: DataFrame, *columns: str) -> DataFrame:
    """Sort the result of `with_partition_label` by ``columns`` within each output file."""
    return labelled_df.sortWithinPartitions(_PARTITION_COLUMN, *columns)


@dataclass(frozen=True)
class TableFiles:
    """Table metadata: schema, Parquet folders by label, projection and optional row filter."""

    schema: dict[str, Any]
    folders: dict[str, str]
    columns: list[str]
    condition: str | None = None

    def select(self, columns: Sequence[str], where: str | None = None) -> "TableFiles":
        """Return a zero-copy view of the same files with the given SQL projection and filter."""
        return replace(self, columns=list(columns), condition=where)

    def only(self, labels: Collection[str]) -> "TableFiles":
        """Return a copy restricted to the folders with the given labels."""
        return replace(self, folders={label: self.folders[label] for label in labels})

    def plus(self, folders: Mapping[str, str]) -> "TableFiles":
        """Return a copy with the given folders added. Existing labels take precedence."""
        return replace(self, folders={**folders, **self.folders})


class TableStore:
    """The latest committed tables under ``root``, plus this instance's uncommitted changes.

    Assumes a single writer, whose threads may work on different tables concurrently.
    Superseded folders are never deleted, so previously read DataFrames remain valid.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._version = 0
        self._tables: dict[str, TableFiles] = {}
        self.properties: dict[str, Any] = {}
        if commit_file := self._latest_commit():
            manifest = json.loads(self._commits.read_text(commit_file))
            self._version = manifest["version"]
            self._tables = {
                name: TableFiles(**files) for name, files in manifest["tables"].items()
            }
            self.properties = manifest["properties"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions of a table written with `replace_parts`."""
        if name not in self:
            raise LookupError(f"{self.root} has no table {name}.")
        return self.open(self._tables[name], partitions)

    def open(
        self, files: TableFiles, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read`, but for files that may not be registered as a table yet."""
        labels = (
            label
            for label in files.folders
            if partitions is None or label in partitions
        )
        paths = [f"{self.root}/{files.folders[label]}" for label in labels]
        df = self.spark.read.schema(StructType.fromJson(files.schema)).parquet(*paths)
        if files.condition:
            df = df.filter(files.condition)
        return df.selectExpr(*files.columns)

    def get(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame | None:
        """Like `read`, but return ``None`` if the table does not exist."""
        return self.read(name, partitions) if name in self else None

    def as_sql(self, name: str) -> str:
        """Return a standalone query that reads a table's current snapshot in any Spark session."""
        files = self._tables[name]
        schema = StructType.fromJson(files.schema)
        column_types = dict(
            zip(
                quote_identifiers(schema.names),
                (field.dataType.simpleString() for field in schema),
            )
        )
        cast_exprs = ", ".join(
            f"CAST({column} AS {sql_type}) AS {column}"
            for column, sql_type in column_types.items()
        )
        null_exprs = ", ".join(f"NULL AS {column}" for column in column_types)
        # Spark cannot infer a schema from an empty folder.
        has_files = any(
            Folder(self.spark, path).names() for path in self.folders(name).values()
        )
        glob_alternatives = ",".join(
            re.sub("[,}]", r"\\\g<0>", path) for path in files.folders.values()
        )
        parquet_source = f"parquet.`{self.root}/{{{glob_alternatives}}}`"
        subquery = f"SELECT {cast_exprs} FROM {parquet_source if has_files else f'(SELECT {null_exprs} LIMIT 0)'}"
        return f"SELECT {', '.join(files.columns)} FROM ({subquery}) WHERE {files.condition or True}"

    def files(self, name: str) -> TableFiles:
        """Return a table's file metadata."""
        return self._tables[name]

    def folders(self, name: str) -> dict[str, str]:
        """Return the full paths of a table's folders, keyed by label."""
        return {
            label: f"{self.root}/{path}"
            for label, path in self._tables[name].folders.items()
        }

    def write(self, name: str, df: DataFrame) -> TableFiles:
        """Write ``df`` to a new folder, which is not part of any table until passed to `put`."""
        label = uuid4().hex
        df.write.parquet(f"{self.root}/{name}/{label}", compression=COMPRESSION)
        return TableFiles(
            df.schema.jsonValue(),
            {label: f"{name}/{label}"},
            quote_identifiers(df.columns),
        )

    def write_parts(self, name: str, labelled_df: DataFrame) -> TableFiles:
        """Like `write`, but with one folder per partition.

        ``labelled_df`` must come from `with_partition_label` or `repartition_by_label`.
        """
        folder = f"{name}/{uuid4().hex}"
        data_df = labelled_df.drop(_PARTITION_COLUMN)
        labelled_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.root}/{folder}", compression=COMPRESSION
        )
        partition_folders = {
            unquote(child.removeprefix(f"{_PARTITION_COLUMN}=")): f"{folder}/{child}"
            for child in Folder(self.spark, f"{self.root}/{folder}").names()
        }
        return TableFiles(
            data_df.schema.jsonValue(),
            partition_folders,
            quote_identifiers(data_df.columns),
        )

    def put(self, name: str, files: TableFiles) -> None:
        """Register written files as the contents of a table."""
        self._tables[name] = files

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or overwrite a table."""
        self.put(name, self.write(name, df))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name. Create the table if it is missing.

        Each append adds a folder and leaves existing ones untouched; `compact` merges them.
        """
        if name not in self:
            self.replace(name, df)
            return
        existing_files = self._tables[name]
        new_files = self.write(
            name, df.to(StructType.fromJson(existing_files.schema).toNullable())
        )
        self.put(name, existing_files.plus(new_files.folders))

    def compact(self, name: str) -> None:
        """Rewrite a table into a single folder, merging those created by appends."""
        self.replace(name, self.read(name))

    def replace_parts(
        self,
        name: str,
        labelled_df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite some or all partitions of a partitioned table; see `write_parts`.

        ``labelled_df`` must hold the complete new contents of ``partitions``. Listed partitions
        that receive no rows are dropped. Files in all other partitions are left untouched.
        """
        files = self.write_parts(name, labelled_df)
        if partitions is not None:
            if unexpected_partitions := sorted(files.folders.keys() - set(partitions)):
                raise ValueError(
                    f"Rows for {name} fall outside the replaced parts: {unexpected_partitions}"
                )
            existing_folders = self._tables[name].folders if name in self else {}
            files = files.plus(
                {
                    label: path
                    for label, path in existing_folders.items()
                    if label not in partitions
                }
            )
        self.put(name, files)

    def commit(self) -> None:
        """Atomically publish all changes to tables and properties."""
        version = self._version + 1
        tables = {name: asdict(files) for name, files in sorted(self._tables.items())}
        manifest = {"version": version, "properties": self.properties, "tables": tables}
        self._commits.create_text(_commit_file_name(version), json.dumps(manifest))
        self._version = version

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or incomplete runs. Delete only while no job is running."""
        referenced_paths = {
            path for files in self._tables.values() for path in files.folders.values()
        }
        parent_paths = {path.rpartition("/")[0] for path in referenced_paths}

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in Folder(self.spark, f"{self.root}/{folder}").names():
                if (path := f"{folder}/{name}") in parent_paths:
                    yield from find_unreferenced(path)
                elif path not in referenced_paths:
                    yield f"{self.root}/{path}"

        return [path for name in self for path in find_unreferenced(name)]

    def _latest_commit(self) -> str | None:
        """Find the latest commit file by exponential search, as versions are consecutive."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_commit_file_name(version))

        if is_missing(1):
            return max(self._commits.names(), default=None)
        upper_bound = 2
        while not is_missing(upper_bound):
            upper_bound *= 2
        return _commit_file_name(
            bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing) - 1
        )


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
