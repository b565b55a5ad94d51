"""Read streams and apply their micro-batches to stored tables exactly once."""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallystar.errors import CheckpointMismatchError, SchemaError
from tallystar.scratch import scratch_scope
from tallystar.sources.files import Folder
from tallystar.sources.store import TableStore, repartition_by_label

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass {"processingTime": "5 minutes"} to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Number of consecutive ids per table partition. A batch rewrites every partition it affects, and
# each partition is a directory, so choose a width that gives at most a few thousand partitions.
IDS_PER_PARTITION = 1 << 14

_LAST_BATCH = "last_batch"
_QUERY_ID = "query_id"
_IDS_PER_PART = "ids_per_part"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files under ``folder`` recursively as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


def start_foreach_batch(
    stream: DataFrame,
    target: str,
    process_batch: Callable[[TableStore, DataFrame], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with the store in ``target`` for each batch, then commit.

    The batch id is committed atomically with the tables, so a failed batch commits nothing and a
    batch replayed after a crash is detected and skipped. Batch ids are valid only for the
    checkpoint that issued them. If the checkpoint is missing, belongs to another query, or is
    behind or ahead of the tables, `CheckpointMismatchError` is raised and nothing is changed.
    """
    store = TableStore(stream.sparkSession, target)
    checkpoint = Folder(stream.sparkSession, f"{target}/_progress")
    if _LAST_BATCH in store.properties:
        query_id = _read_query_id(checkpoint)
        if not query_id or query_id != store.properties.get(_QUERY_ID, query_id):
            raise CheckpointMismatchError(target)

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.properties.get(_LAST_BATCH, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise CheckpointMismatchError(target)
        if batch_id == last_batch_id:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope():
            process_batch(store, batch)
        store.properties |= {
            _LAST_BATCH: batch_id,
            _QUERY_ID: _read_query_id(checkpoint),
        }
        store.commit()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch_once)
    writer = writer.option("checkpointLocation", checkpoint.path).trigger(**trigger)
    return _start_with_rocksdb_state(stream.sparkSession, writer)


def id_range_partition(store: TableStore, id_expr: str, width: int) -> Column:
    """Return a partition label that groups the SQL expression ``id_expr`` into ranges of ``width``.

    The first width used with a store is persisted and overrides later values.
    """
    if _LAST_BATCH in store.properties and _IDS_PER_PART not in store.properties:
        raise SchemaError(
            f"The tables in {store.root} are not kept by id ranges; start anew."
        )
    width = store.properties.setdefault(_IDS_PER_PART, width)
    return expr(f"CAST(({id_expr}) - pmod({id_expr}, {width}) AS string)")


def get_affected_partitions(df: DataFrame, partition_expr: Column) -> set[str]:
    """Return the distinct partition labels (months or id ranges) of the rows in ``df``."""
    return {label for (label,) in df.select(partition_expr).distinct().collect()}


def add_to_totals(
    store: TableStore,
    table: str,
    totals: DataFrame,
    sum_cols: Sequence[str],
    partition_expr: Column,
    partitions: set[str],
) -> None:
    """Merge ``totals`` into the table, summing ``sum_cols`` grouped by all other columns."""
    if (existing := store.get(table, partitions)) is not None:
        key_cols = totals.drop(*sum_cols).columns
        sum_exprs = (F.sum(name).alias(name) for name in sum_cols)
        totals = existing.unionByName(totals).groupBy(*key_cols).agg(*sum_exprs)
    store.replace_parts(table, repartition_by_label(totals, partition_expr), partitions)


def _read_query_id(checkpoint: Folder) -> str | None:
    return (
        json.loads(checkpoint.read_text("metadata"))["id"]
        if checkpoint.has("metadata")
        else None
    )


def _start_with_rocksdb_state(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start the query, defaulting to RocksDB because state is unbounded without a watermark."""
    if spark.conf.get(_STATE_PROVIDER_KEY, None):
        return writer.start()
    spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_STATE_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_PROVIDER_KEY)
