"""Loader for type 2 slowly changing dimensions (SCD2), which keep dated versions of each row."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from tallystar.functions.dates import timestamp_ntz_literal
from tallystar.operators.checks import require_unique
from tallystar.operators.dimension import split_key_and_data_columns
from tallystar.operators.keys import with_surrogate_ids
from tallystar.sources.store import TableStore


@dataclass(frozen=True)
class VersionedTable:
    """An SCD2 table in which a change to a ``versioned`` column creates a new row version.

    All other data columns are type 1: they are overwritten in every version of the row.
    """

    name: str
    keys: Sequence[str]
    versioned: Sequence[str]


def load_scd2(
    store: TableStore, table: VersionedTable, staged: DataFrame, load_time: datetime
) -> None:
    """Load a full snapshot of staged rows as the current versions (null ``valid_to``).

    At the load time, the current version of each changed or missing row is closed, and a version
    is opened for each changed or new row. Existing versions keep their ``id``. The caller commits.
    """
    keys, _ = split_key_and_data_columns(staged, table.keys)
    require_unique(staged, keys, table.name)

    last_id_property = f"{table.name}.last_id"
    last_id = store.properties.get(last_id_property, 0)
    stored = store.get(table.name)
    if stored is None:
        versions = _open_versions(staged, keys, last_id, load_time)
    else:
        current = stored.filter("valid_to IS NULL").alias("old")
        is_unchanged = expr(_null_safe_join_condition([*keys, *table.versioned]))
        changed = staged.alias("new").join(current, is_unchanged, "left_anti")
        versions = _update_versions(table, stored, staged, load_time).unionByName(
            _open_versions(changed, keys, last_id, load_time)
        )

    observation = Observation()
    store.replace(
        table.name, versions.observe(observation, F.max("id").alias("last_id"))
    )
    store.properties[last_id_property] = observation.get["last_id"] or 0


def _open_versions(
    df: DataFrame, keys: Sequence[str], last_id: int, load_time: datetime
) -> DataFrame:
    return with_surrogate_ids(df, keys, last_id).withColumns(
        {
            "valid_from": timestamp_ntz_literal(load_time),
            "valid_to": lit(None).cast("timestamp_ntz"),
        }
    )


def _update_versions(
    table: VersionedTable, stored: DataFrame, staged: DataFrame, load_time: datetime
) -> DataFrame:
    immutable_columns = [*table.keys, *table.versioned]
    incoming = staged.withColumn("_staged", lit(True)).alias("new")
    is_expired = expr(
        f"_staged IS NULL OR NOT ({_null_safe_join_condition(immutable_columns)})"
    )
    return (
        stored.alias("old")
        .join(incoming, expr(_null_safe_join_condition(table.keys)), "left")
        .select(
            *(f"old.`{name}`" for name in ("id", "valid_from", *immutable_columns)),
            coalesce(
                "valid_to", when(is_expired, timestamp_ntz_literal(load_time))
            ).alias("valid_to"),
            *(
                expr(f"IF(_staged, new.`{name}`, old.`{name}`) AS `{name}`")
                for name in staged.drop(*immutable_columns).columns
            ),
        )
    )


def _null_safe_join_condition(columns: Sequence[str]) -> str:
    return " AND ".join(f"old.`{name}` <=> new.`{name}`" for name in columns)
