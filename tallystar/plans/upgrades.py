"""Versioned warehouse schema migrations, applied to stored tables before the next load."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from tallystar.errors import SchemaError
from tallystar.functions.hashing import row_hash
from tallystar.operators.dimension import Dimension
from tallystar.operators.joins import lookup
from tallystar.plans.warehouse import (
    STORIES,
    STORY_COLUMN_MAPPING,
    TASK_COLUMN_MAPPING,
    TASKS,
)
from tallystar.sources.store import TableStore

FIRST_VERSION = 1
SCHEMA_VERSION = "schema_version"

# Maps each upgradable table to its extract table and its column mapping in the first version.
_DIMENSION_SOURCES = {
    TASKS.table: ("ex_task", TASK_COLUMN_MAPPING),
    STORIES.table: ("ex_story", STORY_COLUMN_MAPPING),
}


@dataclass(frozen=True)
class Upgrade:
    """A migration to ``version`` that adds nullable data columns to the task or story dimension.

    ``columns`` maps each new column name to a SQL expression over the dimension's extract table.
    """

    version: int
    dimension: Dimension
    columns: Mapping[str, str]


def apply_upgrades(store: TableStore, upgrades: Sequence[Upgrade] = ()) -> None:
    """Migrate a possibly empty warehouse to the latest declared version. The caller commits.

    Each pending upgrade backfills its columns from the last run's extract tables, using null for
    rows missing from that run. Ids, load times and other data are preserved. Row hashes are
    recomputed, so the next load only updates rows that have actually changed.

    Raises `SchemaError`, without making changes, if the stored version is not a declared version.
    """
    upgrades = sorted(upgrades, key=lambda upgrade: upgrade.version)
    versions = [FIRST_VERSION, *(upgrade.version for upgrade in upgrades)]
    if versions != list(range(FIRST_VERSION, FIRST_VERSION + len(versions))):
        raise SchemaError(f"Schema versions must be consecutive, unlike {versions}.")
    stored_version = store.properties.get(SCHEMA_VERSION, FIRST_VERSION)
    if stored_version not in versions:
        raise SchemaError(
            f"{store.root} has schema version {stored_version}, which is unknown."
        )

    for index, upgrade in enumerate(upgrades):
        if upgrade.version > stored_version and upgrade.dimension.table in store:
            _backfill(store, upgrade, upgrades[:index])
    store.properties[SCHEMA_VERSION] = versions[-1]


def get_added_columns(
    upgrades: Sequence[Upgrade], dimension: Dimension
) -> dict[str, str]:
    """Return the columns that the upgrades add to a dimension, in version order."""
    return {
        name: source_expr
        for upgrade in sorted(upgrades, key=lambda upgrade: upgrade.version)
        if upgrade.dimension.table == dimension.table
        for name, source_expr in upgrade.columns.items()
    }


def _backfill(
    store: TableStore, upgrade: Upgrade, prior_upgrades: Sequence[Upgrade]
) -> None:
    dimension, (key,) = upgrade.dimension, upgrade.dimension.keys
    extract_table, base_mapping = _DIMENSION_SOURCES[dimension.table]
    select_exprs = [
        f"{source_expr} AS {name}" for name, source_expr in upgrade.columns.items()
    ]
    backfilled = lookup(
        store.read(dimension.table),
        store.read(extract_table),
        key,
        select_exprs,
        key=base_mapping[key],
    )
    full_mapping = base_mapping | get_added_columns(
        [*prior_upgrades, upgrade], dimension
    )
    new_hash = row_hash(
        backfilled.select(*full_mapping).drop(key).schema.fields, dimension.hash_mode
    )
    store.replace(dimension.table, backfilled.withColumn("type1hash", new_hash))
