"""The generic warehouse loader: upsert staged rows into a stored table by natural key.

A load inserts new keys, overwrites rows whose data changed, and keeps rows whose key is missing
from the source (SCD type 1). See `tallystar.operators.history` for versioned tables. Staged and
stored rows are matched in a single shuffle, which also detects duplicate keys and assigns the new
surrogate ids. A single write produces all of these tables:

``di_<name>``
    The loaded table: ``id``, ``type1hash``, ``lastupdated``, the key and the data columns.
``st_<name>``
    The staged rows as loaded, with their ``action``: 'I' inserted, 'U' updated, else null.
``vanished_<name>``
    The stored rows that are missing from the source.
``di_<role>``
    For each role in ``shadows``, the loaded table with its key and data columns prefixed by it.

Staged and vanished rows are written to separate folders, one of each per table partition.
A partition whose staged rows equal its stored rows keeps its folders and skips the merge.
"""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import concat, expr, lit

from tallystar.errors import DuplicateKeyError, SchemaError
from tallystar.functions.hashing import HashMode, fingerprint
from tallystar.functions.names import quote_identifiers
from tallystar.operators.conform import has_column, add_column_if_missing
from tallystar.operators.joins import lookup, union_all
from tallystar.operators.merge import (
    IS_MISSING_FROM_SOURCE,
    INSERT,
    UPDATE,
    VANISH,
    classify_changes,
    insert_new,
    match_natural_keys,
    overwrite_changed,
    restore_hashes,
    compact_hashes,
    stamp_load_time,
)
from tallystar.scratch import materialize, scratch_scope
from tallystar.sources.store import (
    TableFiles,
    TableStore,
    repartition_by_label,
    sort_within_partitions,
    with_partition_label,
)

AUDIT_COLUMNS = ("id", "type1hash", "lastupdated")

_RESERVED_COLUMNS = {
    *AUDIT_COLUMNS,
    "action",
    "_stored",
    "_is_staged",
    "_repeated",
    "_load",
}

# Label prefixes for the two folders of each partition.
_STAGED, _VANISHED = "staged", "vanished"

_log = logging.getLogger(__name__)

MatchRule = Callable[[DataFrame], DataFrame]
LoadAction = Callable[[DataFrame, DataFrame, datetime], DataFrame]


@dataclass(frozen=True)
class Dimension:
    """Load configuration for a warehouse table, either a dimension or a fact.

    Attributes:
        name: The table name, without the ``di_`` prefix.
        keys: The natural key columns, case-insensitive. All other staged columns are data columns.
        shadows: Roles under which the table is also published, as role-playing dimensions.
        after_match: Hook that adjusts staged rows before change detection. It receives them with
            the matched ``id`` and the matched row as a struct ``stored``, both null for a new key.
            It may change data values, or set ``id`` to make a row overwrite another stored row.
            The struct is also available as ``_stored``, which is its only name if a staged column
            is already called ``stored``.
        after_load: Hook that receives the loaded table with each row's ``action``, the vanished
            keys and the load time, and returns the table to store. Later loads preserve any
            columns that it adds.
        hash_mode: The hashing mode for change detection; see `row_hash`.
        null_safe_keys: If false, a key containing a null never matches, as with SQL's ``=``,
            and is inserted again by every load.
        partition_by: Low-cardinality key columns, such as year and month, to partition the table
            by. A load rewrites only the changed partitions, and every task writes one file to
            each of them.
    """

    name: str
    keys: Sequence[str]
    shadows: Sequence[str] = ()
    after_match: MatchRule | None = None
    after_load: LoadAction | None = None
    hash_mode: HashMode = "safe"
    null_safe_keys: bool = True
    partition_by: Sequence[str] = ()

    @property
    def table(self) -> str:
        """The name of the loaded table."""
        return f"di_{self.name}"

    @property
    def staging_table(self) -> str:
        """The name of the table of staged rows with their ids."""
        return f"st_{self.name}"

    @property
    def vanished_table(self) -> str:
        """The name of the table of rows that are missing from the source."""
        return f"vanished_{self.name}"

    @property
    def last_id_property(self) -> str:
        """The store property holding the id high-water mark, which deletes do not lower."""
        return last_id_property(self.table)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for one load of a table, and the highest id assigned in that table so far."""

    table_name: str
    inserted: int
    updated: int
    unchanged: int
    vanished: int
    last_id: int


def load_dimension(
    store: TableStore, dimension: Dimension, staged: DataFrame, load_time: datetime
) -> LoadCounts:
    """Upsert a full snapshot of staged rows, creating the table on first use. The caller commits.

    Raises `DuplicateKeyError`, leaving all tables unchanged, if staged rows share a natural key.
    """
    last_load_property = f"{dimension.table}.last_load"
    last_load_number, last_layout = store.properties.get(last_load_property, (0, None))
    load_number = last_load_number + 1
    layout = [*dimension.partition_by, staged.schema.simpleString()]
    skip_unchanged = layout == last_layout and _can_skip_unchanged_partitions(
        store, dimension
    )
    with scratch_scope():
        merged_files, counts = _merge_and_write(
            store, dimension, staged, load_time, load_number, skip_unchanged
        )

    staged_columns = [*AUDIT_COLUMNS, *quote_identifiers(staged.columns)]
    *stored_columns, action_expr = merged_files.columns
    staged_files, vanished_files = (
        _filter_files_by_prefix(merged_files, prefix) for prefix in (_STAGED, _VANISHED)
    )
    vanished_files = vanished_files.select(staged_columns)

    loaded_files = merged_files.select(stored_columns)
    if dimension.after_load:
        merged_df = store.open(merged_files)
        result_df = dimension.after_load(
            merged_df, store.open(vanished_files), load_time
        )
        purged_df = merged_df.filter(f"NOT {IS_MISSING_FROM_SOURCE}")
        if result_df.columns == purged_df.columns and result_df.sameSemantics(
            purged_df
        ):
            loaded_files = staged_files.select(stored_columns)
        elif result_df is not merged_df:
            loaded_files = store.write(dimension.table, result_df.drop("action"))

    store.properties[last_load_property] = load_number, layout
    store.put(dimension.table, loaded_files)
    store.put(
        dimension.staging_table, staged_files.select([*staged_columns, action_expr])
    )
    store.put(dimension.vanished_table, vanished_files)
    for role in dimension.shadows:
        prefixed_columns = [f"`{name}` AS `{role}_{name}`" for name in staged.columns]
        store.put(
            f"di_{role}", loaded_files.select([*AUDIT_COLUMNS, *prefixed_columns])
        )
    _log.info("%s", counts)
    return counts


def upsert_partitions(
    store: TableStore,
    dimension: Dimension,
    staged: DataFrame,
    load_time: datetime,
    *,
    part: Column,
    parts: Collection[str],
    retired: DataFrame | None = None,
) -> None:
    """Upsert into the given partitions of a table without reading or writing the others.

    ``part`` must be derived from the natural key; see `TableStore.replace_parts`. Stored rows that
    are not staged are kept, unless their ``id`` is in ``retired``. Intended for streaming loads: it
    writes only ``di_<name>`` and does not run the ``after_load`` hook.
    """
    stored = store.get(dimension.table, parts)
    if retired is not None:
        stored = stored.join(retired, "id", "left_anti")
    merge = _MergeResult(store, dimension, staged, stored, load_time)
    merged_df = merge.watch(repartition_by_label(merge.rows, part)).drop("action")
    store.replace_parts(dimension.table, merged_df, parts)
    merge.finish()


def last_id_property(table: str) -> str:
    """Return the equivalent of `Dimension.last_id_property` for a table name."""
    return f"{table}.last_id"


def merge_rows(
    dimension: Dimension,
    staged: DataFrame,
    stored: DataFrame | None,
    last_id: int,
    load_time: datetime,
) -> DataFrame:
    """Return the merged table with ``action`` and ``_repeated`` columns, without writing it."""
    keys, data_columns = split_key_and_data_columns(staged, dimension.keys)
    stored = _align_stored_schema(staged, stored)
    if dimension.after_match:
        staged = _apply_match_rule(dimension, staged, stored)
    passthrough_columns = stored.drop(*AUDIT_COLUMNS, *staged.columns).columns
    stored = compact_hashes(stored, data_columns, dimension.hash_mode)
    return (
        match_natural_keys(staged, stored, keys, dimension.null_safe_keys)
        .transform(restore_hashes, data_columns, dimension.hash_mode)
        .transform(classify_changes, data_columns, dimension.hash_mode)
        .transform(insert_new, last_id)
        .transform(overwrite_changed, data_columns)
        .transform(stamp_load_time, load_time)
        .selectExpr(
            *AUDIT_COLUMNS,
            *quote_identifiers(staged.columns),
            *(f"_stored.{name}" for name in quote_identifiers(passthrough_columns)),
            "action",
            "_repeated",
        )
    )


def split_key_and_data_columns(
    staged: DataFrame, keys: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the key and data column names, using the casing of the staged schema."""
    columns_by_lowercase = {name.lower(): name for name in staged.columns}
    if reserved := _RESERVED_COLUMNS & columns_by_lowercase.keys():
        raise SchemaError(
            f"The loader needs the column names {sorted(reserved)} for itself."
        )
    if not keys or any(key.lower() not in columns_by_lowercase for key in keys):
        raise SchemaError(
            f"The natural key {list(keys)} is not among {staged.columns}."
        )
    key_columns = [columns_by_lowercase[key.lower()] for key in keys]
    return key_columns, [name for name in staged.columns if name not in key_columns]


def read_with_outcome(store: TableStore, dimension: Dimension) -> DataFrame:
    """Read the rows of the last load, with each row's action as a readable ``outcome`` label."""
    outcome_expr = f"""CASE action WHEN '{INSERT}' THEN 'inserted' WHEN '{UPDATE}' THEN 'updated'
                               ELSE 'unchanged' END AS outcome"""
    staged = store.read(dimension.staging_table).selectExpr(
        "* EXCEPT (action)", outcome_expr
    )
    vanished = store.read(dimension.vanished_table).withColumn(
        "outcome", lit("vanished")
    )
    return staged.unionByName(vanished)


class _MergeResult:
    """The merged ``rows`` of one load, counted and validated by observing the write."""

    def __init__(
        self,
        store: TableStore,
        dimension: Dimension,
        staged: DataFrame,
        stored: DataFrame | None,
        load_time: datetime,
    ):
        keys, _ = split_key_and_data_columns(staged, dimension.keys)
        last_id = store.properties.get(dimension.last_id_property, 0)
        self.rows = merge_rows(dimension, staged, stored, last_id, load_time)
        self._store, self._dimension = store, dimension
        self._metrics = _build_load_metrics(keys, last_id)
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the load metrics. No shuffle may follow, or a stage retry would double-count."""
        return df.observe(self._observation, *self._metrics).drop("_repeated")

    def finish(self) -> LoadCounts:
        """Raise on duplicate keys, otherwise record the highest id. Call after the write."""
        metrics = self._observation.get
        table = self._dimension.table
        if duplicate_key := metrics.pop("repeated_key"):
            raise DuplicateKeyError(table, duplicate_key)
        counts = LoadCounts(table, **metrics)
        self._store.properties[self._dimension.last_id_property] = counts.last_id
        return counts


def _merge_and_write(
    store: TableStore,
    dimension: Dimension,
    staged: DataFrame,
    load_time: datetime,
    load_number: int,
    skip_unchanged: bool,
) -> tuple[TableFiles, LoadCounts]:
    """Merge and write, returning the full table's files (``action`` last) and the load counts."""
    part, reused_folders, unchanged_count, labels = (
        _partition_name(dimension),
        {},
        0,
        None,
    )
    if skip_unchanged:
        # The diff and the merge both read the staged rows, which may be expensive to recompute.
        staged = materialize(staged)
        changed_partitions, unchanged_count = _diff_partitions(
            store.read(dimension.staging_table), staged, part
        )
        labels = {
            prefix + name
            for prefix in (_STAGED, _VANISHED)
            for name in changed_partitions
        }
        folders = store.files(dimension.table).folders
        reused_folders = {
            label: path for label, path in folders.items() if label not in labels
        }
        staged = staged.filter(part.isin(changed_partitions))

    merge = _MergeResult(
        store, dimension, staged, store.get(dimension.table, labels), load_time
    )
    label = concat(
        expr(f"IF({IS_MISSING_FROM_SOURCE}, '{_VANISHED}', '{_STAGED}')"), part
    )
    labelled_df = with_partition_label(merge.rows, label)
    if dimension.partition_by:
        # The write sorts by partition anyway, and identical rows compress better when adjacent.
        labelled_df = sort_within_partitions(labelled_df, "type1hash")
    # Reused folders hold actions from earlier loads, so tag each row with the load that wrote it.
    labelled_df = merge.watch(labelled_df).withColumn("_load", lit(load_number))
    action_expr = (
        f"IF(_load = {load_number} OR {IS_MISSING_FROM_SOURCE}, action, NULL) AS action"
    )
    columns = [
        *quote_identifiers(merge.rows.drop("action", "_repeated").columns),
        action_expr,
    ]
    files = (
        store.write_parts(dimension.table, labelled_df)
        .plus(reused_folders)
        .select(columns)
    )

    counts = merge.finish()
    reused_vanished_files = _filter_files_by_prefix(
        files.only(reused_folders), _VANISHED
    )
    vanished_count = (
        store.open(reused_vanished_files).count()
        if reused_vanished_files.folders
        else 0
    )
    return files, replace(
        counts,
        unchanged=counts.unchanged + unchanged_count,
        vanished=counts.vanished + vanished_count,
    )


def _partition_name(dimension: Dimension) -> Column:
    if set(map(str.lower, dimension.partition_by)) - set(
        map(str.lower, dimension.keys)
    ):
        raise SchemaError(
            f"{dimension.table} can be partitioned only by columns of its key."
        )
    segments = (
        f"'-{name}-', nvl(string(`{name}`), 'none')" for name in dimension.partition_by
    )
    return expr(f"concat({', '.join(segments)})")


def _filter_files_by_prefix(files: TableFiles, prefix: str) -> TableFiles:
    return files.only([label for label in files.folders if label.startswith(prefix)])


def _can_skip_unchanged_partitions(store: TableStore, dimension: Dimension) -> bool:
    """Return whether the load is idempotent and the table is unmodified since its last merge."""
    if (
        not dimension.partition_by
        or dimension.after_match
        or not dimension.null_safe_keys
    ):
        return False
    table_folders, staged_folders, vanished_folders = (
        store.folders(name)
        for name in (dimension.table, dimension.staging_table, dimension.vanished_table)
    )
    return table_folders in (staged_folders, staged_folders | vanished_folders)


def _diff_partitions(
    stored: DataFrame, staged: DataFrame, part: Column
) -> tuple[list[str], int]:
    """Return the names of the changed partitions and the total row count of the unchanged ones."""
    summaries = (
        df.groupBy(part.alias("part")).agg(
            fingerprint(staged.columns).alias("fingerprint")
        )
        for df in (stored, staged)
    )
    occurrences = Counter(
        (name, tuple(summary)) for name, summary in union_all(summaries).collect()
    )
    changed = {name for (name, _), count in occurrences.items() if count == 1}
    return sorted(changed), sum(
        summary[0] for name, summary in occurrences if name not in changed
    )


def _align_stored_schema(staged: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Add missing staged columns to the stored table, or return an empty one on the first load."""
    if stored is None:
        return staged.limit(0).selectExpr(
            "CAST(NULL AS bigint) AS id",
            "CAST(NULL AS string) AS type1hash",
            "CAST(NULL AS timestamp_ntz) AS lastupdated",
            "*",
        )
    for field in staged.schema:
        stored = add_column_if_missing(stored, field.name, field.dataType)
    return stored


def _apply_match_rule(
    dimension: Dimension, staged: DataFrame, stored: DataFrame
) -> DataFrame:
    """Run the ``after_match`` hook, then give each row the natural key stored for its id."""
    keys, _ = split_key_and_data_columns(staged, dimension.keys)
    matched = match_natural_keys(staged, stored, keys, dimension.null_safe_keys)
    stored_alias = [] if has_column(staged, "stored") else ["_stored AS stored"]
    hook_input = matched.filter("_is_staged").selectExpr(
        "_stored.id", *quote_identifiers(staged.columns), "_stored", *stored_alias
    )
    key_struct = f"struct({', '.join(quote_identifiers(keys))})"
    adjusted = lookup(
        dimension.after_match(hook_input), stored, "id", [f"{key_struct} AS _owner"]
    )
    resolved_keys = {
        name: expr(f"IF(_owner IS NULL, `{name}`, _owner.`{name}`)") for name in keys
    }
    return adjusted.withColumns(resolved_keys).select(*staged.columns)


def _build_load_metrics(keys: Sequence[str], last_id: int) -> list[Column]:
    metrics = (
        f"count_if(action = '{INSERT}') AS inserted",
        f"count_if(action = '{UPDATE}') AS updated",
        "count_if(action IS NULL) AS unchanged",
        f"count_if(action = '{VANISH}') AS vanished",
        f"greatest(max(id), {last_id}L) AS last_id",
        f"min(IF(_repeated, to_json(struct({', '.join(quote_identifiers(keys))})), NULL)) AS repeated_key",
    )
    return [expr(metric) for metric in metrics]
