"""Data quality checks that validate database-style constraints and return the violations."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tallystar.errors import DuplicateKeyError
from tallystar.operators.joins import union_all


@dataclass(frozen=True)
class ColumnConstraint:
    """Constraints on a single column. Null values can only violate ``required``.

    Attributes:
        max_length: The maximum string length, in Unicode code points.
        value_range: The minimum and maximum allowed values, inclusive.
        row_id: The column that identifies the row in a reported violation.
        joined_by: If set, ``max_length`` applies to all values of a ``row_id``
            concatenated with this separator, as they would be stored.
    """

    table: str
    column: str
    required: bool = False
    max_length: int | None = None
    value_range: tuple[int, int] | None = None
    row_id: str = "id"
    joined_by: str | None = None


@dataclass(frozen=True)
class UniqueKey:
    """A uniqueness constraint. ``columns`` maps each reported alias to its source column."""

    rule: str
    table: str
    columns: Mapping[str, str]


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must reference a row of ``parent``.

    Attributes:
        where: A SQL condition that selects the rows to check.
        parent_where: A SQL condition that the parent row must satisfy.
    """

    table: str
    column: str
    parent: str
    parent_key: str = "id"
    where: str = "true"
    parent_where: str = "true"


def check_columns(
    tables: Mapping[str, DataFrame], constraints: Iterable[ColumnConstraint]
) -> DataFrame:
    """Return one row per violation, with the observed length or value. Tables are scanned once."""
    checks_by_table: dict[tuple[str, str], list[Column]] = {}
    violations = []
    for constraint in constraints:
        if checks := list(_row_checks(constraint)):
            checks_by_table.setdefault(
                (constraint.table, constraint.row_id), []
            ).extend(checks)
        if constraint.joined_by is not None:
            lengths = _concatenated_lengths(tables[constraint.table], constraint)
            check = _length_check(constraint, col("length"))
            violations.append(
                _find_violations(lengths, constraint.table, constraint.row_id, [check])
            )
    for (table, row_id), checks in checks_by_table.items():
        violations.append(_find_violations(tables[table], table, row_id, checks))
    return union_all(violations)


def find_duplicate_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return duplicate key values with their row count as ``copies``. Nulls compare as equal."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")


def require_unique(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise `DuplicateKeyError` if the rows to be loaded into ``table`` have duplicate keys."""
    if (
        duplicate := find_duplicate_keys(df, keys)
        .select(to_json(struct(*keys)))
        .first()
    ):
        raise DuplicateKeyError(table, duplicate[0])


def check_unique(
    tables: Mapping[str, DataFrame], keys: Iterable[UniqueKey]
) -> DataFrame:
    """Return one row per unique key constraint and duplicate value."""
    violations = []
    for key in keys:
        columns = [col(column).alias(alias) for alias, column in key.columns.items()]
        duplicates = find_duplicate_keys(tables[key.table], columns)
        violations.append(duplicates.select(lit(key.rule).alias("rule"), "*"))
    all_violations = union_all(violations)
    return all_violations.select(*all_violations.drop("copies").columns, "copies")


def check_foreign_keys(
    tables: Mapping[str, DataFrame], keys: Iterable[ForeignKey]
) -> DataFrame:
    """Return one row per table, column and orphaned foreign key value, with its row count.

    Values are aggregated before the join, so a parent with many children is looked up once.
    """
    violations = []
    for key in keys:
        children = tables[key.table].filter(key.where).dropna(subset=[key.column])
        parents = tables[key.parent].filter(key.parent_where)
        violations.append(
            children.groupBy(col(key.column).alias("missing_id"))
            .count()
            .join(
                parents.selectExpr(f"`{key.parent_key}` AS missing_id"),
                "missing_id",
                "anti",
            )
            .withColumns({"table_name": lit(key.table), "column_name": lit(key.column)})
        )
    return (
        union_all(violations)
        .groupBy("table_name", "column_name", "missing_id")
        .agg(F.sum("count").alias("row_count"))
    )


def is_complete(required_columns: Iterable[str]) -> Column:
    """Return a condition that is true when every required column is non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in required_columns))


def find_incomplete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with null required columns, listing those columns in ``missing_columns``."""
    missing_columns = concat_ws(
        ",", *(when(isnull(name), name) for name in required_columns)
    )
    return df.filter(~is_complete(required_columns)).withColumn(
        "missing_columns", missing_columns
    )


def _row_checks(constraint: ColumnConstraint) -> Iterator[Column]:
    value = col(constraint.column)
    if constraint.required:
        yield _build_check(constraint, "required", value.isNull(), lit(None))
    if constraint.max_length is not None and constraint.joined_by is None:
        yield _length_check(constraint, F.length(value))
    if constraint.value_range is not None:
        yield _build_check(
            constraint, "out_of_range", ~value.between(*constraint.value_range), value
        )


def _length_check(constraint: ColumnConstraint, length: Column) -> Column:
    return _build_check(constraint, "too_long", length > constraint.max_length, length)


def _build_check(
    constraint: ColumnConstraint, rule: str, is_violated: Column, observed: Column
) -> Column:
    """Build a struct column that describes the violation, or is null if the row passes."""
    violation = struct(
        lit(constraint.column).alias("column_name"),
        lit(rule).alias("rule"),
        observed.try_cast("bigint").alias("observed"),
    )
    return when(is_violated, violation)


def _concatenated_lengths(df: DataFrame, constraint: ColumnConstraint) -> DataFrame:
    total_separator_length = (count("*") - 1) * len(constraint.joined_by)
    return (
        df.dropna(subset=[constraint.row_id, constraint.column])
        .groupBy(constraint.row_id)
        .agg(
            (F.sum(F.length(constraint.column)) + total_separator_length).alias(
                "length"
            )
        )
    )


def _find_violations(
    df: DataFrame, table: str, row_id: str, checks: Sequence[Column]
) -> DataFrame:
    return (
        df.select(col(row_id).alias("row_id"), explode(array(*checks)).alias("found"))
        .filter("found IS NOT NULL")
        .withColumn("table_name", lit(table))
        .select(
            "table_name", "found.column_name", "row_id", "found.rule", "found.observed"
        )
    )
