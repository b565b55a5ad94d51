"""Cleaning steps for source tables: defaults, code lists, empty strings and multi-valued columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    create_map,
    flatten,
    isnotnull,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StringType


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether the DataFrame has the column, ignoring case."""
    return name.lower() in {column.lower() for column in df.columns}


def add_column_if_missing(
    df: DataFrame, name: str, data_type: DataType | str
) -> DataFrame:
    """Add an all-null column unless it already exists."""
    return (
        df if has_column(df, name) else df.withColumn(name, lit(None).cast(data_type))
    )


def fill_default_with_flag(
    df: DataFrame, source: str, *, value: str, flag: str, default: Column | int = 0
) -> DataFrame:
    """Copy ``source`` to ``value``, filling nulls with ``default``; ``flag`` marks non-nulls."""
    return df.withColumns(
        {flag: isnotnull(source), value: coalesce(source, lit(default))}
    )


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is not trimmed."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: nullif(col(f"`{name}`"), lit("")) for name in string_columns}
    )


def map_unknown_code(
    column: str, codes: Mapping[int, str], unknown_code: int
) -> Column:
    """Replace null codes and codes missing from ``codes`` with ``unknown_code``."""
    return when(col(column).isin(*codes), col(column)).otherwise(unknown_code)


def decode(column: str, codes: Mapping[int, str], unknown_code: int) -> Column:
    """Map each code to its name, using the name of ``unknown_code`` for null or unlisted codes."""
    names_by_code = create_map(*(lit(item) for pair in codes.items() for item in pair))
    return coalesce(
        try_element_at(names_by_code, col(column)), lit(codes[unknown_code])
    )


def concat_values(
    df: DataFrame, key: str, value: str, separator: str = ","
) -> DataFrame:
    """Concatenate each key's non-null values in code point order, keeping duplicates.

    Duplicates are counted before the shuffle, so a key's task receives each value only once.
    """
    value_counts = (
        df.dropna(subset=[key, value]).groupBy(key, col(value).alias("text")).count()
    )
    sorted_counts = sort_array(collect_list(struct("text", "count")))
    expanded = transform(
        sorted_counts, lambda x: array_repeat(x["text"], x["count"].cast("int"))
    )
    return value_counts.groupBy(key).agg(
        array_join(flatten(expanded), separator).alias(value)
    )
