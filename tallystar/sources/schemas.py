"""Schema definitions and validation for the six tracker tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tallystar.errors import SchemaError

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRACKER_SCHEMAS = {
    "backlogs": _build_schema(
        id=_LONG,
        name=_TEXT,
        backlogtype=_TEXT,
        parent_id=_LONG,
        startdate=_TIME,
        enddate=_TIME,
    ),
    "stories": _build_schema(
        id=_LONG,
        name=_TEXT,
        state=_INT,
        storypoints=_INT,
        storyvalue=_INT,
        backlog_id=_LONG,
        iteration_id=_LONG,
        parent_id=_LONG,
        description=_TEXT,
    ),
    "story_labels": _build_schema(story_id=_LONG, displayname=_TEXT),
    "tasks": _build_schema(
        id=_LONG,
        name=_TEXT,
        originalestimate=_INT,
        effortleft=_INT,
        state=_INT,
        iteration_id=_LONG,
        story_id=_LONG,
    ),
    "hourentries": _build_schema(
        id=_LONG,
        minutesspent=_LONG,
        backlog_id=_LONG,
        story_id=_LONG,
        task_id=_LONG,
        date=_TIME,
        user_id=_LONG,
        description=_TEXT,
    ),
    "tracker_users": _build_schema(id=_LONG, fullname=_TEXT),
}

# Columns the warehouse does not require. Older tracker versions have no stories.iteration_id.
OPTIONAL_COLUMNS = {
    "backlogs": {"startdate", "enddate"},
    "stories": {"iteration_id", "description"},
    "hourentries": {"description"},
}


def conform_schema(
    df: DataFrame, schema: StructType, optional_cols: Collection[str] = ()
) -> DataFrame:
    """Select, rename and cast columns to match ``schema``, resolving names case-insensitively.

    Missing ``optional_cols`` are omitted from the result. Raises `SchemaError` if a required
    column is missing or a column has an incompatible type.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}
    select_exprs, errors = [], []
    for expected in schema:
        field = fields_by_name.get(expected.name.lower())
        sql_type = expected.dataType.simpleString()
        if field is None:
            if expected.name not in optional_cols:
                errors.append(f"{expected.name} is missing")
        elif _is_compatible_type(field.dataType, expected.dataType):
            select_exprs.append(
                f"CAST(`{field.name}` AS {sql_type}) AS `{expected.name}`"
            )
        else:
            errors.append(
                f"{expected.name} is {field.dataType.simpleString()}, not {sql_type}"
            )
    if errors:
        raise SchemaError(f"Table with columns {df.columns}: {'; '.join(errors)}.")
    return df.selectExpr(*select_exprs)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if actual == expected or isinstance(actual, NullType):
        return True
    if isinstance(expected, IntegralType):
        is_integral_decimal = isinstance(actual, DecimalType) and actual.scale == 0
        return is_integral_decimal or isinstance(actual, IntegralType)
    if expected == _TIME:
        return isinstance(actual, TimestampType | DateType)
    return expected == _TEXT and isinstance(actual, StringType | VarcharType | CharType)
