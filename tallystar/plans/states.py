"""State codes and names for stories and tasks."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallystar.operators.conform import decode, map_unknown_code
from tallystar.sources.literals import create_literal_table

# The tracker's state codes, plus a fallback for unrecognized codes.
STATE_NAMES = {
    0: "Not started",
    1: "Started",
    2: "Pending",
    3: "Blocked",
    4: "Ready",
    5: "Done",
    6: "Deferred",
    -1: "Unknown",
}
BLOCKED, DONE, UNKNOWN = 3, 5, -1

# SQL expressions for the two state columns of a placeholder row.
UNKNOWN_STATE = (f"{UNKNOWN} AS state_id", f"'{STATE_NAMES[UNKNOWN]}' AS state")


def build_state_lookup(spark: SparkSession) -> DataFrame:
    """Build a state lookup table with ``id`` and ``name`` columns."""
    return create_literal_table(
        spark, ({"id": code, "name": name} for code, name in STATE_NAMES.items())
    )


def state_name(code_col: str) -> Column:
    """Map a column of state codes to state names."""
    return decode(code_col, STATE_NAMES, UNKNOWN)


def decode_state(df: DataFrame) -> DataFrame:
    """Decode the raw code in ``state`` into a valid ``state_id`` and its name in ``state``."""
    return df.withColumns(
        {
            "state_id": map_unknown_code("state", STATE_NAMES, UNKNOWN),
            "state": state_name("state"),
        }
    )
