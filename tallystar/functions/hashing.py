"""Row hashes for change detection."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, md5, to_json
from pyspark.sql.types import BooleanType, StructField

from tallystar.functions.names import quote_identifiers

HashMode = Literal["safe", "concat"]

# Pinned so that stored hashes are independent of session config and keep microsecond precision.
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_hash(
    fields: Sequence[StructField], mode: HashMode = "safe", within: str | None = None
) -> Column:
    """Return the MD5 hex digest of the given columns, or of those fields of the struct ``within``.

    ``safe`` hashes name-value pairs, so it is unambiguous, never null, and independent of column
    order. ``concat`` joins the values without a delimiter, as legacy SQL loaders do. It is null if
    any value is null, and (1, 23) collides with (12, 3): use it only to match existing hashes.
    """
    prefix = f"`{within}`." if within else ""
    if mode == "safe":
        names = sorted(quote_identifiers(field.name for field in fields), key=str.lower)
        values = ", ".join(f"{prefix}{name} AS {name.lower()}" for name in names)
        return md5(to_json(expr(f"struct({values})"), _JSON_OPTIONS))
    if mode == "concat":
        return md5(concat(*(_cast_to_string(field, prefix) for field in fields)))
    raise ValueError(f"Unknown hash mode {mode!r}.")


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a set of distinct rows into a checksum: the row count and two 64-bit hashes."""
    # xxhash64 skips nulls, so hash a null indicator alongside each column.
    values = ", ".join(f"{name}, {name} IS NULL" for name in quote_identifiers(columns))
    hashes = ", ".join(f"bit_xor(xxhash64({seed}, {values}))" for seed in (1, 2))
    return expr(f"array(count(*), {hashes})")


def _cast_to_string(field: StructField, prefix: str) -> Column:
    value = col(f"{prefix}`{field.name}`")
    if isinstance(field.dataType, BooleanType):
        value = value.cast("int")
    return value.cast("string")
