"""Steps for merging staged rows into stored rows, in the order that a load applies them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, substr, when

from tallystar.functions.dates import timestamp_ntz_literal
from tallystar.functions.hashing import HashMode, row_hash
from tallystar.functions.names import quote_identifiers
from tallystar.operators.joins import union_all
from tallystar.operators.keys import LANE, TURN, surrogate_id, repartition_by_key_bucket

# Merge action codes. The action of an unchanged row is null.
INSERT, UPDATE, VANISH = "I", "U", "V"
IS_MISSING_FROM_SOURCE = f"action <=> '{VANISH}'"

_IS_UPSERTED = f"action IN ('{INSERT}', '{UPDATE}')"


def compact_hashes(
    stored: DataFrame, data: Sequence[str], hash_mode: HashMode
) -> DataFrame:
    """Blank each ``type1hash`` that can be recomputed from its row, and prefix the rest with '#'.

    Hashes do not compress, so they would otherwise be a third of a stored fact's shuffle size.
    """
    is_recomputable = col("type1hash") == row_hash(
        stored.select(*quote_identifiers(data)).schema.fields, hash_mode
    )
    return stored.withColumn(
        "type1hash", when(is_recomputable, "").otherwise(expr("'#' || type1hash"))
    )


def match_natural_keys(
    staged: DataFrame, stored: DataFrame, keys: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Return the staged rows and unmatched stored keys, with the stored row as struct ``_stored``.

    ``_is_staged`` distinguishes the two, and ``_repeated`` flags keys duplicated in either table.
    This is a full outer join, implemented as a window over the union of both tables so that the
    same sort also ranks the new keys in each bucket, which avoids a second shuffle to assign ids.
    """
    order_by = quote_identifiers(keys)
    if not null_safe:
        has_null = " OR ".join(f"{key} IS NULL" for key in order_by)
        order_by.append(f"IF({has_null}, _stored.id, NULL)")
    running_window = f"PARTITION BY {LANE} ORDER BY {', '.join(order_by)}"
    key_window = f"{running_window} RANGE CURRENT ROW"
    return (
        _union_by_key_bucket(staged, stored, keys)
        .selectExpr(
            "* EXCEPT (_stored)",
            f"first(_stored, true) OVER ({key_window}) AS _stored",
            f"count_if(_is_staged) OVER ({key_window}) AS _staged_rows",
            f"count_if(NOT _is_staged) OVER ({key_window}) AS _stored_rows",
            f"dense_rank() OVER ({running_window}) - count_if(NOT _is_staged) OVER ({running_window}) AS {TURN}",
        )
        .filter("_is_staged OR _staged_rows = 0")
        .selectExpr(
            "* EXCEPT (_staged_rows, _stored_rows)",
            "_staged_rows > 1 OR _stored_rows > 1 AS _repeated",
        )
    )


def restore_hashes(
    matched: DataFrame, data: Sequence[str], hash_mode: HashMode
) -> DataFrame:
    """Reverse `compact_hashes` in the ``_stored`` struct."""
    fields = matched.select("_stored.*").select(*quote_identifiers(data)).schema.fields
    compacted_hash = col("_stored.type1hash")
    recomputed_hash = row_hash(fields, hash_mode, within="_stored")
    restored_hash = when(compacted_hash == "", recomputed_hash).otherwise(
        substr(compacted_hash, lit(2))
    )
    return matched.withColumn(
        "_stored", col("_stored").withField("type1hash", restored_hash)
    )


def classify_changes(
    matched: DataFrame, data: Sequence[str], hash_mode: HashMode
) -> DataFrame:
    """Hash the staged data columns and derive each row's ``action``."""
    new_hash = row_hash([matched.schema[name] for name in data], hash_mode)
    action_expr = f"""CASE WHEN NOT _is_staged THEN '{VANISH}'
                      WHEN _stored IS NULL THEN '{INSERT}'
                      WHEN type1hash <> _stored.type1hash THEN '{UPDATE}' END AS action"""
    return matched.withColumn("type1hash", new_hash).selectExpr("*", action_expr)


def insert_new(classified: DataFrame, last_id: int) -> DataFrame:
    """Assign new rows an ``id`` above ``last_id``; stored rows keep their existing id."""
    return classified.withColumn("id", coalesce("_stored.id", surrogate_id(last_id)))


def overwrite_changed(classified: DataFrame, data: Sequence[str]) -> DataFrame:
    """Use the staged data and hash for upserted rows, and the stored values for all others."""
    columns = quote_identifiers(["type1hash", *data])
    return classified.selectExpr(
        f"* EXCEPT ({', '.join(columns)})",
        *(f"IF({_IS_UPSERTED}, {name}, _stored.{name}) AS {name}" for name in columns),
    )


def stamp_load_time(classified: DataFrame, load_time: datetime) -> DataFrame:
    """Set ``lastupdated`` to the load time on inserted and updated rows only."""
    last_updated = coalesce(
        when(expr(_IS_UPSERTED), timestamp_ntz_literal(load_time)),
        "_stored.lastupdated",
    )
    return classified.withColumn("lastupdated", last_updated)


def _union_by_key_bucket(
    staged: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union both tables and repartition by key bucket, packing stored values into ``_stored``.

    To keep the shuffled rows narrow, a stored value reuses the staged column with the same name
    and type if there is one, and the struct is built after the shuffle.
    """
    value_dtypes = stored.drop(*keys).dtypes
    shared_columns = quote_identifiers(
        name for name, dtype in value_dtypes if (name, dtype) in staged.dtypes
    )
    aliases = {
        name: name if name in shared_columns else f"_stored_{index}"
        for index, name in enumerate(
            quote_identifiers(name for name, _ in value_dtypes)
        )
    }
    aliased_columns = (f"{name} AS {alias}" for name, alias in aliases.items())
    combined = union_all(
        [
            staged.selectExpr("*", "true AS _is_staged"),
            stored.selectExpr(
                *quote_identifiers(keys), "false AS _is_staged", *aliased_columns
            ),
        ]
    )
    struct_fields = ", ".join(f"{alias} AS {name}" for name, alias in aliases.items())
    return repartition_by_key_bucket(combined, keys).selectExpr(
        *(
            (
                f"IF(_is_staged, {name}, NULL) AS {name}"
                if name in shared_columns
                else name
            )
            for name in quote_identifiers(staged.columns)
        ),
        "_is_staged",
        f"IF(_is_staged, NULL, struct({struct_fields})) AS _stored",
        LANE,
    )
