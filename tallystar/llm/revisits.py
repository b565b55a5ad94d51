"""Resolve "not modified" WARC revisit records to the content of their original responses.

A revisit refers to the latest earlier full response for its URL. Validators are compared and
headers are updated as an HTTP cache does on a 304 response (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    lower,
    md5,
    split,
    struct,
    to_json,
    transform,
    unhex,
    unix_micros,
    when,
)

from tallystar.llm.tables import deduplicate_by_key
from tallystar.llm.warc import header_value, with_canonical_url
from tallystar.operators.joins import lookup
from tallystar.operators.running import with_preceding_max
from tallystar.scratch import materialize

# Headers that a revisit must not update: they describe the stored payload or are hop-by-hop.
NON_UPDATABLE_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-md5",
    "content-digest",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_IS_FULL_RESPONSE = "warc_type = 'response' AND status = 200 AND truncated IS NULL"
_IS_NOT_MODIFIED = """warc_type = 'revisit'
                      AND nvl(contains(profile, '/server-not-modified'), status = 304)"""


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each not-modified revisit in ``records`` (from `warc.parse_records`) to its original.

    Returns one row per revisit with its ``record_id``, ``target_uri``, ``canonical_url`` and
    ``warc_date``, the ``original_id`` and ``original_date`` of the latest strictly earlier,
    untruncated 200 response for that canonical URL, and an ``outcome``:

    - 'validated': the ETags match, or either ETag is missing and the Last-Modified values are
      equal. A weak ETag on the revisit also matches the corresponding strong ETag.
    - 'unvalidated': the revisit has neither validator.
    - 'mismatch': the response does not match the revisit's validator. Older responses are not tried.
    - 'no_original': there is no such response, or the revisit lacks a URL or a date.

    The first two outcomes get the response's ``payload`` and ``headers``, updated with the
    revisit's headers except for `NON_UPDATABLE_HEADERS`; the others get nulls. Ties on response
    date are broken by the greatest ``record_id``. Duplicate revisits each produce a row, duplicate
    responses are deduplicated, and other records and columns are ignored.
    """
    capture_key = to_json(struct("record_id", "target_uri", unix_micros("warc_date")))
    captures_df = records.select(
        unhex(md5(capture_key)).alias("capture"),
        expr(_IS_FULL_RESPONSE).alias("is_response"),
        expr(_IS_NOT_MODIFIED).alias("is_revisit"),
        "record_id",
        "target_uri",
        "warc_date",
        coalesce("headers", array()).alias("headers"),
        "payload",
    )
    # Exclude payloads from the as-of join, and join them back once the originals are known.
    revisit_headers_sql = "IF(is_revisit, headers, NULL) AS headers"
    timeline_df = captures_df.selectExpr(
        "* EXCEPT (headers, payload)", revisit_headers_sql
    )
    timeline_df = materialize(
        with_canonical_url(timeline_df, "target_uri", "canonical_url")
    )
    revisits_df = _join_latest_response(timeline_df.filter("is_response OR is_revisit"))

    responses_df = captures_df.filter("is_response").select(
        "capture", "headers", "payload"
    )
    responses_df = deduplicate_by_key(
        responses_df, "capture", timeline_df.filter("is_response")
    )
    # Give unmatched revisits a non-matching key derived from their own capture to avoid null-key skew.
    join_key = coalesce("original.capture", concat("capture", lit(b"-")))
    joined_df = lookup(
        revisits_df,
        responses_df,
        join_key,
        ["headers AS stored", "payload"],
        key="capture",
    )
    is_resolved = col("outcome").isin("validated", "unvalidated")
    return joined_df.withColumn("outcome", _validation_outcome()).select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        col("original.record_id").alias("original_id"),
        col("original.warc_date").alias("original_date"),
        "outcome",
        when(is_resolved, _merge_headers()).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )


def _join_latest_response(timeline_df: DataFrame) -> DataFrame:
    """As-of join revisits to responses, using a time-ordered running maximum that splits hot URLs."""
    is_candidate = "is_response AND canonical_url IS NOT NULL AND warc_date IS NOT NULL"
    response = expr(f"IF({is_candidate}, struct(warc_date, record_id, capture), NULL)")
    # Revisits sort first on ties, so they never match a response with the same timestamp.
    order_cols = ["warc_date", "is_response", "capture"]
    joined_df = with_preceding_max(
        timeline_df, "original", response, ["canonical_url"], order_cols
    )
    return joined_df.filter("is_revisit")


def _validation_outcome() -> Column:
    etag, stored_etag = (
        header_value(column, "ETag") for column in ("headers", "stored")
    )
    last_modified, stored_last_modified = (
        header_value(column, "Last-Modified") for column in ("headers", "stored")
    )
    etags_match = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    return (
        when(isnull("original"), "no_original")
        .when(etag.isNull() & last_modified.isNull(), "unvalidated")
        .when(coalesce(etags_match, last_modified == stored_last_modified), "validated")
        .otherwise("mismatch")
    )


def _merge_headers() -> Column:
    """Return the stored headers that are not replaced, followed by the revisit's updatable headers."""
    hop_by_hop_names = split(lower(header_value("headers", "Connection")), r"\s*,\s*")
    excluded_names = concat(
        lit(list(NON_UPDATABLE_HEADERS)), coalesce(hop_by_hop_names, array())
    )
    updated_names = array_except(
        transform("headers", lambda header: lower(header["name"])), excluded_names
    )

    def merge(names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return array_contains(names, lower(header["name"])).eqNullSafe(True)

        unchanged_headers = F.filter("stored", lambda header: ~is_updated(header))
        return concat(unchanged_headers, F.filter("headers", is_updated))

    # Wrap the names in a single-element array so they are evaluated once rather than per header.
    return transform(array(updated_names), merge)[0]
