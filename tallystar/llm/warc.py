"""WARC record parsing (ISO 28500) and URL canonicalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    startswith,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

# Query parameters used only for visitor tracking.
TRACKING_PARAMETER_PATTERN = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_HEADER_TERMINATOR = "\r\n\r\n"


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse the ``record`` column of ``raw``, which holds one uncompressed WARC record per row.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile`` and
    ``truncated`` from the WARC header, ``status`` and ``headers`` (an array of ``name`` and
    ``value``) if the block starts with an HTTP response, and the ``payload`` bytes. Missing or
    malformed fields are null.
    """
    record = col("record").cast("binary")
    with_header = raw.select(
        record.alias("record"), _extract_header_block(record).alias("warc")
    )
    length = _extract_warc_field("Content-Length").try_cast("int")
    block = _extract_body("record", "warc", coalesce(length, F.length("record")))
    blocks = with_header.select("warc", block.alias("block"))
    is_http = startswith("block", lit(b"HTTP/"))
    messages = blocks.withColumn(
        "http", when(is_http, _extract_header_block(col("block")))
    )

    lines = regexp_extract_all(
        regexp_replace("http", r"\r\n[ \t]+", " "), lit(r"\n(.+:.*)")
    )
    return messages.select(
        _extract_warc_field("WARC-Record-ID").alias("record_id"),
        lower(_extract_warc_field("WARC-Type")).alias("warc_type"),
        btrim(_extract_warc_field("WARC-Target-URI"), lit("<>")).alias("target_uri"),
        _extract_warc_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        _extract_warc_field("WARC-Profile").alias("profile"),
        _extract_warc_field("WARC-Truncated").alias("truncated"),
        regexp_extract("http", r"^\S+ +(\d{3})", 1).try_cast("int").alias("status"),
        transform(lines, _parse_header_line).alias("headers"),
        coalesce(_extract_body("block", "http", F.length("block")), "block").alias(
            "payload"
        ),
    )


def header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching ``name`` case-insensitively, or null."""
    matches = F.filter(headers, lambda header: lower(header["name"]) == name.lower())
    return get(matches, 0)["value"]


def with_canonical_url(df: DataFrame, url_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the canonical form of ``url_col``, so equivalent URLs compare equal.

    Strips ``http://`` or ``https://``, user info, ``www.``, default ports, trailing slashes, the
    fragment and tracking parameters. Lowercases the host and sorts the remaining parameters.
    """
    pattern = (
        r"(?is)^(?:https?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#]*)([^?#]*)\??([^#]*).*"
    )
    escaped = replace(trim(url_col), lit(" "), lit("%20"))
    with_parts = df.withColumn(
        output_col, split(regexp_replace(escaped, pattern, "$1 $2 $3"), " ")
    )
    host, path, query = (get(output_col, index) for index in range(3))
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    base_url = concat(
        regexp_replace(lower(host), r"\.?(:80|:443)?$", ""), rtrim(path, lit("/"))
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return with_parts.withColumn(
        output_col, nullif(concat_ws("?", base_url, query), lit(""))
    )


def _extract_header_block(data: Column) -> Column:
    return substring_index(data.cast("string"), _HEADER_TERMINATOR, 1)


def _extract_body(data_col: str, header_col: str, length: Column) -> Column:
    return substring(
        data_col, octet_length(header_col) + len(_HEADER_TERMINATOR) + 1, length
    )


def _extract_warc_field(name: str) -> Column:
    return nullif(regexp_extract("warc", rf"(?i)\n{name}:[ \t]*(.*\S)", 1), lit(""))


def _parse_header_line(line: Column) -> Column:
    name = substring_index(line, ":", 1)
    value = btrim(substr(line, F.length(name) + 2), lit(" \t"))
    return struct(trim(name).alias("name"), value.alias("value"))
