"""Detect and redact credentials in text.

Three fixed patterns detect keys by their format. In addition, any value in a credential-like
context is scored by `guess_cost`. Values as easy to guess as a common word or a string of asterisks
are ignored ("the password is incorrect"); values with a higher guess cost are reported.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, make_valid_utf8

from tallystar.llm.guess_cost import GuessCostEstimator
from tallystar.llm.tables import unique_column_name

FIXED_KINDS = ("assign", "access", "hex")
KINDS = (*FIXED_KINDS, "guessable", "random")

# Maps each fixed kind to (regex whose last group captures the secret, minimum secret length).
_FIXED_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
_PASSWORD_KEYWORDS = (
    "pass(?:word|wd|phrase|code|wort)|pwd|kennwort|mot de passe|contraseña"
)
_SECRET_KEYWORDS = rf"{_PASSWORD_KEYWORDS}|secret|token|credentials?|(?:api|access|secret|private)[-_]?key|(?:\b|_)pass"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|(\S*[^\s,;."')]))"""
# Context that precedes a credential: an assignment, a sentence, a CLI option or an HTTP header.
_PREFIX_PATTERN = (
    rf"""(?:{_SECRET_KEYWORDS})["']?[ \t]*(?::=|=>|[:=])[ \t]*|(?:{_PASSWORD_KEYWORDS}) (?:is|was|ist|est|es):? """
    rf"|--(?:{_SECRET_KEYWORDS}) |bearer "
)
_URL_USER_PATTERN = r"://[^\s/:@]+:"
_CONTEXT_PATTERN = re.compile(
    rf"(?:{_PREFIX_PATTERN}){_VALUE_PATTERN}|{_URL_USER_PATTERN}([^\s/@]+)@",
    re.ASCII | re.IGNORECASE,
)
# Template placeholders and code expressions that reference a secret without containing it.
_VARIABLE_PATTERN = re.compile(
    r"""\$\{.*\}|\$[A-Z_]+|\{\{.*|<[\w -]*>|%\w+%|[A-Za-z_.]+[(\[](["'].*)?"""
)
# Nearly all texts fail this prefilter and are never converted from Arrow to Python strings.
_PREFILTER_PATTERN = rf"(?i:{_PREFIX_PATTERN})|{_URL_USER_PATTERN}|AKIA|[0-9a-f]{{24}}"


class SecretMatch(NamedTuple):
    """A detected secret's span, in code points with ``stop`` exclusive, and its guess cost in bits.

    For fixed kinds, ``match_start`` is the start of the full regex match, which for an assignment
    includes the variable name. For all other kinds it equals ``start``.
    """

    kind: str
    start: int
    stop: int
    bits: float
    match_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by fixed pattern and by context.

    A contextual match is 'guessable' if its guess cost is at least ``min_bits``, and 'random' if it
    also reaches ``random_bits``.
    """

    guesser: GuessCostEstimator = field(default_factory=GuessCostEstimator)
    min_bits: float = 18.0
    random_bits: float = 48.0

    def find(
        self, text: str, cost_fn: Callable[[str], float] | None = None
    ) -> list[SecretMatch]:
        """Return the secrets in ``text``, sorted by start, then `KINDS` order. They may overlap."""
        cost_fn = cost_fn or self.guesser.bits
        secrets = [
            SecretMatch(
                kind,
                *match.span(match.lastindex),
                cost_fn(match[match.lastindex]),
                match.start(),
            )
            for kind, (pattern, min_length) in _FIXED_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= min_length
        ]
        fixed_spans = {(secret.start, secret.stop) for secret in secrets}
        for match in _CONTEXT_PATTERN.finditer(text):
            value = match[match.lastindex]
            span = match.span(match.lastindex)
            if span in fixed_spans or _VARIABLE_PATTERN.fullmatch(value):
                continue
            if (bits := cost_fn(value)) >= self.min_bits:
                kind = "guessable" if bits < self.random_bits else "random"
                secrets.append(SecretMatch(kind, *span, bits, span[0]))
        return sorted(
            secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind))
        )


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of `SecretMatch` structs, for each input row.

    Null or empty text yields an empty array. Rows are scanned independently, and other columns are
    ignored.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "bits": pa.float64(),
    }
    secrets_col = _build_scan_column(
        scanner,
        lambda _, secrets: secrets,
        "array<struct<kind: string, start: int, stop: int, bits: double, match_start: int>>",
        pa.list_(pa.struct(fields | {"match_start": pa.int32()})),
    )
    return docs.select("doc_id", coalesce(secrets_col, array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    replacement: str = "<redacted>",
) -> DataFrame:
    """Replace each secret in ``text`` with ``replacement``, preserving all rows and columns.

    Overlapping secrets are merged into one replacement. Null text stays null. If an ``n_chars``
    column exists, it is set to the new length for rows whose text changed.
    """

    def redact(text: str, secrets: list[SecretMatch]) -> str:
        parts, cursor = [], 0
        for secret in secrets:
            if secret.start >= cursor:
                parts.append(text[cursor : secret.start])
            cursor = max(cursor, secret.stop)
        return replacement.join([*parts, text[cursor:]])

    temp_col = unique_column_name(docs, "redacted")
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    redacted_df = docs.withColumn(
        temp_col, _build_scan_column(scanner, redact, "string", pa.string())
    )
    return redacted_df.withColumns(updates).drop(temp_col)


def _build_scan_column(
    scanner: SecretScanner,
    result_fn: Callable[[str, list[SecretMatch]], Any],
    spark_type: str,
    arrow_type: pa.DataType,
) -> Column:
    """Build a column holding ``result_fn(text, secrets)`` for texts with secrets, otherwise null."""

    @arrow_udf(spark_type)
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cost_fn = lru_cache(maxsize=1024)(scanner.guesser.bits)
        for texts in batches:
            results = [None] * len(texts)
            for row_idx in pc.indices_nonzero(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN)
            ).to_pylist():
                if secrets := scanner.find(text := texts[row_idx].as_py(), cost_fn):
                    results[row_idx] = result_fn(text, secrets)
            yield pa.array(results, arrow_type)

    return scan_udf(make_valid_utf8("text"))
