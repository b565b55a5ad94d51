"""Quality filtering with outlier thresholds fitted to the corpus, per language and source.

Each signal is summarised per language and source in a DDSketch (Masson, Rim and Lee, 2019): a
histogram with logarithmic buckets that estimates any quantile within 1% relative error. Sketches
merge by summing counts, so they can be combined across crawls and the result does not depend on
partitioning. A document fails if a signal lies far outside its group's interquartile range (IQR).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    expr,
    greatest,
    lit,
    log,
    max_by,
    size,
    struct,
    zeroifnull,
)

from tallystar.llm.arrays import (
    slice_by_size,
    get_bytes_and_offsets,
    run_start_mask,
    splitmix64,
    segment_sums,
    segment_indices,
)
from tallystar.llm.tables import broadcast_if_small
from tallystar.llm.words import TokenizedTexts, ngram_hashes, split_words
from tallystar.operators.joins import lookup
from tallystar.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capital_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Very short or highly repetitive documents fail in every group and are excluded from the sketches.
_BASE_FAILED_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Ratio between the upper bounds of consecutive sketch buckets.
_SKETCH_GAMMA = 1.01 / 0.99
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric whose unusually high values are flagged as outliers.

    ``measure`` is a non-negative SQL expression over `COUNT_COLUMNS`. ``min_spread`` is a floor on
    the IQR, needed when, for example, nearly all documents in a group measure 0. If ``two_sided``
    is set, unusually low values are flagged too.
    """

    name: str
    measure: str
    min_spread: float
    two_sided: bool = False


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 1.5, two_sided=True),
    QualitySignal("symbols", "n_symbols / n_words", 0.05),
    QualitySignal("repeated_lines", "n_dup_lines / n_words", 0.05),
    QualitySignal("capitals", "n_capital_words / n_words", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Outlier detection settings. Thresholds lie ``reach`` times the IQR beyond the quartiles.

    A group with fewer than ``min_documents`` documents falls back to its language's thresholds,
    and a language with too few documents falls back to the corpus-wide thresholds.
    """

    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    reach: float = 3.0
    min_documents: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules, returning one row per input row.

    The output has ``doc_id``, `COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``outliers``, which
    lists the signals outside their thresholds. Null text is treated as empty and fails like any
    text under ten words. A null ``lang`` or ``source`` is an ordinary grouping value. Duplicate
    rows are counted separately, thresholds are inclusive, and other columns are ignored.
    """
    stats_df = materialize(compute_text_stats(docs, col("doc_id")))
    evaluated_df = _apply_thresholds(
        stats_df, fit_thresholds(build_signal_sketches(stats_df, rules), rules), rules
    )
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass `evaluate_quality`, preserving all columns.

    If ``sketches`` is given (e.g. the union of several crawls' sketches), thresholds are fitted
    from it, and groups missing from it have no thresholds. Otherwise the text statistics are
    computed twice to avoid shuffling the text.
    """
    if sketches is None:
        sketches = build_signal_sketches(compute_text_stats(docs), rules)
    stats_df = compute_text_stats(docs, struct("*").alias("document"))
    return (
        _apply_thresholds(stats_df, fit_thresholds(sketches, rules), rules)
        .filter("kept")
        .select("document.*")
    )


def compute_text_stats(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``passthrough_cols``, ``group`` (language and source) and `COUNT_COLUMNS` per document.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in `SYMBOLS`,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, ``n_repeat_words`` the words
    covered by a repeated 5-gram, and ``n_capital_words`` the multi-character words whose letters
    are all uppercase. Invalid UTF-8 bytes are treated as U+FFFD.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), _SLICE_BYTES
            ):
                yield _count(texts[row_slice])

    group = struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    # Mark the UDF nondeterministic, or Spark would duplicate the call in every filter on its result.
    counts = count_udf.asNondeterministic()(expr("make_valid_utf8(nvl(text, ''))"))
    stats_df = docs.select(
        *passthrough_cols, group.alias("group"), counts.alias("counts")
    )
    return stats_df.select("*", "counts.*").drop("counts")


def build_signal_sketches(
    stats_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build DDSketches as rows of ``group``, ``signal``, ``bucket`` (null for 0) and ``count``.

    To merge two sketch tables, union them.
    """
    stack_args = ", ".join(
        f"'{signal.name}', double({signal.measure})" for signal in rules.signals
    )
    return (
        stats_df.filter(f"NOT ({_BASE_FAILED_CONDITION})")
        .selectExpr(
            "group", f"stack({len(rules.signals)}, {stack_args}) AS (signal, value)"
        )
        .groupBy("group", "signal", ceil(log(_SKETCH_GAMMA, "value")).alias("bucket"))
        .count()
    )


def fit_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each ``group`` with its ``limits``: inclusive ``low`` and ``high`` bounds per signal."""
    # A scope is an aggregation level: [lang, source], [lang], or [] for the whole corpus.
    scopes_sql = "array(array(group.lang, group.source), array(group.lang), array())"
    scoped_df = materialize(sketches).selectExpr("*", f"explode({scopes_sql}) AS scope")
    merged_df = scoped_df.groupBy("scope", "signal", "bucket").agg(
        F.sum("count").alias("count")
    )
    sketch_window = Window.partitionBy("scope", "signal")
    ranked_df = merged_df.select(
        "scope",
        "signal",
        zeroifnull(2 * F.pow(_SKETCH_GAMMA, "bucket") / (1 + _SKETCH_GAMMA)).alias(
            "value"
        ),
        F.sum("count").over(sketch_window.orderBy("bucket")).alias("rank"),
        F.sum("count").over(sketch_window).alias("total"),
    )
    thresholds_df = (
        ranked_df.filter(f"total >= {rules.min_documents} OR size(scope) = 0")
        .groupBy("scope")
        .agg(
            struct(
                *(_signal_thresholds(signal, rules.reach) for signal in rules.signals)
            ).alias("limits")
        )
    )
    candidates_df = scoped_df.select("group", "scope").distinct()
    candidates_df = lookup(
        candidates_df,
        materialize(thresholds_df),
        "scope",
        ["limits"],
        key="scope",
        how="inner",
    )
    most_specific_limits = max_by("limits", size("scope")).alias("limits")
    return materialize(candidates_df.groupBy("group").agg(most_specific_limits))


def _signal_thresholds(signal: QualitySignal, iqr_multiplier: float) -> Column:
    q1, q3 = (
        expr(
            f"min(value) FILTER (WHERE signal = '{signal.name}' AND 4 * rank >= {n} * total)"
        )
        for n in (1, 3)
    )
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.min_spread))
    low = q1 - margin if signal.two_sided else lit(0.0)
    return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)


def _apply_thresholds(
    stats_df: DataFrame, thresholds_df: DataFrame, rules: QualityRules
) -> DataFrame:
    outlier_checks = ", ".join(
        f"IF(({measure}) NOT BETWEEN limits.{name}.low AND limits.{name}.high, '{name}', NULL)"
        for name, measure in ((signal.name, signal.measure) for signal in rules.signals)
    )
    return (
        stats_df.join(broadcast_if_small(thresholds_df), "group", "left")
        .withColumn("base_failed", expr(_BASE_FAILED_CONDITION))
        .withColumn(
            "outliers", expr(f"IF(base_failed, '', concat_ws(',', {outlier_checks}))")
        )
        .withColumn("kept", expr("NOT base_failed AND outliers = ''"))
    )


def _count(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    vocab_bytes, offsets = get_bytes_and_offsets(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = segment_sums(np.isin(vocab_bytes, list(SYMBOLS)), offsets)
    is_uppercase = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False) & (
        lengths > 1
    )
    counts = [
        words.counts,
        segment_sums(lengths[words.codes], words.offsets),
        segment_sums(symbol_counts[words.codes], words.offsets),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
        segment_sums(is_uppercase[words.codes], words.offsets),
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    text_idx = pc.list_parent_indices(lines).to_numpy()
    keys = np.sort(
        (text_idx << 32 | lines.values.dictionary_encode().indices.to_numpy())[has_word]
    )
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_idx, position = segment_indices(words.counts)
    starts = np.flatnonzero(position + REPEAT_WINDOW <= words.counts[text_idx])
    hashes = ngram_hashes(splitmix64(text_idx << 32 | words.codes + 1), REPEAT_WINDOW)[
        starts
    ]
    _, ngram_ids, occurrences = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[occurrences[ngram_ids] > 1]
    is_covered = np.zeros(len(text_idx), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return segment_sums(is_covered, words.offsets)
