"""Text quality classifier based on zstandard dictionary compression.

One dictionary is trained on good texts and one on bad texts. The length-normalised difference in
compressed size is calibrated to a probability with isotonic regression (Zadrozny and Elkan, 2002).
The calibration curve is fitted on out-of-fold savings, so no text is measured by a dictionary that
was trained on it.
"""

import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from tallystar.llm.tables import select_id_and_text
from tallystar.scratch import materialize

_SAMPLE_BYTES = 2048
_MIN_DICTIONARY_BYTES = 1024
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_texts`` and ``max_bytes`` cap each label's hash-ordered sample."""

    max_texts: int = 10_000
    max_bytes: int = 16 << 20
    dictionary_bytes: int = 112 << 10
    level: int = 3
    folds: int = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    """The good and bad dictionaries, and the compression level they were trained for."""

    good: bytes
    bad: bytes
    level: int

    def savings(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the bytes the good dictionary saves over the bad one per text, over sqrt(length).

        Noise grows with the square root of the length, so a few bytes saved on a short text are
        weak evidence.
        """
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                self.level, zstandard.ZstdCompressionDict(content), write_dict_id=False
            ).compress
            for content in (self.good, self.bad)
        )
        savings = (
            (len(compress_bad(text)) - len(compress_good(text)))
            / max(len(text), 1) ** 0.5
            for text in texts
        )
        return np.fromiter(savings, float)


@dataclass(frozen=True)
class CalibrationCurve:
    """Monotonic piecewise-linear map from ``savings`` to the probability of good (``chances``)."""

    savings: np.ndarray
    chances: np.ndarray

    def __call__(self, savings: np.ndarray) -> np.ndarray:
        return np.interp(savings, self.savings, self.chances)


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model, consisting of the compression dictionaries and their calibration curve."""

    dictionaries: CompressionDictionaries
    curve: CalibrationCurve

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of being good, for each row of ``docs``.

        The score depends only on the full text. A null or empty text is scored as zero savings.
        """

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.curve(self.dictionaries.savings(text.as_py() for text in texts))
            )

        texts = select_id_and_text(docs)
        return texts.select(
            "doc_id", predict_probability(col("text").cast("binary")).alias("score")
        )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> CompressionClassifier:
    """Fit a classifier on the documents with a ``label`` of 1 or 0, joined on ``doc_id``.

    Other or null labels, null ids and empty texts are ignored, and texts are deduplicated per
    label. If one label has no examples, every text gets the same score, the smoothed fraction of
    good examples. With no examples at all, that score is 0.5.
    """
    texts, is_good, weights = _sample_training_texts(docs, labels, config)

    def train_on_subset(mask: np.ndarray) -> CompressionDictionaries:
        good_texts, bad_texts = (
            list(compress(texts, mask & label_mask))
            for label_mask in (is_good, ~is_good)
        )
        return build_dictionaries(good_texts, bad_texts, config)

    savings = np.zeros(len(texts))
    folds = np.array([zlib.crc32(text) % config.folds for text in texts])
    for fold in range(config.folds):
        savings[folds == fold] = train_on_subset(folds != fold).savings(
            compress(texts, folds == fold)
        )
    return CompressionClassifier(
        train_on_subset(folds >= 0), fit_calibration_curve(savings, is_good, weights)
    )


def build_dictionaries(
    good_texts: Sequence[bytes],
    bad_texts: Sequence[bytes],
    config: TrainingConfig = TrainingConfig(),
) -> CompressionDictionaries:
    """Train both dictionaries with the same target size, to avoid favouring the majority class."""
    minority_bytes = min(sum(map(len, good_texts)), sum(map(len, bad_texts)))
    size = max(_MIN_DICTIONARY_BYTES, min(config.dictionary_bytes, minority_bytes // 4))
    contents = (
        _train_dictionary(texts, size, config.level)
        for texts in (good_texts, bad_texts)
    )
    return CompressionDictionaries(*contents, config.level)


def fit_calibration_curve(
    savings: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> CalibrationCurve:
    """Fit an isotonic curve with pool adjacent violators (PAVA), interpolating between the pools.

    Laplace smoothing keeps the targets away from 0 and 1. Beyond the outermost pools the curve is
    extended towards those bounds, to avoid ties between texts with different savings.
    """
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    pools: list[np.ndarray] = []
    for row in np.lexsort((-targets, savings)):
        pool = weights[row] * np.array([1, savings[row], targets[row]])
        while (
            pools
            and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0] - _ROUNDING_MARGIN
        ):
            pool = pool + pools.pop()
        pools.append(pool)
    points = [
        (savings_sum / weight, target_sum / weight)
        for weight, savings_sum, target_sum in pools
    ] or [(0, 0.5)]
    if len(points) > 1:
        points = [(points[0][0] - 1, 0), *points, (points[-1][0] + 1, 1)]
    return CalibrationCurve(*np.array(points, float).T)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the sampled texts, their boolean labels and their inverse sampling-rate weights."""
    texts = (
        select_id_and_text(docs)
        .filter("text <> ''")
        .withColumn("hash", xxhash64("text"))
    )
    labelled = materialize(
        texts.select("doc_id", "hash", octet_length("text").alias("size"))
        .join(labels.select("doc_id", "label").filter("label IN (0, 1)"), "doc_id")
        .groupBy("label", "hash", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sampled_rows, weights = [], []
    for label in (0, 1):
        class_df = labelled.filter(col("label") == label)
        remaining_bytes = config.max_bytes
        class_sample = []
        for row in class_df.orderBy("hash").limit(config.max_texts).collect():
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                class_sample.append(row)
        sampled_rows += class_sample
        weights += [class_df.count() / max(len(class_sample), 1)] * len(class_sample)

    join_keys = {
        name: pa.array([row[name] for row in sampled_rows], "int64")
        for name in ("doc_id", "hash")
    }
    keys_df = broadcast(docs.sparkSession.createDataFrame(pa.table(join_keys)))
    sampled_texts = texts.join(keys_df, list(join_keys), "left_semi").selectExpr(
        "hash", "CAST(text AS binary)"
    )
    text_by_hash = dict(sampled_texts.distinct().collect())
    is_good = np.array([row.label for row in sampled_rows], bool)
    return (
        [bytes(text_by_hash[row.hash]) for row in sampled_rows],
        is_good,
        np.array(weights),
    )


def _train_dictionary(texts: Sequence[bytes], size: int, level: int) -> bytes:
    samples = [
        text[start : start + _SAMPLE_BYTES]
        for text in texts
        for start in range(0, len(text), _SAMPLE_BYTES)
    ]
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw texts as the dictionary.
        return b"".join(samples)
