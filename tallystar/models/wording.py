"""Linear models on hashed bag-of-words features, shared by the task and story predictions."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, transform
from pyspark.sql.types import StructType

from tallystar.functions.text import words
from tallystar.operators.joins import union_all
from tallystar.scratch import materialize
from tallystar.sources.literals import create_literal_table

# Number of feature hashing buckets. It should be well above the number of distinct terms.
NUM_HASH_FEATURES = 1 << 18

_EXAMPLES_PER_TASK = 100_000
_PRIOR_TERM = "(prior)"


def prefixed_tokens(text: Column, prefix: Column) -> Column:
    """Tokenize ``text`` and prefix each token, so that a word can have one weight per prefix."""
    return transform(words(text), lambda word: concat(prefix, lit(":"), word))


def fit_text_regression(
    examples: DataFrame,
    regression: LinearRegression | LogisticRegression,
    prior_labels: Sequence[float],
    numeric_cols: Sequence[str] = (),
    *,
    shrinkage: float,
    width: int = NUM_HASH_FEATURES,
) -> PipelineModel:
    """Fit ``regression`` to predict ``label`` from the ``terms`` array and ``numeric_cols``.

    There is no minimum term frequency. L2 regularization is about as strong as ``shrinkage``
    examples, regardless of dataset size, so a term needs a few occurrences to have an effect.

    One pseudo-example with no real features is added for each of ``prior_labels``. These have a
    negligible effect given real examples, and determine the prediction when there are none.
    """
    priors = create_literal_table(
        examples.sparkSession,
        (
            {"label": label, "terms": [_PRIOR_TERM], **dict.fromkeys(numeric_cols, 0.0)}
            for label in prior_labels
        ),
    )
    examples = materialize(union_all([examples.select(*priors.columns), priors]))
    count = examples.count()
    # Floating-point sums are order-dependent, so partition and sort by content for determinism.
    partitioned = examples.repartition(
        1 + count // _EXAMPLES_PER_TASK, *examples.columns
    )
    regression.setParams(regParam=shrinkage / count, standardization=False)
    pipeline = Pipeline(stages=[_build_feature_hasher(numeric_cols, width), regression])
    return pipeline.fit(partitioned.sortWithinPartitions(*examples.columns))


def _build_feature_hasher(numeric_cols: Sequence[str], width: int) -> SQLTransformer:
    """Build a stage that adds sparse ``features``: numeric columns, then binary hashed terms.

    The vector is assembled in SQL because ``VectorAssembler`` would write column metadata for every
    slot, which makes each subsequent query take seconds to plan.
    """
    hashes = (
        f"transform(terms, term -> {len(numeric_cols)} + pmod(hash(term), {width}))"
    )
    term_indices = f"sort_array(array_distinct({hashes}))"
    vector = f"""named_struct(
        'type', 0,
        'size', {len(numeric_cols) + width},
        'indices', concat(array({", ".join(map(str, range(len(numeric_cols))))}), {term_indices}),
        'values', concat(array({", ".join(numeric_cols)}), array_repeat(1D, size({term_indices}))))"""
    schema = StructType().add("features", VectorUDT()).json()
    parsed = f"from_json(to_json(named_struct('features', {vector})), '{schema}')"
    return SQLTransformer(
        statement=f"SELECT *, {parsed}.features AS features FROM __THIS__"
    )
