from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture
def documents(table) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition document DataFrames with conflicting extra columns."""

    def make_documents(texts: Iterable[str | None], **overrides: Iterable) -> DataFrame:
        texts = list(texts)
        columns = {
            "doc_id": range(len(texts)),
            "text": texts,
            "lang": ["en"] * len(texts),
            "source": ["web"] * len(texts),
            "n_chars": [None if text is None else len(text) for text in texts],
        }
        df = table(DOCUMENT_SCHEMA, *zip(*(columns | overrides).values(), strict=True))
        return df.repartition(3).select(
            "*", *(lit("x").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )

    return make_documents


@pytest.fixture
def small_batches(configure, many_partitions) -> None:
    """Make groups of rows span Arrow batches and partitions, as they do in a large corpus."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")
