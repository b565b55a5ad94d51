"""Column expressions for names and free text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    rtrim,
)


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to a matching key that ignores case, accents and trailing spaces."""

    # Spark has no built-in Unicode normalization. The UDF is nested so that it is pickled
    # by value and executors do not need this package installed.
    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    return rtrim(lower(regexp_replace(decompose(name), r"\p{Mn}", "")))


def words(text: Column) -> Column:
    """Return the distinct lowercase words in ``text``, or an empty array for null."""
    lowercased = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
