"""Staging transformations defined by user-supplied SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_transform(
    spark: SparkSession, steps: Mapping[str, str], inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Chain named ``SELECT`` statements as CTEs and return the result of the last one.

    Each statement can reference the inputs and earlier steps by name. They form a single query,
    so no session views are replaced or left behind. A statement that does not compile fails here,
    even if the last step does not use it.
    """
    if not steps:
        raise ValueError("A transform needs at least one statement.")
    bindings = {f"input{index}": df for index, df in enumerate(inputs.values())}
    ctes = [
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(inputs, bindings)
    ]
    for name, statement in steps.items():
        query = statement.strip().removesuffix(";")
        if bindings:
            query = query.replace("{", "{{").replace("}", "}}")
        ctes.append(f"`{name}` AS (\n{query}\n)")
    *_, last_step = steps
    return spark.sql(f"WITH {', '.join(ctes)} SELECT * FROM `{last_step}`", **bindings)
