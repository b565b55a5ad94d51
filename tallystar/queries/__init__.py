"""All jobs and reports, exposed as named queries over a folder of exports.

A query takes a SparkSession and the folder path, and returns a DataFrame. Queries that write tables
use a new scratch folder. Each module has a ``*_sql`` counterpart with independently written
DuckDB SQL, which the tests use as the reference implementation.
"""
