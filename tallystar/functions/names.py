"""Helpers for using column names in SQL expressions."""

from collections.abc import Iterable


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote names with backticks so that they are not parsed as keywords or expressions."""
    return ["`" + name.replace("`", "``") + "`" for name in names]
