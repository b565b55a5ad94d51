"""Exceptions raised when warehouse input fails validation."""


class SchemaError(ValueError):
    """A table's columns do not match its declared schema."""


class DuplicateKeyError(ValueError):
    """Multiple rows in a table have the same natural key."""

    def __init__(self, table: str, key: str):
        super().__init__(f"Several rows for {table} have the natural key {key}.")


class MissingParentError(ValueError):
    """A fact row references a dimension row that does not exist."""


class CheckpointMismatchError(RuntimeError):
    """A stream's checkpoint does not match its target tables."""

    def __init__(self, target: str):
        super().__init__(
            f"The saved progress in {target}/_progress does not match the tables there, so rows "
            "would be lost or counted twice. Restore both together, or start in a new folder."
        )
