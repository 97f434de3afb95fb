"""Exceptions raised by jobs on invalid input or partial failure."""

from collections.abc import Iterable, Mapping


class MissingColumnsError(ValueError):
    """A table is missing required columns."""

    def __init__(self, table: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"{table} lacks required columns: {', '.join(self.columns)}")


class DuplicateKeyError(ValueError):
    """A batch contains a duplicate key, so the row to write is ambiguous."""


class EmptyInputError(ValueError):
    """A required input has no usable rows."""


class MalformedFileError(ValueError):
    """A file is malformed in a way that would make the reader silently drop rows."""


class StepsFailedError(RuntimeError):
    """One or more independent steps of a job failed. All other steps completed."""

    def __init__(self, failures: Mapping[str, BaseException]):
        self.failures = dict(failures)
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in failures.items())
        )
