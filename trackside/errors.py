"""Exceptions raised by trackside jobs."""


class TracksideError(Exception):
    """Base class for job failures that an operator can fix."""


class MissingColumnsError(TracksideError, ValueError):
    """An input is missing required columns."""

    def __init__(self, missing: list[str]):
        super().__init__(f"missing columns: {', '.join(missing)}")
        self.missing = missing


class UnusableDataError(TracksideError, ValueError):
    """The input data is unusable for the job, for example because a split is empty."""


class ModelError(TracksideError, ValueError):
    """The model artifact is missing, incomplete or invalid."""


class StorageError(TracksideError):
    """A storage location is unusable or was modified by a concurrent writer."""
