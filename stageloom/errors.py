"""Exceptions for expected job failures."""


class StagingError(Exception):
    """Base class for all errors raised by this library."""


class MissingInputError(StagingError):
    """A required table or column does not exist."""


class CheckFailedError(StagingError):
    """A result failed a validation check required for publishing."""


class ConcurrentWriteError(StagingError):
    """A table was modified concurrently by another writer."""
