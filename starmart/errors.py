"""Errors raised by the library."""

from pyspark.sql import DataFrame


class SettingsError(ValueError):
    """A job was started without a required location or option."""


class SourceError(ValueError):
    """The input is missing or does not match its declared schema."""


class CheckFailed(Exception):
    """A blocking data quality check failed. This error is not retryable.

    The message contains the failing metrics, and ``results`` holds the full report, if any.
    """

    def __init__(self, message: str, results: DataFrame | None = None):
        super().__init__(message)
        self.results = results


class ConcurrentWrite(RuntimeError):
    """Another writer committed a version while this transaction was in progress."""
