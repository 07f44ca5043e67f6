"""Exceptions that callers can handle separately from Spark errors."""


class BadInputError(ValueError):
    """The input has an invalid schema, or contains malformed rows in strict mode."""


class StoredStateError(RuntimeError):
    """Persisted state, or state about to be written, is incompatible with the current job."""
