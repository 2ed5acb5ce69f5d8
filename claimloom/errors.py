"""Exceptions raised when a job cannot process its input."""


class InputError(ValueError):
    """Raised when a job's input is missing or invalid."""


class MissingTableError(InputError, KeyError):
    """Raised when a table or source file does not exist."""

    __str__ = Exception.__str__


class MissingColumnsError(InputError):
    """Raised when a table is missing required columns."""


class EmptyBatchError(InputError):
    """Raised when the selected batch has no rows to process."""
