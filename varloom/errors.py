"""Exceptions that abort a job before it writes any output."""


class InputError(ValueError):
    """Raised when an input is missing or invalid."""
