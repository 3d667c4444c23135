"""Exceptions for errors that the user can fix."""


class InputError(ValueError):
    """Raised when an input or setting is missing or does not meet the job's requirements."""
