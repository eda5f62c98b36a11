"""Exceptions raised by the jobs."""


class DataQualityError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""
