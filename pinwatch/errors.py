"""Exceptions that abort an audit."""


class DataQualityError(ValueError):
    """Raised when a data quality check fails, before any output is published."""


class TooFewPointsError(ValueError):
    """Raised when there are fewer distinct points than requested clusters."""
