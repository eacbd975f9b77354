"""Exceptions for job failures that an operator can act on."""

from collections.abc import Sequence


class OrderloomError(Exception):
    """Base class for all orderloom exceptions."""


class SourceUnavailable(OrderloomError):
    """Raised when an input is missing, unreachable or partially written."""


class MissingColumns(OrderloomError, ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, missing: Sequence[str], available: Sequence[str]):
        self.missing = list(missing)
        self.available = list(available)
        super().__init__(
            f"missing columns {self.missing}; available columns: {self.available}"
        )
