"""Exceptions raised for data quality problems, as opposed to invalid arguments."""


class DataError(Exception):
    """The data is invalid for the requested job."""


class HeaderError(DataError):
    """A CSV header doesn't match the data dictionary."""


class MalformedCsvError(DataError):
    """A CSV file can't be parsed because its row or field boundaries are ambiguous."""


class ReconciliationError(DataError):
    """A derived table doesn't reconcile with its source totals."""


class ValidationError(DataError):
    """The cleaned layer violates one of its invariants."""


class DuplicateUsageKeyError(ValidationError):
    """A pool has multiple cleaned usage rows for the same timestamp."""


class UnattributedLineError(ValidationError):
    """Neither a billing line nor its pool has a team."""


class UnknownBillingPoolError(ValidationError):
    """A billing line references a pool that is missing from the inventory."""


class DuplicateInventoryPoolError(ValidationError):
    """A pool appears in the inventory more than once."""
