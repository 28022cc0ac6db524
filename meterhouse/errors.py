"""Exceptions raised by warehouse jobs."""


class WarehouseError(Exception):
    """Raised when a job cannot run or is aborted before modifying a table."""


class RefusedFileError(WarehouseError):
    """Raised when an input file is missing or too corrupt to load."""


class ConstraintError(WarehouseError):
    """Raised when rows about to be written fail a key, foreign key or control total check."""
