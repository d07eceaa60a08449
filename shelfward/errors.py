"""Exceptions raised by the library. Failures always raise instead of returning an empty result."""


class ShelfwardError(Exception):
    """Base class for all shelfward errors."""


class InputError(ShelfwardError):
    """A required folder, table, column or setting is missing or invalid."""


class LoadError(ShelfwardError):
    """An extract cannot be loaded into its table."""


class LayoutError(LoadError):
    """An extract was read as one record per line, but contains multiline records."""


class FindingsValidationError(ShelfwardError):
    """Rows violate the findings table's constraints, so none were written."""


class ConcurrentWriteError(ShelfwardError):
    """Another job modified an output while this job was writing to it."""


class DatabaseError(ShelfwardError):
    """A relational database is unreachable or rejected a write."""
