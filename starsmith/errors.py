"""Custom exceptions raised by the library."""


class InvalidData(ValueError):
    """The input data is invalid, so the step is not retryable."""


class MissingColumns(InvalidData):
    """A table is missing columns required by its declared schema."""


class BatchRejected(InvalidData):
    """A batch contains a null or duplicate key. None of its rows were written."""


class TableNotFound(LookupError):
    """A source table is missing, or a warehouse table was read before anything was published to it."""


class WriteConflict(RuntimeError):
    """A write conflicted with another writer and was aborted without modifying the table."""
