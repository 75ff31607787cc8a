"""Job exceptions. Each is raised before the affected table is modified."""


class Refusal(Exception):
    """Base class for errors raised when a job cannot proceed with its input."""


class InvalidRunDateError(Refusal, ValueError):
    """A run date is not a valid date in yyyy-mm-dd format."""


class InvalidDefinitionError(Refusal, ValueError):
    """A table name, SQL template or pipeline definition is invalid."""


class MissingExportError(Refusal):
    """A required export file is missing from the landing zone."""


class MissingTableError(Refusal):
    """A required table does not exist or has not been written for the requested run date."""


class MissingColumnsError(Refusal):
    """The input is missing a column required by the target table."""


class ConcurrentWriteError(Refusal):
    """Another job modified the table concurrently."""
