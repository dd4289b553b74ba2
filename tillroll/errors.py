"""Exceptions raised for expected job failures."""


class TillrollError(Exception):
    """Base class for this library's exceptions."""


class ConfigurationError(TillrollError):
    """A required Spark session setting is missing."""


class MissingInputError(TillrollError):
    """An input directory, file or table does not exist."""


class MissingColumnsError(TillrollError):
    """The input is missing one or more of the eight invoice line columns."""

    def __init__(self, columns: list[str]):
        super().__init__(f"The input has no column for: {', '.join(columns)}")
        self.columns = columns


class OutputPathConflictError(TillrollError):
    """The output path of an export or stream already contains unrelated data."""


class DataQualityError(TillrollError):
    """An enforced data quality check failed."""
