"""Exceptions that abort a job."""


class JobError(Exception):
    """Base class for job failures that the user can fix."""


class MissingInputError(JobError):
    """A required table, snapshot, file or setting does not exist."""


class SchemaError(JobError):
    """A required input column is missing or has the wrong type."""


class DataQualityError(JobError):
    """A result failed a data quality check required for publishing."""


class ConflictError(JobError):
    """A concurrent writer modified a result's source data before the result was published."""
