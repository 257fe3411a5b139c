"""Exceptions raised when a job rejects its input."""


class ArpentError(Exception):
    """Base class for expected job failures. The message explains what to fix."""


class MissingInputError(ArpentError, FileNotFoundError):
    """An input table, file or directory does not exist."""


class MissingColumnsError(ArpentError, ValueError):
    """An input is missing required columns."""


class ChangedInputError(ArpentError):
    """An interrupted run cannot be resumed because its input has changed."""


class IntegrityError(ArpentError):
    """Rows violate a key, referential integrity or value constraint of the data model."""


class VerificationError(ArpentError):
    """Delivered files failed verification. See the generated reports for details."""


class CatalogError(ArpentError):
    """A catalog table is missing, or a change would duplicate a definition or modify an object Arpent does not own."""


class ConcurrentWriteError(ArpentError):
    """Another run committed to the same output directory first."""


class InvalidOptionError(ArpentError, ValueError):
    """A job parameter has an invalid value."""
