"""User-facing exceptions with actionable error messages."""


class MissingInputError(LookupError):
    """A required table, column, file or saved model does not exist."""


class UnusableDataError(ValueError):
    """The input exists but is invalid for the job, such as training data with only one class."""


class LoadError(RuntimeError):
    """A write was incomplete, so the result must not be used."""
