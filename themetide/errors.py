"""Exceptions raised for expected job failures."""


class ThemetideError(Exception):
    """Base class for errors with a user-facing message."""


class InvalidSettingError(ThemetideError, ValueError):
    """A parameter is outside its valid range."""


class InsufficientDataError(ThemetideError, ValueError):
    """The input is valid but insufficient for the job, e.g. no prices, too few tickers or a single label class."""


class MissingInput(ThemetideError, FileNotFoundError):
    """A required input, such as the output of an upstream job, is missing."""


class ConcurrentWriteError(ThemetideError):
    """Another job wrote to the same output while this job was computing it."""
