"""Exceptions raised by flowsift jobs."""


class PhaseFailedError(RuntimeError):
    """A phase failed to produce the output required by the next phase."""


class InvalidDataError(PhaseFailedError):
    """The input is empty or does not match the expected schema."""


class MissingOutputError(LookupError):
    """A required output has not been saved by an upstream job."""


class ResultTooLargeError(ValueError):
    """A result expected to be small, such as a class list, exceeds its size limit."""
