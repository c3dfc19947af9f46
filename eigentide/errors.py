"""Exceptions raised by the library."""


class Refusal(Exception):
    """A reduction call failed validation before anything was written.

    ``status`` is the error code of the failed check; the message identifies the offending series or names.
    """

    def __init__(self, status: str, cause: str):
        super().__init__(f"{status}: {cause}")
        self.status = status


class BadArgumentType(Refusal, TypeError):
    """An argument is missing or has the wrong type."""


class BadArgumentValue(Refusal, ValueError):
    """An argument is out of range, or refers to series that cannot be reduced."""


class NameTaken(Refusal, NameError):
    """An output name is already registered."""


class ConcurrentWrite(RuntimeError):
    """Another writer committed to the store first. No changes became visible, so the call is safe to retry."""


class FitFailed(RuntimeError):
    """A model could not be fitted to the quality its job requires. The message identifies the list and the cause."""
