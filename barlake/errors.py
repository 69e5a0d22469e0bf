"""Errors that callers of the library are expected to handle."""


class LakeError(Exception):
    """Raised when an operation is invalid for the current state of the lake."""


class SourceExistsError(LakeError):
    """Raised when an initial load or registration targets a source that already exists."""


class UnknownSourceError(LakeError):
    """Raised when a request references an unknown source."""


class UnknownFeatureError(LakeError):
    """Raised when a screen filters on a feature that the source does not have."""


class VerificationError(LakeError):
    """Raised when the written rows do not match the expected rows."""


class ConvergenceWarning(RuntimeWarning):
    """Issued when a model reaches its iteration limit before converging. The last iteration's result is used."""
