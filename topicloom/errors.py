"""Errors that users can fix by changing settings or inputs."""


class TopicloomError(Exception):
    """Base class for topicloom errors."""


class SettingsError(TopicloomError, ValueError):
    """A setting or a path is missing, unknown or out of range."""


class EmptyCorpusError(TopicloomError):
    """The corpus contains no terms to train on."""


class IncompleteModelError(TopicloomError):
    """A saved model is missing files or term rows and would produce incorrect scores."""


class ConvergenceError(TopicloomError):
    """A document's topic mixture did not converge, so the result would be incorrect."""


class DocumentTooLargeError(TopicloomError):
    """A document's full text exceeds the size limit for a single value."""


def require(condition: bool, message: str) -> None:
    """Raise :class:`SettingsError` if ``condition`` is false."""
    if not condition:
        raise SettingsError(message)
