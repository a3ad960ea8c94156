"""Exceptions raised when input data or configuration prevents a job from continuing."""


class PanelError(Exception):
    """Base class for all errors explicitly raised by the library."""


class NoScorableDataError(PanelError):
    """Weights cannot be computed because the panel is empty or all features are constant."""


class InsufficientPointsError(PanelError):
    """There are fewer distinct points than requested segments."""


class DuplicateKeyError(PanelError):
    """A key that must be unique occurs more than once."""


class InvalidHistoryError(PanelError):
    """An entity has overlapping versions or does not have exactly one open version."""


class SchemaMismatchError(PanelError):
    """A DataFrame column required by a table or model is missing or has the wrong type."""


class StaleModelError(PanelError):
    """A saved model depends on another model that has since been replaced."""


class TooManyRowsError(PanelError):
    """A dataset that must be small, such as a configuration table, exceeds its row limit."""


class MissingTableError(PanelError):
    """A required table has not been published by an upstream job."""


class PublishConflictError(PanelError):
    """Another writer published to the same warehouse first."""
