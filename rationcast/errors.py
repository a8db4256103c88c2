"""Exception types that callers can handle separately."""


class SchemaMismatchError(ValueError):
    """Raised when an input is missing a required column or a batch does not match the target table's schema."""


class NoTrainingRowsError(ValueError):
    """Raised when no row before the holdout month has all the required features."""

    def __init__(self) -> None:
        super().__init__(
            "No training rows remain: the history must span at least eight months, and a model with "
            "household features needs cards with a registered size, a member id and a usable age"
        )


class MissingForecastError(LookupError):
    """Raised when there is no saved forecast to report on."""


class MissingModelError(LookupError):
    """Raised when the given path has no trained model for the requested level."""


class ReconciliationError(RuntimeError):
    """Raised when a report view's total does not match the forecast's grand total."""
