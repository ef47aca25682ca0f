"""Exceptions raised by Gustline jobs."""


class GustlineError(Exception):
    """Base class for this package's exceptions."""


class MissingDataError(GustlineError):
    """A required input or layer does not exist."""


class ConcurrentWriteError(GustlineError):
    """Another writer modified a table between this job's read and its commit."""


class InvalidFilesError(GustlineError):
    """A run in strict mode found archive files that are not valid forecasts."""


class ConstraintViolationError(GustlineError):
    """A load in strict mode found rows that violate the target table's constraints."""


class QuotaExceededError(GustlineError):
    """The weather service rejected a request because the quota is exhausted."""


class ReportsFailedError(GustlineError):
    """Some reports in a script failed. The others have been published."""

    def __init__(self, names: list[str]):
        super().__init__(f"failed reports: {', '.join(names)}")
        self.names = names


class StageFailedError(GustlineError):
    """A stage of the daily run failed. Rerunning resumes from that stage."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
