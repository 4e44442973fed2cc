"""Job run reports and error collection."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """A job's summary table, failures and warnings. Only ``failures`` mark the run as failed."""

    summary: DataFrame
    failures: Sequence[str] = ()
    warnings: Sequence[str] = ()

    @property
    def succeeded(self) -> bool:
        return not self.failures

    def logged(self, job_name: str) -> "RunReport":
        for message in (*self.warnings, *self.failures):
            log.warning("%s: %s", job_name, message)
        log.info("%s %s", job_name, "succeeded" if self.succeeded else "failed")
        return self


@contextmanager
def noting_failure(step: str, errors: list[str] | None) -> Iterator[None]:
    """Log and suppress an exception from the step, recording it in ``errors``. Re-raise if ``errors`` is None."""
    try:
        yield
    except Exception as error:
        if errors is None:
            raise
        log.exception("%s failed", step)
        first_line = str(error).partition("\n")[0]
        errors.append(f"{step} failed: {type(error).__name__}: {first_line}")
