"""Run a job's steps in order and record the outcome in the run history."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import CheckFailed, SettingsError
from starmart.filesystem import FileSystem
from starmart.settings import Settings

log = logging.getLogger(__name__)

# Retry limit for retryable steps, unless the job sets its own.
MAX_RETRIES = 2

RUN_RECORD_SCHEMA = """job string, started_at timestamp, status string, failure string,
    attempts array<struct<step: string, error: string>>"""


@dataclass(frozen=True)
class Step:
    """A unit of work that is safe to rerun and may return a report."""

    name: str
    action: Callable[[], DataFrame | None]
    retries: int = 0


@dataclass
class Run:
    """The outcome of a job: all attempts, each finished step's report, and the last report."""

    job: str
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    attempts: list[dict] = field(default_factory=list)
    reports: dict[str, DataFrame | None] = field(default_factory=dict)
    report: DataFrame | None = None
    failure: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.failure is None


def run_steps(
    spark: SparkSession,
    settings: Settings,
    job: str,
    steps: Sequence[Step],
    start_at: str | None = None,
) -> Run:
    """Run ``steps``, starting from the one named ``start_at`` if given, and record the run.

    A failed check is neither retried nor raised: the failed run is returned with its report.
    Any other error is raised once the step's retries are exhausted.
    """
    step_names = [step.name for step in steps]
    if start_at is not None and start_at not in step_names:
        raise SettingsError(f"{job} has no step {start_at}; its steps are {step_names}")
    run = Run(job)
    history_folder = settings.location("runs")
    try:
        for step in steps[step_names.index(start_at) if start_at else 0 :]:
            run.report = run.reports[step.name] = _run_with_retries(
                step, run, settings.retry_seconds
            )
    except CheckFailed as error:
        run.report, run.failure = error.results, str(error)
        log.error("%s failed its checks: %s", job, error)
    except BaseException as error:
        run.failure = repr(error)
        raise
    finally:
        _write_run_record(spark, history_folder, run)
    return run


def _run_with_retries(step: Step, run: Run, retry_seconds: float) -> DataFrame | None:
    for retries_left in range(step.retries, -1, -1):
        attempt = {"step": step.name, "error": None}
        run.attempts.append(attempt)
        try:
            return step.action()
        except Exception as error:
            attempt["error"] = str(error)
            if not retries_left or isinstance(error, CheckFailed | SettingsError):
                raise
            log.warning("step %s failed and will be retried: %s", step.name, error)
            time.sleep(retry_seconds)


def _write_run_record(spark: SparkSession, folder: str, run: Run) -> None:
    record = {
        "job": run.job,
        "started_at": run.started_at.isoformat(),
        "status": "succeeded" if run.succeeded else "failed",
        "failure": run.failure,
        "attempts": run.attempts,
    }
    file_name = f"{run.started_at:%Y%m%dT%H%M%S}-{run.job}-{uuid4().hex[:8]}.json"
    FileSystem(spark, folder).write_text(f"{folder}/{file_name}", json.dumps(record))


def read_run_history(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the run history, with one row per recorded run."""
    return spark.read.schema(RUN_RECORD_SCHEMA).json(settings.location("runs"))
