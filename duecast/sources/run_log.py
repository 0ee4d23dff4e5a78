"""The job run log, which determines the start date of incremental reads."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.dates import to_day, parse_day
from duecast.settings import DEFAULT_START
from duecast.sources.lake import Lake
from duecast.sources.metadata import create_small_df
from duecast.sources.warehouse import Table, Warehouse

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
RUN_LOG_SCHEMA = "job_name string, started_at timestamp_ntz, run_state string"


@dataclass(frozen=True)
class RunLog:
    """Run history combining the scheduler's `job_runs` table, if the lake has one, with runs logged by the jobs."""

    lake: Lake
    warehouse: Warehouse

    @property
    def _own(self) -> Table:
        return self.warehouse.table("job_runs", RUN_LOG_SCHEMA)

    def runs(self) -> DataFrame:
        """Return all logged runs."""
        runs_df = self._own.read()
        if "job_runs" not in self.lake:
            return runs_df
        return runs_df.unionByName(self.lake["job_runs"].select(*runs_df.columns))

    def start_date(
        self,
        job_name: str,
        override: date | str | None = None,
        default: date = DEFAULT_START,
    ) -> date:
        """Return `override` if given, else the date on which the job's last successful run started, else `default`.

        That date is reprocessed because the last run saw only part of its data.
        """
        if override:
            return parse_day(override)
        successful_df = self.runs().filter(
            (F.col("job_name") == job_name) & (F.col("run_state") == SUCCESS)
        )
        return successful_df.agg(F.max(to_day("started_at"))).first()[0] or default

    def log_success(self, job_name: str, started_at: datetime) -> None:
        """Record a successful run. Call this last, so that an interrupted run is retried from the same date."""
        self._log(job_name, started_at, SUCCESS)

    @contextmanager
    def run(self, job_name: str, started_at: datetime) -> Iterator[int]:
        """Log a run's start and then its success or failure. Yields the run number, which counts failed runs too."""
        run_no = (
            self._own.read()
            .filter((F.col("job_name") == job_name) & (F.col("run_state") == RUNNING))
            .count()
            + 1
        )
        self._log(job_name, started_at, RUNNING)
        try:
            yield run_no
        except Exception:
            self._log(job_name, started_at, FAILED)
            raise
        self.log_success(job_name, started_at)

    def _log(self, job_name: str, started_at: datetime, state: str) -> None:
        self._own.append(
            create_small_df(
                self.lake.spark, [(job_name, started_at, state)], RUN_LOG_SCHEMA
            )
        )
