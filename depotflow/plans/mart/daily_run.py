"""The daily pipeline as a single job: mart load, export, quality metrics and retention.

Any scheduler can trigger it. Rerunning with the same run time resumes at the first incomplete task.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from depotflow.functions.times import timestamp_literal, utc_now
from depotflow.plans.landing import upkeep
from depotflow.plans.mart.loading import (
    IncrementalLoad,
    merge_load,
    plan_load,
    read_load_rows,
)
from depotflow.plans.mart.reporting import export_load
from depotflow.plans.quality.metrics import refresh_quality_table
from depotflow.sources.files import Location
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.relational import StoredTable
from depotflow.sources.tables import Batch, Table

logger = logging.getLogger(__name__)

TASKS = ("mart_load", "export", "quality", "retention")

# Lock lease duration, chosen to be longer than any run.
LEASE_HOURS = 12

_LEDGER_SCHEMA = "run_at timestamp_ntz, task string, n_rows bigint"
_REMOVALS_SCHEMA = "run_at timestamp_ntz, load_day date, n_rows bigint"


@dataclass(frozen=True)
class DailyRun:
    """A resumable run for one `run_at`. `folder` stores the task ledger, lock and deletion log.

    Each task is recorded in the ledger on completion. A task that fails after writing but before
    being recorded is rerun, and its target table skips the already committed batch. Each run has
    its own batch ID, so an older run can be resumed after a newer one.

    The retention task also cleans up and compacts the `kept_up` tables, but its ledger entry
    counts only the rows deleted from `stage`.
    """

    run_at: datetime
    reports: DataFrame
    mart: KeyedTable
    report: StoredTable
    quality: Table
    stage: Table
    folder: str
    lease: timedelta = timedelta(hours=LEASE_HOURS)
    kept_up: Sequence[Table] = ()

    def execute(self, last_task: str = TASKS[-1]) -> None:
        """Run the pending tasks in order, up to and including `last_task`."""
        task_handlers = dict(
            zip(TASKS, (self._load, self._export, self._quality, self._sweep))
        )
        ledger = self._table("ledger", _LEDGER_SCHEMA)
        with _exclusive_lock(
            Location(ledger.spark, f"{self.folder}/locks"), self.lease
        ):
            completed_tasks = {
                task for (task,) in self._own(ledger).select("task").collect()
            }
            for task in TASKS[: TASKS.index(last_task) + 1]:
                if task not in completed_tasks:
                    n_rows = task_handlers[task]()
                    entry = ledger.spark.range(1, numPartitions=1).select(
                        lit(task).alias("task"), lit(n_rows).alias("n_rows")
                    )
                    ledger.append(self._stamped(entry))
                    logger.info("finished %s: %d rows", task, n_rows)
            ledger.tidy()

    def ledger(self) -> DataFrame:
        """Return this run's completed tasks with their row counts and completion counts."""
        entries = self._own(self._table("ledger", _LEDGER_SCHEMA))
        return entries.groupBy("task").agg(
            F.max("n_rows").alias("n_rows"),
            count("*").cast("int").alias("times_completed"),
        )

    @property
    def _batch(self) -> Batch:
        return Batch(f"daily-run-{self.run_at:%Y%m%dT%H%M%S}", 0)

    @property
    def _planned_load(self) -> IncrementalLoad:
        """The load plan, persisted on the first attempt so that retries identify the same load."""
        plan_file = Location(
            self.reports.sparkSession, f"{self.folder}/loads/{self._batch.writer}.json"
        )
        high_water_mark, loaded_at = plan_file.remember(
            lambda: list(map(str, plan_load(self.mart, self.run_at)))
        )
        return IncrementalLoad(
            date.fromisoformat(high_water_mark), datetime.fromisoformat(loaded_at)
        )

    def _loaded_rows(self) -> DataFrame:
        return read_load_rows(self.mart, self._planned_load)

    def _load(self) -> int:
        merge_load(self.mart, self.reports, self._planned_load, self._batch)
        return self._loaded_rows().count()

    def _export(self) -> int:
        load_rows = self._loaded_rows()
        if self.report.holds(self._batch):
            return load_rows.count()
        return export_load(self.report, load_rows, self._batch)

    def _quality(self) -> int:
        return refresh_quality_table(
            self.reports, self.quality, f"{self.folder}/quality_days"
        )

    def _sweep(self) -> int:
        # Log the row counts before deleting, so they are still available if the task is retried.
        expired_days = upkeep.get_expired_days(self.run_at)
        deletion_log = self._table("removals", _REMOVALS_SCHEMA)
        deletion_log.append(
            self._stamped(upkeep.count_rows_per_load_day(self.stage, expired_days)),
            self._batch,
        )
        self.stage.drop(expired_days)
        upkeep.run_maintenance(self.kept_up, self.run_at)
        return self._own(deletion_log).agg(F.sum("n_rows")).first()[0] or 0

    def _table(self, name: str, schema: str) -> Table:
        return Table(self.reports.sparkSession, f"{self.folder}/{name}", schema)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("run_at", timestamp_literal(self.run_at))

    def _own(self, table: Table) -> DataFrame:
        return table.read().filter(col("run_at") == timestamp_literal(self.run_at))


@contextmanager
def _exclusive_lock(locks: Location, lease: timedelta) -> Iterator[None]:
    """Hold a file-based lock. A lock older than `lease` is treated as stale, left by a killed run.

    The highest-numbered file in `locks` contains the acquisition time, or null once released.
    """
    file_names = locks.names()
    acquired_at = (locks / file_names[-1]).read_json() if file_names else None
    if acquired_at and utc_now() < datetime.fromisoformat(acquired_at) + lease:
        raise RuntimeError(f"another run is active, since {acquired_at} UTC")
    (locks / f"{len(file_names):09}.json").create_json(str(utc_now()))
    try:
        yield
    finally:
        (locks / f"{len(file_names) + 1:09}.json").create_json(None)
