"""Incremental replication of the source log to a target table through a topic.

Published messages cannot be rolled back, so an interrupted or retried publish leaves extra messages.
Each message therefore starts with an attempt ID and a serial number. A run is committed once its
attempt is recorded as complete; ingestion reads only that attempt and deduplicates by serial number.
The topic must be dedicated to this job.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, split

from depotflow.functions.times import timestamp_literal
from depotflow.operators.lookups import filter_to_partner_centers, with_name_and_entry
from depotflow.operators.messages import QUARANTINE_SCHEMA, to_messages
from depotflow.schemas import STATE_FIELDS, STATE_MESSAGE_SCHEMA
from depotflow.session import Steps
from depotflow.sources.files import Location
from depotflow.sources.inputs import read_input
from depotflow.sources.relational import StoredTable
from depotflow.sources.tables import Table
from depotflow.sources.topics import Topic
from depotflow.streaming.ingest import ingest
from depotflow.streaming.runner import ONCE, StreamRun

logger = logging.getLogger(__name__)

REPLICATED_LOG_SCHEMA = f"run_no int, {STATE_MESSAGE_SCHEMA}, wh_name string, entry string, dt_load timestamp_ntz"


class _PublishResult(NamedTuple):
    run_no: int
    until: str
    attempt: str
    n_messages: int


@dataclass(frozen=True)
class Replication:
    """Replicates `source` to `log`, storing run metadata, checkpoint and quarantine in `folder`."""

    source: str
    topic: Topic
    log: StoredTable
    folder: str

    def run(self, run_at: datetime) -> None:
        """Replicate partner center rows loaded after the last run's watermark, up to `run_at`.

        If the last run was published but not fully ingested, it is completed first.
        """
        runs_dir = self._record("published")
        file_names = runs_dir.names()
        last_run = (
            _PublishResult(*(runs_dir / file_names[-1]).read_json())
            if file_names
            else None
        )
        if last_run:
            self._ingest(last_run)
        current_run = self._publish(last_run, run_at)
        (runs_dir / f"{current_run.run_no:09}.json").create_json(current_run)
        self._ingest(current_run)
        logger.info(
            "run %d brought %d messages", current_run.run_no, current_run.n_messages
        )

    @property
    def quarantine(self) -> Table:
        """The table of messages whose values do not fit the log schema."""
        return Table(self.log.spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA)

    def _publish(
        self, last_run: _PublishResult | None, run_at: datetime
    ) -> _PublishResult:
        in_load_range = col("dt_load") <= timestamp_literal(run_at)
        attempt_id = uuid.uuid4().hex
        if last_run:
            watermark = datetime.fromisoformat(last_run.until)
            in_load_range &= col("dt_load") > timestamp_literal(watermark)
            run_at = max(run_at, watermark)
        new_rows = self._read("state_log").filter(in_load_range).select(*STATE_FIELDS)
        with Steps() as steps:
            # Materialize the rows so serial numbers stay stable across task retries.
            staged_rows = steps.store(
                new_rows.withColumn("serial", monotonically_increasing_id())
            )
            partner_rows = filter_to_partner_centers(
                staged_rows, self._read("warehouses")
            )
            partner_rows = partner_rows.withColumn("attempt", lit(attempt_id))
            n_messages = self.topic.publish(
                to_messages(partner_rows, ["attempt", "serial", *STATE_FIELDS])
            )
        return _PublishResult(
            last_run.run_no + 1 if last_run else 1,
            run_at.isoformat(),
            attempt_id,
            n_messages,
        )

    def _ingest(self, run: _PublishResult) -> None:
        success_marker = self._record(f"ingested/{run.run_no:09}.json")
        if success_marker.exists() or not run.n_messages:
            return

        def extract_unique_payloads(messages: DataFrame) -> DataFrame:
            payload = col("payload").cast("string")
            parts = split(payload, ",", 3)
            return (
                messages.filter(payload.startswith(f'{{"attempt":"{run.attempt}",'))
                .withColumn("serial", parts[1])
                .withColumn("payload", concat(lit("{"), parts[2]).cast("binary"))
                .dropDuplicates(["serial"])
            )

        def enrich(df: DataFrame) -> DataFrame:
            enriched = with_name_and_entry(df, self._read("warehouse_names"))
            return enriched.withColumn("run_no", lit(run.run_no))

        # With no batch limit, the broker delivers the whole attempt in one batch, duplicates included.
        stream = StreamRun.under(self.folder, ONCE)
        query = ingest(
            self.topic,
            self.log,
            self.quarantine,
            stream,
            enrich,
            None,
            extract_unique_payloads,
        )
        query.awaitTermination()
        success_marker.create_json(run.n_messages)

    def _read(self, table_name: str) -> DataFrame:
        return read_input(self.log.spark, self.source, table_name)

    def _record(self, relative_path: str) -> Location:
        return Location(self.log.spark, f"{self.folder}/{relative_path}")
