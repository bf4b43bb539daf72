"""Streaming ingestion of item-state messages: parse, validate, enrich, append."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from depotflow.operators.hot_keys import skew_aware_join
from depotflow.operators.lookups import (
    DEFAULT_ENTRY,
    get_max_volumes,
    get_item_volumes,
    with_name_and_entry,
)
from depotflow.operators.messages import (
    get_invalid_messages,
    get_valid_messages,
    parse_messages,
)
from depotflow.operators.multisets import count_copies
from depotflow.schemas import POSITION_COLUMNS, STATE_MESSAGE_SCHEMA
from depotflow.session import cached
from depotflow.sources.csv_files import read_volume_lookup
from depotflow.sources.relational import StoredTable
from depotflow.sources.tables import Batch, Table
from depotflow.sources.topics import Topic
from depotflow.streaming.runner import LookupLoader, StreamRun

# Maximum messages per batch. Sized for low traffic; raise it, or pass None, for a busy topic.
DEFAULT_BATCH_LIMIT = 50

MESSAGE_LOG_SCHEMA = f"partition_id bigint, msg_offset bigint, {STATE_MESSAGE_SCHEMA}, dt_load timestamp_ntz"
VOLUME_LOG_SCHEMA = f"{MESSAGE_LOG_SCHEMA}, nm_id bigint, volume_ml bigint"

Enrichment = Callable[[DataFrame], DataFrame]


def ingest(
    topic: Topic,
    log: StoredTable,
    quarantine: Table,
    run: StreamRun,
    enrich: Enrichment | None = None,
    batch_limit: int | None = DEFAULT_BATCH_LIMIT,
    unwrap: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Append a topic's valid messages to the log and quarantine the invalid ones.

    All rows in a batch share one load time. A new checkpoint starts from the earliest offsets.
    If given, `unwrap` runs before parsing to strip any envelope added by the publisher.
    """

    def write_batch(messages_df: DataFrame, batch: Batch) -> dict[str, int]:
        with cached(
            parse_messages(unwrap(messages_df) if unwrap else messages_df)
        ) as parsed_df:
            valid_df = get_valid_messages(parsed_df)
            return {
                "logged": log.load(enrich(valid_df) if enrich else valid_df, batch),
                "quarantined": quarantine.append(
                    get_invalid_messages(parsed_df), batch
                ),
            }

    return run.consume(topic, write_batch, [log, quarantine], batch_limit)


def add_names(load_names: LookupLoader, entry: str = DEFAULT_ENTRY) -> Enrichment:
    """Return an enrichment that adds the warehouse name and a source tag."""
    return lambda df: with_name_and_entry(df, load_names(), entry)


def add_volumes(load_products: LookupLoader, load_volumes: LookupLoader) -> Enrichment:
    """Return an enrichment that adds product ID and volume (0 if unknown); see `import_volumes`."""

    def enrich(df: DataFrame) -> DataFrame:
        # A batch contains only a small subset of barcodes, so filter the lookup to those first.
        item_volumes_df = get_item_volumes(load_products(), load_volumes(), barcodes=df)
        return skew_aware_join(df, item_volumes_df, ["shk_id"]).fillna({"volume_ml": 0})

    return enrich


def import_volumes(csv_path: str, lookup_table: Table) -> int:
    """Overwrite the volume lookup table with each product's maximum volume from the CSV files."""
    return lookup_table.replace(
        get_max_volumes(read_volume_lookup(lookup_table.spark, csv_path))
    )


def validate_ingest_completeness(topic: Topic, log: Table, quarantine: Table) -> None:
    """Raise unless every message in the topic is in the log or the quarantine, but not both."""
    counts_df = count_copies(
        n_sent=topic.read().select(*POSITION_COLUMNS),
        n_logged=log.read().select(*POSITION_COLUMNS),
        n_quarantined=quarantine.read().select(*POSITION_COLUMNS),
    )
    n_misrouted = counts_df.filter(
        "n_sent > 0 and (n_logged > 0) = (n_quarantined > 0)"
    ).count()
    if n_misrouted:
        raise RuntimeError(
            f"{n_misrouted} messages are in both or neither of log and quarantine"
        )
