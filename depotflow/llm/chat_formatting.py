"""Format conversations as training text with a loss mask, validated by a round-trip parse."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotflow.llm.chat_template import ChatTemplate, Turn
from depotflow.llm.sieve import split_by_candidate_keys
from depotflow.llm.tasks import CHUNK_BYTES, split_batches

LOSS_ROLE = "assistant"

# Conversations are partitioned into sections by turn number, then split into size-limited records.
TURNS_PER_SECTION = 1024
CHARS_PER_PART = 1_000_000

_RECORD_SCHEMA = (
    "section bigint, part int, text string, loss_spans array<struct<start: int, end: int>>,"
    " n_escaped int"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_escaped bigint"
)

# Estimated per-row overhead in a batch, excluding the text.
_ROW_BYTES = 100


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = TURNS_PER_SECTION,
    part_chars: int = CHARS_PER_PART,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into records of formatted `text`.

    `loss_spans` holds the code point offsets of the assistant's messages, and `n_escaped` counts
    the turns that needed escaping. Each conversation produces one record unless it exceeds
    `section_turns` or `part_chars`, in which case it is split at turn boundaries into records
    ordered by `section` and `part`.

    A null text or role is treated as empty. Rows are sorted by `turn` (nulls last), then by role
    and text; duplicate rows are kept as separate turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """

    def format_section(rows: Iterator[dict]) -> Iterator[dict]:
        for part, part_rows in enumerate(_batch_by_chars(rows, part_chars)):
            part_turns = [Turn(row["role"], row["text"]) for row in part_rows]
            text, spans, n_escaped = template.format(part_turns)
            loss_spans = [
                span for span, turn in zip(spans, part_turns) if turn.role == LOSS_ROLE
            ]
            position = {"section": part_rows[0]["section"], "part": part}
            yield {
                **position,
                "text": text,
                "loss_spans": loss_spans,
                "n_escaped": n_escaped,
            }

    non_null_cols = (
        coalesce(col(name), lit("")).alias(name) for name in ("role", "text")
    )
    sorted_turns = (
        turns.select("conv_id", _section_id(section_turns), "turn", *non_null_cols)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    return _map_sorted_groups(
        sorted_turns, ["conv_id", "section"], format_section, _RECORD_SCHEMA
    )


def digest_formatted_records(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted records and return counts and checksums for each `conv_id`.

    The output has `n_turns`; `turns_sha256` over each role and text, both newline-terminated;
    `loss_chars` and `loss_sha256` of the unescaped text in the loss spans; `formatted_chars`; and
    `n_escaped`. Each conversation is streamed through a single task, one record at a time.
    """
    sorted_records = records.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _digest_sorted_records(sorted_records, template)


def audit_formatting(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Format conversations and compute their digests, shuffling only long conversations twice."""
    turns = turns.select("conv_id", "turn", "role", "text")
    long_convs, short_convs = split_by_candidate_keys(
        turns, turns.where(_section_id(section_turns) != 0), ["conv_id"]
    )
    long_digests = digest_formatted_records(
        format_conversations(long_convs, template, section_turns), template
    )
    short_digests = _digest_sorted_records(
        format_conversations(short_convs, template, section_turns), template
    )
    return short_digests.unionByName(long_digests)


def _section_id(section_turns: int) -> Column:
    return coalesce(floor(col("turn") / section_turns), lit(2**63 - 1)).alias("section")


def _digest_sorted_records(records: DataFrame, template: ChatTemplate) -> DataFrame:
    def digest_conversation(rows: Iterator[dict]) -> Iterator[dict]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(
            ["n_turns", "loss_chars", "formatted_chars", "n_escaped"], 0
        )
        for row in rows:
            for role, text in template.parse(row["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                counts["n_turns"] += 1
            for span in row["loss_spans"]:
                loss_text = template.unescape(row["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                counts["loss_chars"] += len(loss_text)
            counts["formatted_chars"] += len(row["text"])
            counts["n_escaped"] += row["n_escaped"]
        yield {
            **counts,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    return _map_sorted_groups(records, ["conv_id"], digest_conversation, _DIGEST_SCHEMA)


def _map_sorted_groups(
    sorted_df: DataFrame,
    keys: list[str],
    group_fn: Callable[[Iterator[dict]], Iterator[dict]],
    output_ddl: str,
) -> DataFrame:
    """Stream each group of consecutive rows with equal keys through `group_fn`, keeping `conv_id`."""
    schema = StructType([sorted_df.schema["conv_id"], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in split_batches(batches) for row in chunk.to_pylist())
        groups = groupby(rows, itemgetter("conv_id", *keys))
        results = (
            {"conv_id": key[0], **row}
            for key, group in groups
            for row in group_fn(group)
        )
        for batch in _batch_by_chars(results, CHUNK_BYTES):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return sorted_df.mapInArrow(map_partition, schema)


def _batch_by_chars(rows: Iterable[dict], max_chars: int) -> Iterator[list[dict]]:
    """Batch rows, flushing once their text length plus per-row overhead reaches `max_chars`."""
    batch, n_chars = [], 0
    for row in rows:
        batch.append(row)
        n_chars += _ROW_BYTES + len(row.get("text", ""))
        if n_chars >= max_chars:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch
