"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Packing is planned globally over the corpus. Spark computes a histogram of piece lengths with at
most `capacity` entries, from which `packing_plan` assigns a position to the n-th piece of each
length. Spark then ranks the pieces within each length and joins them to the plan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from depotflow.llm.arrays import (
    RaggedArray,
    ragged_arange,
    lengths_to_offsets,
    to_binary,
)
from depotflow.llm.columns import row_struct, text_or_empty
from depotflow.llm.packing_plan import Placement, plan_packing
from depotflow.llm.prefix_sums import (
    get_shard_id,
    salt_duplicate_hashes,
    with_shard_prefix_sums,
)
from depotflow.llm.tasks import DerivedRows, flat_map_rows
from depotflow.llm.tokenizing import default_tokenizer_path, build_broadcast_encoder
from depotflow.session import materialize

MAX_SEQUENCE_LENGTH = 2048


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Split documents with `tokenize_into_pieces` and add `sequence_id` and `offset` per piece."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, capacity, eos_token_id), capacity
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append the EOS token, and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based index), `start` (token offset in the document), `length`
    and `ids` (little-endian uint32). Only a document's first piece can be shorter than `capacity`.

    A null or empty text yields one piece containing `eos_token_id`. Null and duplicate IDs are
    preserved, duplicate rows count as separate documents, and other columns are ignored.
    """
    encode = build_broadcast_encoder(
        docs.sparkSession, tokenizer_path or default_tokenizer_path()
    )
    eos = np.array([eos_token_id], np.uint32)

    def tokenize_and_split(batch: pa.RecordBatch) -> DerivedRows:
        encoded = encode(batch["text"])
        token_ids = np.concatenate(
            [part for tokens in encoded for part in (tokens, eos)], dtype="<u4"
        )
        n_tokens = np.array([len(tokens) + 1 for tokens in encoded])
        pieces = ragged_arange(-(-n_tokens // capacity))
        ends = ((n_tokens - 1) % capacity + 1)[pieces.owners] + capacity * pieces.values
        lengths = np.minimum(ends, capacity)
        serialized = to_binary(RaggedArray(token_ids, lengths_to_offsets(lengths)))
        return pieces.owners, [pieces.values, ends - lengths, lengths, serialized]

    schema = "piece int, start bigint, length bigint, ids binary"
    return flat_map_rows(
        docs.select("doc_id", text_or_empty()), tokenize_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    n_groups: int = 512,
    small_piece_ratio: float = 0.25,
) -> DataFrame:
    """Add `sequence_id` and `offset` to a DataFrame with `doc_id`, `piece` and `length` columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. A larger `n_groups` reduces
    length rounding; pieces no longer than `small_piece_ratio * capacity` are not rounded. Pieces of
    equal length are assigned in hash order, and duplicate rows are placed separately. Existing
    `sequence_id` and `offset` columns are overwritten, and other columns are preserved. Empty input
    produces an empty result.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    hashed = materialized.select(
        row_struct(), "length", xxhash64("doc_id", "piece").alias("draw")
    )
    sharded = salt_duplicate_hashes(hashed).withColumn(
        "shard", get_shard_id(spark, col("draw"))
    )
    shard_counts = materialize(
        sharded.groupBy("length", "shard").agg(count("*").alias("total"))
    )
    length_counts = dict(shard_counts.groupBy("length").sum("total").collect())
    placements = np.array(
        plan_packing(length_counts, capacity, n_groups, small_piece_ratio), np.int64
    )
    columns = list(placements.reshape(-1, len(Placement._fields)).T)
    # Safe to broadcast: the plan has a few rows per length and group, regardless of piece count.
    plan = broadcast(spark.createDataFrame(pa.table(columns, names=Placement._fields)))

    rank_in_shard = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("draw")) - 1
    )
    return (
        sharded.join(
            with_shard_prefix_sums(shard_counts, "length"), ["length", "shard"]
        )
        .withColumn("rank", col("earlier") + rank_in_shard)
        .join(plan, "length")
        .filter("rank >= first_rank and rank < first_rank + n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length as offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `doc_ids` and `offsets` in offset order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumn("ids", concatenated_ids)
        .selectExpr(
            "sequence_id", "ids", "pieces.doc_id as doc_ids", "pieces.offset as offsets"
        )
    )
