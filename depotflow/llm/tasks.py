"""Apply vectorized functions to a DataFrame's text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotflow.llm.arrays import lengths_to_offsets, find_run_starts

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

# Sending a batch to Python keeps several copies in memory, all outside the executor heap.
BATCH_BYTES = 2 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The index of each output row's source row within the chunk, and the new columns.
DerivedRows = tuple[np.ndarray, Sequence[np.ndarray | pa.Array]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already has a limit configured.

    The setting is not restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_cols: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `CHUNK_BYTES` of text each."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in text_cols
        )
        starts = find_run_starts(lengths_to_offsets(row_sizes)[:-1] // CHUNK_BYTES)
        for start, n_rows in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, n_rows)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], DerivedRows],
    new_cols_ddl: str,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Map each row to zero or more rows, replacing `input_cols` with the columns in `new_cols_ddl`."""
    limit_arrow_batch_size(df.sparkSession)
    passthrough_schema = df.drop(*input_cols).schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(new_cols_ddl)]
    ).toNullable()
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, input_cols):
            row_indices, new_arrays = func(chunk)
            arrays = [
                *(chunk[name].take(row_indices) for name in passthrough_cols),
                *new_arrays,
            ]
            yield pa.record_batch(arrays, names=arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(map_partition, schema)
