"""CSV readers and writers for line-numbered uploads, layer exports and the volume lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from depotflow.functions.times import from_epoch_micros
from depotflow.schemas import LAYER_SCHEMA, PRODUCT_VOLUMES_SCHEMA
from depotflow.session import materialize
from depotflow.sources.inputs import BATCH_BYTES_PER_CORE

# Uploads are identified by path and modification time, so a re-uploaded file gets a new ID.
_MODIFIED_MICROS_EXPR = "unix_micros(_metadata.file_modification_time)"
_FILE_ID_EXPR = f"xxhash64(_metadata.file_path, {_MODIFIED_MICROS_EXPR})"

EXPORT_COLUMNS = ("shk_id", "state_id", "wh_id", "dt", "dt_load")

# Multiline CSV files are not splittable, so cap the rows per file to allow parallel reads.
EXPORT_ROWS_PER_FILE = 1_000_000

# Export format: no header, doubled quotes, whitespace preserved, second-precision timestamps.
_EXPORT_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def list_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_id` of each file in a directory without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(f"{_FILE_ID_EXPR} as file_id")
    )


def read_upload_lines(
    spark: SparkSession, path: str, file_ids: Sequence[int]
) -> DataFrame:
    """Read the files in `file_ids` and apply `add_line_numbers`. Other files are not opened."""
    file_filter = f"{_FILE_ID_EXPR} in ({', '.join(map(str, file_ids))})"
    return add_line_numbers(
        _with_file_metadata(spark.read.text(path, lineSep="\n").filter(file_filter))
    )


def stream_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from existing and new files under `path`. Micro-batches contain whole files."""
    reader = spark.readStream.options(
        maxFileAge="36500d",
        maxBytesPerTrigger=spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE,
    )
    return _with_file_metadata(
        reader.text(path, lineSep="\n", recursiveFileLookup=True)
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number the raw lines of each file, returning `schemas.UPLOAD_LINES_SCHEMA` plus `file_path`.

    A large file may be read by many tasks. Each task numbers the lines in its own input split,
    and those numbers are then offset by the line counts of the preceding splits.
    """
    lines_df = materialize(text_df.withColumn("counter", monotonically_increasing_id()))
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_id").orderBy("piece")
    )
    offsets_df = lines_df.groupBy("file_id", "piece").agg(
        (running_count - F.max("counter")).alias("shift")
    )
    return lines_df.join(materialize(offsets_df), ["file_id", "piece"]).selectExpr(
        "file_id", "counter + shift as line_no", "arrived_at", "line_text", "file_path"
    )


def write_layer_export(df: DataFrame, path: str) -> None:
    """Export a layer's rows, including the load timestamp, as CSV to a new directory."""
    writer = df.select(*EXPORT_COLUMNS).write.option(
        "maxRecordsPerFile", EXPORT_ROWS_PER_FILE
    )
    writer.options(**_EXPORT_CSV_OPTIONS).csv(path)


def write_result(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV to a new directory, with a header and microsecond timestamps."""
    overrides = {"header": True, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    df.write.options(**_EXPORT_CSV_OPTIONS | overrides).csv(path)


def read_layer_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer export, failing on any record that does not match the schema."""
    reader = spark.read.schema(LAYER_SCHEMA).options(
        **_EXPORT_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    # The CSV reader parses empty fields as null, but a layer's `state_id` is never null.
    return reader.csv(path).fillna({"state_id": ""})


def read_volume_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with header `nm_id,volume_ml`. Fail on a header mismatch or malformed row."""
    return spark.read.schema(PRODUCT_VOLUMES_SCHEMA).csv(
        path, header=True, enforceSchema=False, mode="FAILFAST"
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        expr(_FILE_ID_EXPR).alias("file_id"),
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("piece"),
        from_epoch_micros(expr(_MODIFIED_MICROS_EXPR)).alias("arrived_at"),
        col("value").alias("line_text"),
    )
