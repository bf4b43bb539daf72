"""Readers for input tables, each stored as a `NAME.parquet` file or directory under `data_dir`.

Batch jobs can also read them from a database by passing a `jdbc:` URL as `data_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from depotflow.schemas import INPUT_SCHEMAS
from depotflow.sources.files import Location
from depotflow.sources.relational import JDBC_SCHEME, open_relational

# Process a backlog in micro-batches of about two input splits per core.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current contents of an input table using its declared schema."""
    if data_dir.startswith(JDBC_SCHEME):
        return open_relational(spark, data_dir, name, INPUT_SCHEMAS[name]).read()
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's existing and newly arriving files."""
    return stream_parquet(
        spark, input_path(data_dir, name), INPUT_SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files. Without a file limit, micro-batch size scales with the core count."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    location = Location(spark, path)
    if location.is_file():
        # The file source accepts only directories and globs, so match a single file with a glob.
        parent_dir, _, file_name = location.uri.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    # By default, the source skips files that are more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)
