"""Auditing and exactly-once ingestion of uploaded CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, from_json, lit, sha2

from depotflow.operators.csv_lines import is_expected_header, parse_lines
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.plans.landing.layers import Layers
from depotflow.session import cached, materialize
from depotflow.sources.csv_files import list_uploads, read_upload_lines
from depotflow.sources.tables import Batch

FILES_PER_LOAD = 10_000


def land_folder(
    folder: str, layers: Layers, files_per_load: int = FILES_PER_LOAD
) -> None:
    """Ingest all unprocessed CSV files in a folder, in batches of at most `files_per_load`."""
    spark = layers.spark
    available_files = list_uploads(spark, folder)
    while file_ids := layers.uploads.next_ids(available_files, files_per_load):
        # Add placeholder headers so empty files are registered instead of staying pending forever.
        file_id = explode(from_json(lit(str(file_ids)), "array<bigint>"))
        headers = spark.range(1).select(
            file_id.alias("file_id"), lit(1).alias("line_no")
        )
        lines = read_upload_lines(spark, folder, file_ids)
        land_uploads(lines.unionByName(headers, allowMissingColumns=True), layers)


def land_uploads(lines: DataFrame, layers: Layers) -> None:
    """Ingest the valid lines of new uploads into both layers, and quarantine the invalid lines.

    A retry after a failure completes the writes to both layers without ingesting any upload twice.
    """

    def write_batch(new_lines: DataFrame, batch: Batch) -> None:
        with cached(parse_lines(new_lines)) as parsed:
            layers.quarantine.append(parsed.filter("kind = 'bad'"), batch)
            layers.land(parsed.filter("kind = 'good'"), batch)

    layers.uploads.load_new(lines, write_batch)


def audit_uploads(lines: DataFrame) -> DataFrame:
    """Check each file's header, count its valid, empty and invalid lines, and flag duplicate files.

    For a duplicate, `same_as_file_id` is the lowest ID of a file with identical numbered lines; it
    is null for the original. Files are compared by summing 180 bits of the SHA-256 hash of each
    numbered line, because sums can be computed in parallel across tasks.
    """
    line_hash = sha2(concat_ws(":", "line_no", "line_text"), 256)
    checksum_exprs = {
        f"sum_{part}": f"sum(cast(conv(substr(hash, {1 + 15 * part}, 15), 16, 10) as decimal(19)))"
        for part in range(3)
    }
    is_valid_header = (col("kind") == "header") & is_expected_header(col("line_text"))
    file_stats = materialize(
        parse_lines(lines)
        .withColumn("hash", line_hash)
        .groupBy("file_id")
        .agg(
            F.max(is_valid_header).alias("header_ok"),
            F.expr("count_if(kind = 'good') as n_good"),
            F.expr("count_if(kind = 'empty') as n_empty"),
            F.expr("count_if(kind = 'bad') as n_bad"),
            *(F.expr(expr).alias(name) for name, expr in checksum_exprs.items()),
        )
    )
    originals = file_stats.groupBy(*checksum_exprs).agg(
        F.min("file_id").alias("original")
    )
    return skew_aware_join(file_stats, originals, list(checksum_exprs)).selectExpr(
        "file_id",
        "header_ok",
        "n_good",
        "n_empty",
        "n_bad",
        "nullif(original, file_id) as same_as_file_id",
    )
