"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from depotflow.llm.mixing import cyclic_weights, mix_sources
from depotflow.llm.near_duplicates import drop_near_duplicates
from depotflow.llm.packing import pack_documents
from depotflow.llm.quality_rules import keep_good_documents
from depotflow.llm.queries import SOURCE_WEIGHTS, read_documents
from depotflow.llm.substring_dedup import drop_repeated_passages
from depotflow.session import Steps, clearing_up, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and blank texts are dropped."""
    return keep_good_documents(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in a document with a lower id, and drop documents left empty."""
    return drop_repeated_passages(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match the source weights. Copies keep the same id."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, including duplicates, and pack the chunks into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing intermediate results to Parquet."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with Steps() as steps:
        for _, stage in intermediate_stages:
            with clearing_up():
                previous_docs, docs = docs, steps.store(stage(spark, docs, sf_dir))
            steps.drop(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))
