"""Predefined queries that run the corpus operators on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from depotflow.llm.columns import in_fold
from depotflow.llm.lm_scoring import score_texts
from depotflow.llm.minhash import JaccardCriterion
from depotflow.llm.mixing import cyclic_weights, plan_mix
from depotflow.llm.near_duplicates import near_duplicate_components
from depotflow.llm.packing import tokenize_into_pieces, pack_pieces
from depotflow.llm.quality_classifier import fit_classifier, score_quality
from depotflow.llm.quality_rules import apply_quality_rules
from depotflow.llm.substring_dedup import remove_repeated_passages
from depotflow.session import estimate_size_bytes
from depotflow.sources.inputs import input_path

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Minimum classifier score for a document to be classified as good.
GOOD_SCORE = 0.3

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small for one split per core."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores)
        if estimate_size_bytes(docs) < n_cores * _MIN_SPLIT_BYTES
        else docs
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces_df = tokenize_into_pieces(read_documents(spark, data_dir))
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mixture."""
    plan_df = plan_mix(read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, quality rule votes and filter decision."""
    scored_df = apply_quality_rules(read_documents(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "p_good", "votes"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out one seventh."""
    held_out = in_fold(2, 7).alias("held_out")
    scored_df = score_texts(read_documents(spark, data_dir), training=~held_out)
    return scored_df.select("doc_id", held_out, *scored_df.drop("doc_id").columns)


def classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on the `labels` table, holding out one fifth."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5).alias("held_out")
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality as label"
    )
    scored_df = score_quality(docs, fit_classifier(docs, labels_df.filter(~held_out)))
    predicted = (col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out, "score", predicted, "n_passages", "key_passage"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 80% Jaccard similarity on word bigrams."""
    return near_duplicate_components(
        read_documents(spark, data_dir), JaccardCriterion(shingle_words=2)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(read_documents(spark, data_dir))
