"""Commands for the corpus operators. Each reads Parquet and writes to a new `target` directory."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr

from depotflow.llm import (
    chat_formatting,
    lm_scoring,
    mixing,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    url_filter,
    winnowing,
)
from depotflow.llm.minhash import JaccardCriterion


def filter_urls(spark: SparkSession, captures: str, entries: str, target: str) -> None:
    """Keep the captures that were not blocked at fetch time by the dated URL rules in `entries`."""
    flagged_captures = url_filter.apply_url_rules(
        spark.read.parquet(captures), spark.read.parquet(entries)
    )
    flagged_captures.filter("kept").write.parquet(target)


def filter_quality(
    spark: SparkSession, docs: str, target: str, threshold: float = 0.5
) -> None:
    """Keep the documents whose rule-based probability of good quality meets `threshold`."""
    filtered_docs = quality_rules.keep_good_documents(
        spark.read.parquet(docs), threshold=threshold
    )
    filtered_docs.write.parquet(target)


def drop_near_duplicates(
    spark: SparkSession,
    docs: str,
    target: str,
    shingle_words: int = JaccardCriterion.shingle_words,
    percent: int = JaccardCriterion.percent,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    criterion = JaccardCriterion(shingle_words, percent)
    near_duplicates.drop_near_duplicates(
        spark.read.parquet(docs), criterion
    ).write.parquet(target)


def drop_repeated_passages(
    spark: SparkSession,
    docs: str,
    target: str,
    min_words: int = substring_dedup.MIN_WORDS,
) -> None:
    """Remove passages that already appear in an earlier document."""
    deduplicated_docs = substring_dedup.drop_repeated_passages(
        spark.read.parquet(docs), min_words
    )
    deduplicated_docs.write.parquet(target)


def classify(
    spark: SparkSession, docs: str, labels: str, target: str, label: str = "label"
) -> None:
    """Train a classifier on the `label` column of the `labels` table and score every document."""
    docs_df = spark.read.parquet(docs)
    labels_df = spark.read.parquet(labels)
    model = quality_classifier.fit_classifier(
        docs_df, labels_df.withColumn("label", col(label))
    )
    quality_classifier.score_quality(docs_df, model).write.parquet(target)


def score(spark: SparkSession, docs: str, target: str, training: str = "true") -> None:
    """Train a language model on documents matching the SQL predicate `training`, then score all."""
    lm_scoring.score_texts(spark.read.parquet(docs), expr(training)).write.parquet(
        target
    )


def fingerprint(spark: SparkSession, docs: str, target: str) -> None:
    """Write each document's winnowing fingerprints with their positions."""
    winnowing.fingerprint_documents(spark.read.parquet(docs)).write.parquet(target)


def mix(
    spark: SparkSession,
    docs: str,
    weights: str,
    target: str,
    share: float = 1.0,
    seed: int = 0,
) -> None:
    """Sample sources by `weights`, a JSON object, to reach `share` of the corpus word count."""
    source_weights = mixing.weights_by_source(json.loads(weights))
    mixing.mix_sources(
        spark.read.parquet(docs), source_weights, share, seed=seed
    ).write.parquet(target)


def pack(
    spark: SparkSession,
    docs: str,
    target: str,
    tokenizer: str | None = None,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> None:
    """Tokenize the documents and pack them into sequences of at most `capacity` token ids."""
    segments = packing.pack_documents(
        spark.read.parquet(docs), tokenizer, capacity, end_id
    )
    packing.assemble_sequences(segments).write.parquet(target)


def format_chats(spark: SparkSession, turns: str, target: str) -> None:
    """Write conversations as training texts with their loss masks."""
    chat_formatting.format_conversations(spark.read.parquet(turns)).write.parquet(
        target
    )
