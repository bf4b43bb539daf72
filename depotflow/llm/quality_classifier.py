"""Quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages with a single bag-level label. Passages are encoded, pooled with
gated attention and scored, so a short low-quality passage can determine the score of a long
document. The model is trained on a bounded sample of labelled documents. Scoring covers every
passage of every text in a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from depotflow.llm.arrays import (
    RaggedArray,
    ragged_arange,
    lengths_to_offsets,
    to_utf8_bytes,
    to_binary,
)
from depotflow.llm.columns import text_or_empty
from depotflow.llm.passage_features import N_FEATURES, extract_passage_features
from depotflow.llm.tasks import DerivedRows, flat_map_rows
from depotflow.session import Steps

_ENCODING_WIDTH = 32
_ATTENTION_WIDTH = 16

# Training stops at whichever limit is reached first. Minibatches hold fewer bags if they are large.
_TRAINING_STEPS = 1200
_TRAINING_PASSAGES = 2_000_000
_BAGS_PER_STEP, _PASSAGES_PER_STEP = 64, 4096

_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05

# Lower bound on the scale, so standardization does not over-amplify near-constant features.
_MIN_FEATURE_SCALE = 0.1

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class AttentionModel:
    """Trained network weights, with the passage size and feature scaling used in training."""

    passage_words: int
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def evaluate(self, bags: RaggedArray) -> "Evaluation":
        scaled = (bags.values - self.centre) / self.spread
        return Evaluation(self.weights, RaggedArray(scaled, bags.offsets))


class Evaluation:
    """A forward pass through the network, with `scores` per bag and `attention` per passage."""

    def __init__(self, weights: Weights, bags: RaggedArray):
        self._weights, self._bags = weights, bags
        self._encoded = np.tanh(
            bags.values @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = _sigmoid(self._encoded @ weights["gate"])
        attn_logits = (self._content * self._gate) @ weights["attention"]
        exp_logits = np.exp(
            attn_logits
            - np.maximum.reduceat(attn_logits, bags.offsets[:-1])[bags.owners]
        )
        self.attention = exp_logits / bags.sums(exp_logits)[bags.owners]
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, bags.offsets[:-1]
        )
        self.scores = _sigmoid(
            self._pooled @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self._weights
        bag_idx = self._bags.owners
        d_logit = (self.scores - labels) / len(labels)
        d_encoded = np.outer(self.attention * d_logit[bag_idx], weights["output"])
        d_attn_logits = (d_encoded * (self._encoded - self._pooled[bag_idx])).sum(
            axis=1
        )
        d_gated = np.outer(d_attn_logits, weights["attention"])
        d_content = d_gated * self._gate * (1 - self._content**2)
        d_gate = d_gated * self._content * self._gate * (1 - self._gate)
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded *= 1 - self._encoded**2
        return {
            "encoder": self._bags.values.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": self._encoded.T @ d_content,
            "gate": self._encoded.T @ d_gate,
            "attention": (self._content * self._gate).T @ d_attn_logits,
            "output": self._pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 150_000,
    passage_words: int = 64,
    seed: int = 0,
) -> AttentionModel:
    """Train on the texts in `docs` and the `label` (0 or 1) in `labels`, joined on `doc_id`.

    Whole documents are sampled by a hash of their ID, up to `max_documents` documents and
    `max_passages` passages in total. Only this sample is collected to the driver.

    Null labels and IDs are ignored. Multiple labels for an ID are averaged, and an ID with multiple
    texts uses the lexicographically largest. With no labelled texts, every score is 0.5.
    """
    sample_hash = xxhash64(lit(seed), "doc_id")
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sample = broadcast(matched_labels.orderBy(sample_hash).limit(max_documents))
    texts = docs.select("doc_id", text_or_empty()).join(sample, "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

    def featurize_batch(batch: pa.RecordBatch) -> DerivedRows:
        bags = extract_passage_features(batch["text"], passage_words)
        flattened = RaggedArray(
            bags.values.astype(np.float16).ravel(), bags.offsets * N_FEATURES
        )
        return np.arange(len(bags)), [bags.lengths, to_binary(flattened)]

    with Steps() as steps:
        featurized = steps.store(
            flat_map_rows(texts, featurize_batch, "n_passages bigint, features binary")
        )
        running_total = (
            F.sum("n_passages").over(Window.orderBy(sample_hash)).alias("so_far")
        )
        eligible = featurized.filter(col("n_passages") <= max_passages).select(
            "doc_id", running_total
        )
        selected = broadcast(eligible.filter(col("so_far") <= max_passages))
        table = featurized.join(selected, "doc_id", "semi").orderBy("doc_id").toArrow()
    features = to_utf8_bytes(table["features"].combine_chunks())
    bags = RaggedArray(
        features.values.view(np.float16).reshape(-1, N_FEATURES),
        features.offsets // (2 * N_FEATURES),
    )
    return _train(
        bags, table["label"].to_numpy(), passage_words, np.random.default_rng(seed)
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return each row's `doc_id` and a quality `score` in [0, 1] that depends only on its text.

    `n_passages` is the passage count, and `key_passage` is the zero-based index of the passage with
    the highest attention weight. A null or blank text is treated as one empty passage. Null IDs,
    duplicate IDs and duplicate rows are preserved. Other columns are ignored, and empty input
    produces an empty result.
    """

    def score_batch(batch: pa.RecordBatch) -> DerivedRows:
        bags = extract_passage_features(batch["text"], model.passage_words)
        evaluation = model.evaluate(bags)
        bag_starts = bags.offsets[:-1]
        key_passages = (
            np.lexsort((-evaluation.attention, bags.owners))[bag_starts] - bag_starts
        )
        # Round off floating-point noise that varies with a text's position in the matrix product.
        return np.arange(len(bags)), [
            evaluation.scores.round(10),
            bags.lengths,
            key_passages,
        ]

    schema = "score double, n_passages int, key_passage int"
    return flat_map_rows(docs.select("doc_id", text_or_empty()), score_batch, schema)


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zero output layer, so every bag initially scores 0.5."""

    def random_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": random_normal(N_FEATURES, _ENCODING_WIDTH) / 4,
        "encoder_bias": np.zeros(_ENCODING_WIDTH),
        "content": random_normal(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "gate": random_normal(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "attention": random_normal(_ATTENTION_WIDTH),
        "output": np.zeros(_ENCODING_WIDTH),
        "output_bias": np.zeros(1),
    }


def _train(
    bags: RaggedArray, labels: np.ndarray, passage_words: int, rng: np.random.Generator
) -> AttentionModel:
    """Train the model with AdamW and a learning rate that decays linearly to zero."""
    weights = init_weights(rng)
    if not len(bags):
        return AttentionModel(
            passage_words, np.zeros(N_FEATURES), np.ones(N_FEATURES), weights
        )
    first_passages = bags.values[bags.offsets[:-1]].astype(float)
    scale = np.maximum(first_passages.std(axis=0), _MIN_FEATURE_SCALE)
    model = AttentionModel(passage_words, first_passages.mean(axis=0), scale, weights)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, (bag_idx, progress) in enumerate(
        _sample_minibatches(bags.lengths, rng), start=1
    ):
        passage_idx = ragged_arange(bags.lengths[bag_idx])
        passages = bags.values[
            bags.offsets[bag_idx][passage_idx.owners] + passage_idx.values
        ]
        gradients = model.evaluate(
            RaggedArray(passages, passage_idx.offsets)
        ).gradients(labels[bag_idx])
        learning_rate = _LEARNING_RATE * (1 - progress)
        for name, gradient in gradients.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            gradient_rms = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
            update = first_moments[name] / (1 - 0.9**step) / gradient_rms
            weights[name] -= learning_rate * (update + _WEIGHT_DECAY * weights[name])
    return model


def _sample_minibatches(
    n_passages: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the bag indices of each minibatch and the fraction of training completed."""
    n_seen = 0
    for step in range(_TRAINING_STEPS):
        if n_seen >= _TRAINING_PASSAGES:
            return
        bag_idx = rng.choice(
            len(n_passages), min(_BAGS_PER_STEP, len(n_passages)), replace=False
        )
        bag_idx = bag_idx[
            lengths_to_offsets(n_passages[bag_idx])[:-1] < _PASSAGES_PER_STEP
        ]
        yield bag_idx, max(step / _TRAINING_STEPS, n_seen / _TRAINING_PASSAGES)
        n_seen += n_passages[bag_idx].sum()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
