import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from depotflow.llm.arrays import RaggedArray
from depotflow.llm.passage_features import N_FEATURES, extract_passage_features
from depotflow.llm.quality_classifier import (
    Evaluation,
    fit_classifier,
    init_weights,
    score_quality,
)
from depotflow.llm.queries import classifier_scores, read_table
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def make_passage_bag(doc_id):
    """Return a 12-passage text and its corrupted passage index (None for even IDs, left clean)."""
    passages = [generate_text(100 * doc_id + n, 16) for n in range(12)]
    corrupted_index = None
    if doc_id % 2:
        corrupted_index = random.Random(doc_id).randrange(12)
        passages[corrupted_index] = passages[corrupted_index].replace(" ", "$$ ")
    return " ".join(passages), corrupted_index


@pytest.fixture(scope="module")
def model(spark):
    docs = table(spark, [(n, make_passage_bag(n)[0]) for n in range(200)])
    labels = table(spark, [(n, 1 - n % 2) for n in range(200)], LABELS_SCHEMA)
    return fit_classifier(docs, labels, passage_words=16)


def test_classifies_unseen_documents_and_attends_to_corrupted_passage(spark, model):
    scored = score_quality(
        table(spark, [(n, make_passage_bag(n)[0]) for n in range(200, 300)]), model
    ).collect()
    assert all((row.score > 0.5) == (row.doc_id % 2 == 0) for row in scored)
    assert {row.n_passages for row in scored} == {12}
    assert (
        sum(row.key_passage == make_passage_bag(row.doc_id)[1] for row in scored) >= 48
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in init_weights(rng).items()
    }
    bags = RaggedArray(rng.normal(0, 0.3, (7, N_FEATURES)), np.array([0, 1, 4, 7]))
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        scores = Evaluation({**weights, name: weights[name] + delta}, bags).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in Evaluation(weights, bags).gradients(labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=1e-14
        )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a", "a b c d a b c d", None, " ", generate_text(1, 150), "a b c d", ""]
    batch_features = extract_passage_features(pa.array(texts), 64)
    for n, text in enumerate(texts):
        single_features = extract_passage_features(pa.array([text], pa.string()), 64)
        assert np.array_equal(batch_features[n], single_features[0])


def test_scores_edge_case_documents(spark, model):
    rows = make_edge_case_documents()
    scored = score_quality(
        with_conflicting_columns(table(spark, rows)), model
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert by_id[900].score == by_id[901].score
    assert by_id[906].n_passages == 60_000 // 16
    assert score_quality(table(spark, []), model).isEmpty()


def test_fit_handles_edge_case_labels_and_respects_max_passages(spark):
    docs = with_conflicting_columns(table(spark, make_edge_case_documents()))
    edge_case_labels = [
        (900, 0),
        (908, 1),
        (908, 0),
        (909, 1),
        (None, 1),
        (903, None),
        (12345, 1),
    ]
    model_without_long_doc = fit_classifier(
        docs, table(spark, edge_case_labels, LABELS_SCHEMA)
    )
    capped_model = fit_classifier(
        docs,
        table(spark, [*edge_case_labels, (906, 0)], LABELS_SCHEMA),
        max_passages=100,
    )
    assert np.array_equal(
        capped_model.weights["encoder"], model_without_long_doc.weights["encoder"]
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = table(spark, [(1, "some text"), (2, None)])
    scored_df = score_quality(
        docs, fit_classifier(docs, table(spark, [], LABELS_SCHEMA))
    )
    assert {row.score for row in scored_df.collect()} == {0.5}


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    held_out_df = classifier_scores(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95
