from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from depotflow.llm.mixing import (
    cyclic_weights,
    mix_sources,
    weights_by_source,
    plan_mix,
)
from depotflow.llm.queries import source_mix
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import with_settings

WEIGHTS = cyclic_weights([5, 2, 1])
SOURCES = ["hot", "hot", "hot", "a", "b", "～", "\U0001f600", None]
ROWS = [(n, generate_text(n, n % 37), SOURCES[n % 8]) for n in range(400)]


def compute_exact_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * per_weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return sizes, targets | {
                name: weight * per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


@pytest.mark.parametrize(
    "rows", [ROWS, ROWS + make_edge_case_documents()], ids=["even", "odd"]
)
def test_each_source_is_within_one_document_of_target(spark, as_if_large, rows):
    sizes, targets = compute_exact_targets(rows)
    plan = plan_mix(with_conflicting_columns(table(spark, rows)), WEIGHTS).collect()
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        (doc_id, len(words_of(text)), source) for doc_id, text, source in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        target = float(targets[source])
        expected_copies = target / sizes[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            abs(row.copies - expected_copies) < 1 and row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        sampled_words = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_words - target) < max(row.size for row in source_rows)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = table(spark, ROWS)
    baseline = sorted(plan_mix(docs, WEIGHTS).collect())
    with with_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(plan_mix(docs.repartition(5), WEIGHTS).collect()) == baseline
    assert sorted(plan_mix(docs, WEIGHTS, seed=1).collect()) != baseline


def test_mix_resamples_by_source_weight_without_modifying_rows(spark):
    rows = [
        (n, "two words", source) for n, source in enumerate(["x", "y", "z", None] * 10)
    ]
    docs = with_conflicting_columns(table(spark, rows))
    mixed = mix_sources(docs, weights_by_source({"x": 5, "y": 1, None: 2})).collect()
    assert Counter(row.source for row in mixed) == {"x": 25, "y": 5, None: 10}
    assert set(mixed) <= set(docs.collect())


def test_blank_or_empty_corpus_samples_nothing(spark):
    plan = plan_mix(table(spark, [(1, None, "a"), (2, " ", None)]), WEIGHTS).collect()
    assert [(row.target, row.copies) for row in plan] == [(0, 0), (0, 0)]
    assert plan_mix(table(spark, []), WEIGHTS).isEmpty()


def test_mix_size_approximates_corpus_size_on_sample_data(spark, sample_dir):
    mix_size, corpus_size = (
        source_mix(spark, sample_dir).selectExpr("sum(taken)", "sum(size)").first()
    )
    assert mix_size == pytest.approx(corpus_size, rel=0.03)
