import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from depotflow.llm import clustering
from depotflow.llm.components import find_connected_components
from depotflow.llm.minhash import VALUE_TYPE, Banding, JaccardCriterion
from depotflow.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
    find_neighbour_pairs,
)
from depotflow.llm.queries import near_duplicate_classes, read_documents
from depotflow.session import Steps
from tests.llm.corpus import (
    brute_force_components,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    get_shingles,
    table,
    with_conflicting_columns,
)


def make_near_duplicate_corpus():
    """Build exact duplicates, a large cluster near the threshold, a chain, and unrelated texts."""
    texts = [generate_text(1, 90)] * 30 + [
        replace_random_words(generate_text(2, 150), n, 1 + n % 12) for n in range(150)
    ]
    chain_words = generate_text(3, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    texts += [generate_text(100 + n, 60) for n in range(40)]
    random.Random(1).shuffle(texts)
    return [(n, text, "a") for n, text in enumerate(texts)]


def expected_rows(rows, width):
    shingle_sets = [get_shingles(row[1], width) for row in rows]
    roots = brute_force_components(shingle_sets)
    min_id_by_root = {}
    for row, root in sorted(
        zip(rows, roots), key=lambda pair: (pair[0][0] is None, pair[0][0])
    ):
        min_id_by_root.setdefault(root, row[0])
    return Counter(
        (row[0], len(shingles), min_id_by_root[root], row[0] == min_id_by_root[root])
        for row, shingles, root in zip(rows, shingle_sets, roots)
    )


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_brute_force(spark, as_if_large, width):
    rows = (
        make_near_duplicate_corpus()
        + make_edge_case_documents()
        + [(None, generate_text(1, 90), None)]
    )
    docs = with_conflicting_columns(table(spark, rows))
    actual = near_duplicate_components(
        docs, JaccardCriterion(shingle_words=width)
    ).collect()
    assert Counter(map(tuple, actual)) == expected_rows(rows, width)


def test_components_match_brute_force_on_sample_data(spark, sample_dir):
    expected = expected_rows(read_documents(spark, sample_dir).collect(), 2)
    assert (
        Counter(map(tuple, near_duplicate_classes(spark, sample_dir).collect()))
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e"), (2, "A B C D"), (3, "k l m n"), (4, "k l m")]
    actual = near_duplicate_components(
        table(spark, rows), JaccardCriterion(shingle_words=1)
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_keeps_exactly_one_row_per_component(spark):
    null_id_duplicates = [
        (None, generate_text(7, 99)),
        (None, replace_random_words(generate_text(7, 99), 1, 1)),
        (None, generate_text(908, 70)),
    ]
    docs = with_conflicting_columns(
        table(spark, make_edge_case_documents() + null_id_duplicates)
    )
    deduplicated = drop_near_duplicates(docs).collect()
    expected = [900, 901, 902, 903, 905, 906, 907, 908, 909, 909, -5, None, None, None]
    assert Counter(row.doc_id for row in deduplicated) == Counter(expected)
    assert set(deduplicated) <= set(docs.collect())


def test_large_bucket_is_clustered_in_blocks_without_candidate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "BLOCK_TEXTS", 40)
    texts = sorted({text for _, text, _ in make_near_duplicate_corpus()})
    texts_df = table(
        spark, [(b"%d" % n, t) for n, t in enumerate(texts)], "key binary, text string"
    )
    members_df = texts_df.selectExpr(
        "0L as bucket", f"{len(texts)} as bucket_size", "key"
    )
    empty_pairs_df = table(spark, [], "src binary, dst binary")
    with Steps() as steps:
        component_by_key = dict(
            clustering.cluster_similar_texts(
                members_df, empty_pairs_df, texts_df, JaccardCriterion(), steps
            ).collect()
        )
    components = [component_by_key.get(b"%d" % n, n) for n in range(len(texts))]
    roots = brute_force_components([get_shingles(text, 5) for text in texts])
    assert [components.index(component) for component in components] == roots


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original = generate_text(1, 200)
    outlier_counts = []
    block_links = clustering._block_links
    rows = [
        (n, replace_random_words(original, n, (4, 9)[n % 2])) for n in range(1, 3000)
    ]

    def spy_block_links(candidates_df, *args):
        counts_df = candidates_df.filter("component != main").groupBy("main").count()
        outlier_counts.extend(n_outliers for _, n_outliers in counts_df.collect())
        return block_links(candidates_df, *args)

    monkeypatch.setattr(clustering, "_block_links", spy_block_links)
    components_df = near_duplicate_components(table(spark, [(0, original), *rows]))
    original_shingles = get_shingles(original, 5)
    shingles_by_id = {doc_id: get_shingles(text, 5) for doc_id, text in rows}
    similar_ids = {
        doc_id
        for doc_id, shingles in shingles_by_id.items()
        if len(shingles & original_shingles) >= 0.8 * len(shingles | original_shingles)
    }
    assert {
        row.doc_id for row in components_df.filter("not kept").collect()
    } == similar_ids
    assert len(similar_ids) > 1400 and max(outlier_counts) < 50


@pytest.mark.parametrize("task_links", [40, 10_000])
def test_components_are_independent_of_per_task_edge_limit(spark, task_links):
    chains = [(n, n + 1) for n in range(200) if n % 50 != 49]
    edges = chains + [(1000, n) for n in range(1001, 1049)]
    edges_df = table(
        spark, [(b"%d" % a, b"%d" % b) for a, b in edges], "src binary, dst binary"
    )
    with Steps() as steps:
        actual = find_connected_components(edges_df, steps, task_links).collect()
    assert len(actual) == 249
    assert len({component for _, component in actual}) == 5
    assert len({(int(key) // 50, component) for key, component in actual}) == 5


def test_neighbour_search_depth_adapts_to_density():
    sparse = [(1, 1, 1), (1, 2, 2), (1, 3, 3)]
    dense = [(2, 1, 1), (2, 1, 2), (2, 1, 3), (2, 2, 1), (2, 2, 2), (2, 3, 1)]
    left, right = find_neighbour_pairs(np.array([*sparse, *dense, (3, 3, 1)]))
    sparse_pairs = {(0, 1), (0, 2), (1, 2)}
    adjacent_pairs = {(n, n + 1) for n in range(3, 8)}
    assert set(zip(left, right)) == sparse_pairs | adjacent_pairs | {(3, 5)}


def test_minhash_match_rate_approximates_jaccard_similarity():
    criterion = JaccardCriterion(shingle_words=1)
    banding = Banding(n_bands=30, width=5)
    texts = [
        " ".join(f"w{n}x{k}" for k in range(s, s + 90))
        for n in range(300)
        for s in (0, 10)
    ]
    signature_bytes = b"".join(
        banding.signatures(criterion.shingles(pa.array(texts))).to_pylist()
    )
    signatures = np.frombuffer(signature_bytes, VALUE_TYPE).reshape(300, 2, 30, 5)
    matches = signatures[:, 0] == signatures[:, 1]
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.all(axis=2).mean() == pytest.approx(0.8**5, abs=0.02)
    assert matches.all(axis=2).any(axis=1).all()


def test_banding_is_tuned_to_target_recall():
    assert Banding.tuned(JaccardCriterion(), 0.999, 64) == Banding(n_bands=14, width=4)
    assert Banding.tuned(JaccardCriterion(), 0.99999, 160) == Banding(
        n_bands=29, width=5
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(JaccardCriterion(percent=10), 0.999, 8)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(table(spark, [])).isEmpty()
