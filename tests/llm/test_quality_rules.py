import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from depotflow.llm.columns import text_or_empty
from depotflow.llm.quality_rules import (
    LabelingRule,
    fit_label_model,
    apply_quality_rules,
    keep_good_documents,
    compute_text_metrics,
)
from depotflow.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_query_plan

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    tokens = ["a ", "a ", "a ", "b ", "\n", "\r\n", "#é "]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 90))) for _ in range(150)]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    verdicts_df = apply_quality_rules(with_conflicting_columns(table(spark, rows)))
    actual = Counter(
        map(tuple, verdicts_df.select("doc_id", *BASE_METRIC_COLUMNS).collect())
    )
    assert actual == Counter((row[0], *expected_base_metrics(row[1])) for row in rows)
    assert verdicts_df.where("kept is null or base_failed and kept").isEmpty()


def test_base_rules_pass_at_exact_thresholds(spark):
    def make_repetitive_text(n_unique_words):
        phrase = " ".join(f"p{n}" for n in range(15))
        return " ".join([phrase, *(f"w{n}" for n in range(n_unique_words)), phrase])

    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        make_repetitive_text(69),
        make_repetitive_text(70),
    ]
    verdicts = (
        apply_quality_rules(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.base_failed for row in verdicts] == [True, False, True, False]


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.55, "e": 0.55}

    def simulate_votes(label):
        signs = (
            label if rng.random() < accuracy else -label
            for accuracy in accuracies.values()
        )
        return [sign * (rng.random() < 0.8) for sign in signs]

    rows = [simulate_votes(1 if rng.random() < 0.7 else -1) for _ in range(20_000)]
    rules = [
        LabelingRule(name, bad=f"{name} < 0", good=f"{name} > 0") for name in accuracies
    ]
    metrics_df = table(spark, rows, "a int, b int, c int, d int, e int")
    model = fit_label_model(metrics_df.withColumn("n_words", lit(100)), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.posterior_of([1, 0, 0, -1, -1]) > 0.9
    assert model.posterior_of([-1, 0, 0, 1, 1]) < 0.5


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    clean = [generate_text(n, 80) for n in range(60)]
    with_repeated_lines = [generate_text(60, 120) + "\nand so on" * 3]
    low_quality = [
        generate_text(n, 80).replace(" ", separator)
        for n in range(8)
        for separator in ("### ", "!! ", "| ")
    ]
    docs = with_conflicting_columns(
        table(spark, enumerate(clean + with_repeated_lines + low_quality))
    )
    filtered_df = keep_good_documents(docs)
    assert sorted(filtered_df.collect()) == sorted(docs.where("doc_id <= 60").collect())
    assert filtered_df.columns == docs.columns
    assert -1 in apply_quality_rules(docs).where("doc_id = 60").first().votes


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = table(spark, [(n, generate_text(n, 25 + n)) for n in range(200)])
    assert keep_good_documents(docs).count() == 200


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir).where("not base_failed")
    labelled_df = verdicts_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.15


def test_metrics_avoid_shuffle_and_plans_have_no_python_udfs(spark):
    docs = spark.range(50).selectExpr(
        "id as doc_id", "repeat('word ', int(id)) as text"
    )
    metrics_df = docs.select(compute_text_metrics(text_or_empty()))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(metrics_df))
    assert not re.search(
        "Python|Arrow|Pandas", get_query_plan(keep_good_documents(docs))
    )
    assert metrics_df.agg(F.sum("n_words")).first()[0] == 1225


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(table(spark, [])).isEmpty()
