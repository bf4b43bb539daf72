"""Weakly supervised quality filtering using only built-in Spark functions.

Each labeling rule votes good, votes bad, or abstains. No labels are needed: expectation-maximisation
(EM) uses the agreement between rules across the corpus to estimate how each one behaves on good and
bad documents (Dawid and Skene, 1979). Documents are then classified by their posterior probability
of being good, so a single unreliable rule cannot reject a document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    exp,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from depotflow.llm.columns import (
    WORD_PATTERN,
    digest,
    let,
    dedup_priority,
    row_struct,
    text_or_empty,
)
from depotflow.llm.sieve import split_by_candidate_keys
from depotflow.operators.hot_keys import HotKeys
from depotflow.session import Steps, materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard limits: a document that is too short or too repetitive fails regardless of the rule votes.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Fitting collects one row per vote pattern to the driver, so this caps it at 3**12 rows.
MAX_RULES = 12

# Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and be have in is of that the to with "
    "das den der die ein ist mit nicht und von zu "
    "de des du est et la le les que un une "
    "con del el en las los para por se una y"
).split()

# Prior rule accuracy, and the strength of that prior as a pseudo-count of documents per class.
_PRIOR_ACCURACY = 0.8
_PRIOR_DOCUMENTS = 10
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes `BAD` if `bad` is true, else `GOOD` if `good` is true, else `ABSTAIN`.

    Both are SQL predicates on the columns of `compute_text_metrics`. Null is treated as false.
    """

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabelingRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"
    ),
    LabelingRule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    LabelingRule(
        "plain_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    LabelingRule(
        "stop_words",
        bad="n_words >= 50 and n_stop_words < 0.02 * n_words",
        good="n_stop_words > 0.08 * n_words",
    ),
    LabelingRule("capitals", bad="n_capitals > 0.5 * n_letters"),
    LabelingRule(
        "word_length", bad="word_chars not between 3 * n_words and 10 * n_words"
    ),
    LabelingRule("vocabulary", bad="n_distinct_words < 2 * sqrt(n_words)"),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_words", bad="n_repeat_words > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior P(good) and, for each rule, P(vote | class) keyed by (class, vote)."""

    rules: Sequence[LabelingRule]
    good_share: float
    chances: Sequence[Mapping[tuple[int, int], float]]

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        class_priors = {GOOD: self.good_share, BAD: 1 - self.good_share}
        return {
            rule.name: sum(
                prior * vote_probs[label, label]
                for label, prior in class_priors.items()
            )
            / sum(
                prior * (1 - vote_probs[label, ABSTAIN])
                for label, prior in class_priors.items()
            )
            for rule, vote_probs in zip(self.rules, self.chances)
        }

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given its text metrics."""
        log_odds = lit(_logit(self.good_share))
        for rule, vote_probs in zip(self.rules, self.chances):
            weights = [
                _vote_log_odds(vote_probs, vote) for vote in (BAD, ABSTAIN, GOOD)
            ]
            log_odds += get(lit(weights), rule.vote() - BAD)
        return 1 / (1 + exp(-log_odds))

    def posterior_of(self, votes: Sequence[int]) -> float:
        """Compute `posterior` for a single vote pattern."""
        log_odds = _logit(self.good_share) + sum(
            map(_vote_log_odds, self.chances, votes)
        )
        return 1 / (1 + math.exp(-log_odds))


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, text metrics, `base_failed`, `kept`, `p_good` and `votes`.

    A document is kept if it passes the hard limits and `p_good` is at least `threshold`. Null or
    blank text has no words and fails. Metrics (see `compute_text_metrics`) cover the full text,
    without truncation. Null and duplicate ids are passed through, duplicate rows are each counted,
    other columns are ignored, and empty input produces empty output.
    """
    metrics_df = materialize(
        docs.select("doc_id", compute_text_metrics(text_or_empty()))
    )
    return _with_quality_decision(
        metrics_df, fit_label_model(metrics_df, rules), threshold
    )


def keep_good_documents(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, unchanged. Metrics are computed once per row."""
    keyed_df = docs.select(
        row_struct(),
        digest(text_or_empty()).alias("key"),
        dedup_priority(),
        text_or_empty(),
    )
    join_keys = ["key", "seniority"]
    with Steps() as steps:
        metrics_df = steps.store(
            keyed_df.select(*join_keys, compute_text_metrics(col("text")))
        )
        scored_df = _with_quality_decision(
            metrics_df, fit_label_model(metrics_df, rules), threshold
        )
        rejected_df = materialize(scored_df.filter("not kept").select(*join_keys))
        candidates_df, passed_df = split_by_candidate_keys(
            keyed_df, rejected_df, join_keys
        )
        false_positives_df = HotKeys(metrics_df, join_keys).join(
            candidates_df, rejected_df.distinct(), "anti"
        )
    return passed_df.unionByName(false_positives_df).select("row.*")


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Fit the label model with EM, using the document count for each vote pattern."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    patterns = (
        metrics_df.filter("n_words > 0").groupBy(_rule_votes(rules)).count().collect()
    )
    counts = {tuple(votes): count for votes, count in sorted(patterns)}
    odds_per_vote = _PRIOR_ACCURACY / (1 - _PRIOR_ACCURACY)
    p_good = {votes: 1 / (1 + odds_per_vote ** -sum(votes)) for votes in counts}
    for _ in range(_MAX_ITERATIONS):
        model = _run_m_step(rules, counts, p_good)
        prev_p_good, p_good = p_good, {
            votes: model.posterior_of(votes) for votes in counts
        }
        if all(
            abs(p_good[votes] - prev_p_good[votes]) < _TOLERANCE for votes in counts
        ):
            break
    return model


def compute_text_metrics(text: Column) -> Column:
    """Return a generator expression that expands to one column per text metric.

    - `n_words`, `n_distinct_words`, `n_stop_words`: word counts.
    - `n_symbols`, `n_letters`, `n_capitals`: character counts.
    - `word_chars`: total code points in all words.
    - `n_lines`: non-blank lines.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by 8-word windows that occur more than once.
    - `n_odd_words`: words ending in a symbol or in doubled `!` or `?`.
    """

    def build_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        word_chars = length(array_join(words, ""))
        n_non_lowercase = length(parts["not_lower"])
        n_non_letters = length(regexp_replace(parts["not_lower"], r"[\p{L}\p{M}]+", ""))
        n_uncased = length(regexp_replace(parts["not_lower"], r"\p{Lu}+", ""))
        metrics = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(parts["not_lower"], lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(
                _window_hashes(words), _count_words_in_repeated_windows
            ),
            "n_lines": size(lines),
            "n_letters": word_chars - n_non_letters,
            "n_capitals": n_non_lowercase - n_uncased,
            "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_distinct_words": size(array_distinct(words)),
            "n_odd_words": regexp_count(text, lit(r"[#*$%&|<>!?](?<![^!?][!?])(?!\S)")),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "").alias("not_lower"),
    )
    return inline(array(let(parts, build_metrics)))


def _window_hashes(words: Column) -> Column:
    def hash_windows(hashes: Column) -> Column:
        start_hashes = F.slice(
            hashes, 1, greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0))
        )
        return transform(
            start_hashes, lambda _, i: xxhash64(F.slice(hashes, i + 1, REPEAT_WINDOW))
        )

    return let(transform(words, lambda word: xxhash64(word)), hash_windows)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash = get(sorted_windows, i - 1)["hash"]
            next_hash = get(sorted_windows, i + 1)["hash"]
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda total, n: total + n
        )

    indexed_windows = transform(
        windows, lambda x, i: struct(x.alias("hash"), i.alias("start"))
    )
    n_covered = let(
        let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    # Skip the sort in the common case where a text has no duplicate windows.
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(n_covered)


def _rule_votes(rules: Sequence[LabelingRule]) -> Column:
    return array(*(rule.vote() for rule in rules))


def _with_quality_decision(
    metrics_df: DataFrame, model: LabelModel, threshold: float
) -> DataFrame:
    n_words = col("n_words")
    p_good = model.posterior()
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    is_kept = ~base_failed & (p_good >= threshold)
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": is_kept,
            "p_good": p_good,
            "votes": _rule_votes(model.rules),
        }
    )


def _run_m_step(
    rules: Sequence[LabelingRule],
    counts: Mapping[tuple, int],
    p_good: Mapping[tuple, float],
) -> LabelModel:
    """Re-estimate the model from expected vote counts per class, smoothed with prior pseudo-counts."""
    prior = {1: _PRIOR_ACCURACY / 2, 0: 1 / 2, -1: (1 - _PRIOR_ACCURACY) / 2}
    pseudo_counts = {
        (label, vote): _PRIOR_DOCUMENTS * prior[label * vote]
        for label in (GOOD, BAD)
        for vote in (GOOD, ABSTAIN, BAD)
    }
    counts_by_rule = [dict(pseudo_counts) for _ in rules]
    totals = {GOOD: _PRIOR_DOCUMENTS, BAD: _PRIOR_DOCUMENTS}
    for votes, count in counts.items():
        for label, posterior in ((GOOD, p_good[votes]), (BAD, 1 - p_good[votes])):
            totals[label] += count * posterior
            for vote_counts, vote in zip(counts_by_rule, votes):
                vote_counts[label, vote] += count * posterior
    vote_probs = [
        {key: n / totals[key[0]] for key, n in vote_counts.items()}
        for vote_counts in counts_by_rule
    ]
    return LabelModel(rules, totals[GOOD] / sum(totals.values()), vote_probs)


def _vote_log_odds(chance: Mapping[tuple[int, int], float], vote: int) -> float:
    """Return a vote's log-likelihood ratio (good vs. bad), or 0 if its sign contradicts the vote."""
    weight = math.log(chance[GOOD, vote] / chance[BAD, vote])
    return weight if weight * vote >= 0 else 0.0


def _logit(p: float) -> float:
    return math.log(p / (1 - p))
