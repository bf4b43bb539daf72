import random
from collections import Counter

from depotflow.llm.queries import deduplicated_passages, read_documents
from depotflow.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    brute_force_components,
    replace_random_words,
    split_lowercase_words,
    make_edge_case_documents,
    generate_text,
    get_shingles,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_query_plan


def brute_force_dedup(rows, min_words):
    """Deduplicate passages by comparing all paragraph pairs and indexing every word n-gram."""
    ranks = [2**63 if row[0] is None else row[0] for row in rows]
    occurrences = []
    for n, row in enumerate(rows):
        words = split_lowercase_words(row[1])
        for pos in range(len(words) - min_words + 1):
            occurrences.append((tuple(words[pos : pos + min_words]), n, pos, min_words))
    paragraphs = []
    for n, row in enumerate(rows):
        pos = 0
        for line in (row[1] or "").split("\n"):
            n_words = len(words_of(line))
            if n_words >= min_words:
                paragraphs.append((get_shingles(line, 5), n, pos, n_words))
            pos += n_words
    roots = brute_force_components([paragraph[0] for paragraph in paragraphs])
    occurrences += [
        (root, *paragraph[1:]) for root, paragraph in zip(roots, paragraphs)
    ]

    first_rank = {}
    removed_by_row = [set() for _ in rows]
    for content, n, pos, n_words in sorted(
        occurrences, key=lambda occurrence: ranks[occurrence[1]]
    ):
        if first_rank.setdefault(content, ranks[n]) < ranks[n]:
            removed_by_row[n].update(range(pos, pos + n_words))
    return Counter(
        (
            row[0],
            tuple(
                word
                for pos, word in enumerate(words_of(row[1]))
                if pos not in removed_positions
            ),
        )
        for row, removed_positions in zip(rows, removed_by_row)
    )


def test_passage_removal_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)
    shared_words = generate_text(1, 400).split()

    def make_fragment():
        start = rng.randrange(380)
        excerpt = " ".join(shared_words[start : start + rng.randint(8, 40)])
        near_duplicate = replace_random_words(
            generate_text(2, 120), rng.random(), rng.randint(1, 3)
        )
        unique_text = generate_text(rng.random(), 9)
        repetitive_text = "la " * rng.randint(8, 30)
        return rng.choice(
            [excerpt, near_duplicate, unique_text, repetitive_text]
        ) + rng.choice([" ", "\n", " \n\n"])

    texts = ["".join(make_fragment() for _ in range(4)) for _ in range(90)]
    rows = [
        *enumerate(texts + texts[:5]),
        (None, texts[7]),
        *make_edge_case_documents(),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    actual = remove_repeated_passages(docs, min_words=12).collect()
    assert Counter(
        (r.doc_id, tuple(words_of(r.text))) for r in actual
    ) == brute_force_dedup(rows, 12)
    for row in actual:
        if row.doc_id in range(90):
            removed_positions = {
                pos for start, end in row.removed_spans for pos in range(start, end)
            }
            remaining_chars = (
                char
                for pos, char in enumerate(texts[row.doc_id])
                if pos not in removed_positions
            )
            assert row.text == "".join(remaining_chars)
            assert row.n_chars_removed == len(removed_positions)


def test_removes_exact_and_near_duplicate_passages_from_later_documents_only(spark):
    passage = generate_text(1, 50)
    paragraph = generate_text(2, 95)
    short_passage = generate_text(3, 49)
    near_duplicate = " ".join(
        [*paragraph.split()[:47], "changed", *paragraph.split()[48:]]
    )
    repeated_lines = f"{generate_text(4, 60)}\n{generate_text(4, 60)}"
    before_and_after = {
        1: (f"{passage}\n{paragraph}\n{short_passage}",) * 2,
        2: (
            f"{generate_text(5, 30)} intro {passage} outro.",
            f"{generate_text(5, 30)} intro outro.",
        ),
        3: (f"Title\n{near_duplicate}\nEnd", "Title\nEnd"),
        4: (f"Near miss {short_passage} here",) * 2,
        5: (
            "Wrapped " + passage.replace(" ", "\n", 30) + "\nnext line",
            "Wrapped\nnext line",
        ),
        6: (repeated_lines, repeated_lines),
        7: (None, None),
        8: ("", ""),
    }
    rows = [(n, before, -1, "extra") for n, (before, _) in before_and_after.items()]
    schema = "doc_id bigint, text string, n_chars bigint, removed_spans string"
    deduplicated_df = drop_repeated_passages(
        table(spark, [*rows, (9, f" {paragraph}\n", -1)], schema)
    )
    assert sorted(deduplicated_df.collect()) == [
        (n, after, -1 if after == before else len(after), "extra")
        for n, (before, after) in before_and_after.items()
    ]


def test_removes_cross_document_duplicate_ngrams_on_sample_data(spark, sample_dir):
    def hash_ngrams(text):
        words = split_lowercase_words(text)
        return {hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)}

    original_texts = {
        row.doc_id: row.text for row in read_documents(spark, sample_dir).collect()
    }
    actual = sorted(deduplicated_passages(spark, sample_dir).collect())
    assert [row.doc_id for row in actual] == sorted(original_texts)
    seen_ngrams, seen_shingles = set(), set()
    for row in actual:
        text = original_texts[row.doc_id]
        assert not hash_ngrams(row.text) & hash_ngrams(text) & seen_ngrams
        assert row.text == text or get_shingles(text, 5) & seen_shingles
        seen_ngrams |= hash_ngrams(text)
        seen_shingles |= get_shingles(text, 5)


def test_dropping_emptied_documents_evaluates_udf_only_once(spark):
    passage = generate_text(1, 60)
    deduplicated_df = drop_repeated_passages(
        table(spark, [(1, passage, "a"), (2, passage, "a")])
    )
    assert get_query_plan(deduplicated_df).count("+- ArrowEvalPython") == 1
    assert [row.doc_id for row in deduplicated_df.collect()] == [1]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).isEmpty()
