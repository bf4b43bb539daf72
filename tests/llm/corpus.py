"""Small synthetic test corpora and naive reference implementations."""

import random
import re
from itertools import combinations

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key size seniority version draw shard kept score length offset n_words spans cut training"
    " component_id votes sequence_id copies expected label fingerprint _salt _sieve_word"
).split()

_SYLLABLES = "ka lo mi ne ru sta ver ön çe ti bar do".split()
_FUNCTION_WORDS = "the of and to in is".split()


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' as {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed, n_words):
    """Generate random pseudo-words mixed with English function words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents():
    """Return rows with nulls in every column, blank and very long texts, duplicate rows and IDs."""
    return [
        (900, None, "a"),
        (901, "", "a"),
        (902, " \t\n\r", None),
        (903, "one", "b"),
        (904, "ONE", "b"),
        (905, "a b   É é \U0001f600 \x00 \x1c\x0bz\x0c\x85", "é"),
        (906, generate_text(906, 60_000), "b"),
        (907, "x" * 20_000, None),
        (908, generate_text(908, 70), "a"),
        (908, generate_text(908, 70), "a"),
        (909, generate_text(909, 70), "b"),
        (909, generate_text(910, 70), "b"),
        (None, generate_text(911, 70), "B"),
        (None, None, None),
        (-5, generate_text(912, 70), ""),
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def get_shingles(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_components(sets, threshold_percent=80):
    """Label each set with the lowest index in its connected component of Jaccard-similar sets."""
    roots = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        intersection_size = len(sets[i] & sets[j])
        union_size = len(sets[i]) + len(sets[j]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            low, high = sorted([roots[i], roots[j]])
            roots = [low if root == high else root for root in roots]
    return roots
