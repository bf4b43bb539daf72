import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from depotflow.llm.arrays import (
    RaggedArray,
    split_words,
    lengths_to_offsets,
    rolling_hashes,
    to_utf8_bytes,
    sliding_argmin,
)
from tests.llm.corpus import split_lowercase_words, words_of

TEXTS = st.lists(st.none() | st.text("aAbZ é\x00\t\n\x1c ", max_size=40), max_size=6)
ROWS = st.lists(st.lists(st.integers(1, 3), max_size=14), max_size=5)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def make_ragged_array(rows, shift=0):
    values = np.array([value << shift for row in rows for value in row], np.uint64)
    return RaggedArray(values, lengths_to_offsets([len(row) for row in rows]))


def assert_one_to_one(values, hashes):
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_split_words_matches_regex_on_sliced_array(texts):
    encoded = to_utf8_bytes(pa.array(["before", *texts], pa.string())[1:])
    words = split_words(encoded)
    actual = [
        bytes(encoded.values[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in words_of(text)]
    assert words.hashes.lengths.tolist() == [len(words_of(text)) for text in texts]
    assert_one_to_one(
        [word for text in texts for word in split_lowercase_words(text)],
        words.hashes.values,
    )


def test_long_words_differing_at_any_position_have_distinct_hashes():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    assert len(set(split_words(to_utf8_bytes(pa.array(words))).hashes.values)) == len(
        words
    )


@HYPOTHESIS_SETTINGS
@given(ROWS, st.integers(1, 5), st.booleans())
def test_rolling_hashes_match_only_for_equal_ngrams(rows, width, keep_short):
    ngrams = [
        [tuple(row[i : i + width]) for i in range(len(row) - width + 1)]
        or [tuple(row)] * bool(row and keep_short)
        for row in rows
    ]
    hashes = rolling_hashes(make_ragged_array(rows), width, keep_short)
    assert hashes.lengths.tolist() == [len(row) for row in ngrams]
    assert_one_to_one([ngram for row in ngrams for ngram in row], hashes.values)


@HYPOTHESIS_SETTINGS
@given(ROWS, st.integers(1, 9))
def test_sliding_argmin_selects_rightmost_minimum(rows, width):
    hashes = make_ragged_array(rows, shift=32)
    min_indices = sliding_argmin(hashes, width)
    for i, row in enumerate(rows):
        starts = range(max(len(row) - width + 1, bool(row)))
        windows = [range(start, min(start + width, len(row))) for start in starts]
        expected = [min(reversed(window), key=row.__getitem__) for window in windows]
        assert (min_indices[i] - hashes.offsets[i]).tolist() == expected
