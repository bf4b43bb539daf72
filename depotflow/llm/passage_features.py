"""Passage-level character, word and repetition features for the quality classifier."""

import string

import numpy as np
import pyarrow as pa

from depotflow.llm.arrays import (
    RaggedArray,
    ragged_arange,
    split_words,
    splitmix64_finalize,
    lengths_to_offsets,
    rolling_hashes,
    to_utf8_bytes,
)

# Byte classes for the character histogram. Control characters form an additional class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
    *(char.encode() for char in string.punctuation),
]
_CLASS_OF_BYTE = np.array(
    [
        sum(n for n, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class)
        for byte in range(256)
    ]
)

_N_WORD_LENGTH_BINS = 16
_N_WORD_BUCKETS = 64
_PHRASE_WORDS = 4

# Whether a word repeats the previous word, recurs in its passage, or starts a repeated n-gram.
_N_REPETITION_FEATURES = 3

N_FEATURES = (
    len(_BYTE_CLASSES)
    + 1
    + _N_WORD_LENGTH_BINS
    + _N_WORD_BUCKETS
    + _N_REPETITION_FEATURES
    + 1
)


def extract_passage_features(texts: pa.Array, passage_words: int) -> RaggedArray:
    """Return one feature vector per passage, grouped by text.

    Each text is split evenly into one or more passages of at most `passage_words` words.
    """
    text_bytes = to_utf8_bytes(texts)
    words = split_words(text_bytes)
    n_words = words.hashes.lengths
    passage_idx = ragged_arange(np.maximum(-(-n_words // passage_words), 1))
    text_idx = passage_idx.owners
    word_offsets = words.hashes.offsets[text_idx] + (
        passage_idx.values * n_words[text_idx] // passage_idx.lengths[text_idx]
    )
    byte_offsets = np.append(words.starts, 0)[word_offsets]
    byte_offsets[passage_idx.offsets[:-1]] = text_bytes.offsets[:-1]
    hashes = RaggedArray(
        words.hashes.values, np.append(word_offsets, len(words.starts))
    )
    byte_classes = RaggedArray(
        _CLASS_OF_BYTE[text_bytes.values],
        np.append(byte_offsets, len(text_bytes.values)),
    )
    length_bins = np.minimum(words.ends - words.starts, _N_WORD_LENGTH_BINS) - 1
    hash_buckets = (hashes.values % _N_WORD_BUCKETS).view(np.int64)

    ngrams = rolling_hashes(words.hashes, _PHRASE_WORDS, keep_short=False)
    ngram_starts = (
        ragged_arange(ngrams.lengths).values
        + lengths_to_offsets(n_words)[ngrams.owners]
    )
    repetition_flags = np.zeros((_N_REPETITION_FEATURES, len(hashes.values)))
    repetition_flags[0, 1:] = (np.diff(hashes.values) == 0) & (
        np.diff(hashes.owners) == 0
    )
    repetition_flags[1] = _is_duplicate_in_row(hashes)
    repetition_flags[2, ngram_starts] = _is_duplicate_in_row(ngrams)

    features = [
        _normalized_histograms(byte_classes, len(_BYTE_CLASSES) + 1),
        _normalized_histograms(
            RaggedArray(length_bins, hashes.offsets), _N_WORD_LENGTH_BINS
        ),
        _normalized_histograms(
            RaggedArray(hash_buckets, hashes.offsets), _N_WORD_BUCKETS
        ),
        *(
            hashes.sums(flags) / np.maximum(hashes.lengths, 1)
            for flags in repetition_flags
        ),
        hashes.lengths / passage_words,
    ]
    # Take the square root so that letter frequencies do not dominate rare punctuation.
    return RaggedArray(np.sqrt(np.column_stack(features)), passage_idx.offsets)


def _normalized_histograms(rows: RaggedArray, n_bins: int) -> np.ndarray:
    """Return the relative frequencies of the values 0, 1, ..., n_bins - 1 in each row."""
    counts = np.bincount(
        rows.owners * n_bins + rows.values, minlength=len(rows) * n_bins
    )
    return counts.reshape(-1, n_bins) / np.maximum(rows.lengths, 1)[:, None]


def _is_duplicate_in_row(rows: RaggedArray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once in their row."""
    salted_hashes = rows.values + splitmix64_finalize(rows.owners)
    _, inverse, counts = np.unique(
        salted_hashes, return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1
