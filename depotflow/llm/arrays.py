"""NumPy helpers for processing text within a task: byte views, word splitting and rolling hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The base of the rolling hash, and its inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

# The mask at index n keeps the first n bytes of a little-endian 64-bit integer.
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, an array aligned with `values`, by row. Empty rows sum to 0."""
        is_nonempty = self.lengths > 0
        nonempty_sums = np.add.reduceat(weights, self.offsets[:-1][is_nonempty])
        sums = np.zeros(len(self), nonempty_sums.dtype)
        sums[is_nonempty] = nonempty_sums
        return sums

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class WordSpans:
    """Word hashes for a batch of texts, with start and end offsets into the concatenated bytes."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(lengths: np.ndarray) -> RaggedArray:
    """Build a ragged array with the row 0, 1, ..., n - 1 for each length n."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths), offsets
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def to_binary(rows: RaggedArray) -> pa.Array:
    """Convert each row to a single Arrow binary value."""
    offsets = rows.offsets.astype(np.int64) * rows.values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(rows.values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(text_bytes: RaggedArray) -> WordSpans:
    """Split UTF-8 texts on whitespace and hash each word, ignoring ASCII case."""
    is_word_byte = ~is_whitespace(text_bytes.values)
    is_boundary = np.ones(len(is_word_byte) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_bytes.offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    is_uppercase = (text_bytes.values >= ord("A")) & (text_bytes.values <= ord("Z"))
    hashes = _hash_spans(
        text_bytes.values + is_uppercase * np.uint8(32), starts, ends - starts
    )
    return WordSpans(
        RaggedArray(hashes, np.searchsorted(starts, text_bytes.offsets)), starts, ends
    )


def rolling_hashes(
    rows: RaggedArray, window_size: int, keep_short: bool = True
) -> RaggedArray:
    """Compute a Rabin-Karp hash for every sliding window of `window_size` values in each row.

    A row shorter than the window yields one hash of all its values if `keep_short` is set, and
    none otherwise. Empty rows never yield a hash.
    """
    n_values = len(rows.values)
    prefix_sums = np.zeros(n_values + window_size, np.uint64)
    np.cumsum(
        rows.values * _powers(_HASH_BASE, n_values), out=prefix_sums[1 : n_values + 1]
    )
    hashes = prefix_sums[window_size:] - prefix_sums[:n_values]
    window_counts = np.maximum(rows.lengths - window_size + 1, 0)
    if keep_short:
        short_rows = np.flatnonzero((window_counts == 0) & (rows.lengths > 0))
        hashes[rows.offsets[short_rows]] = (
            prefix_sums[rows.offsets[short_rows + 1]]
            - prefix_sums[rows.offsets[short_rows]]
        )
        window_counts[short_rows] = 1
    hashes *= _powers(_HASH_BASE_INVERSE, n_values)
    return RaggedArray(
        splitmix64_finalize(hashes[_prefix_mask(rows, window_counts)]),
        lengths_to_offsets(window_counts),
    )


def sliding_argmin(hashes: RaggedArray, window_size: int) -> RaggedArray:
    """Return the index into `hashes.values` of the minimum of every sliding window in each row.

    Ties resolve to the rightmost hash. A non-empty row shorter than `window_size` is one window.
    """
    # The low bits store the distance to the window's right edge as a tie-breaker.
    distance_mask = np.uint64(2 ** window_size.bit_length() - 1)
    minima = keys = hashes.values & ~distance_mask
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step] + np.uint64(step), minima[step:])
        current_size += step
    min_indices = np.arange(window_size - 1, len(keys) + window_size - 1)
    min_indices[: len(minima)] -= (minima & distance_mask).view(np.int64)
    window_counts = np.maximum(hashes.lengths - window_size + 1, 0)
    for row in np.flatnonzero((window_counts == 0) & (hashes.lengths > 0)):
        start, end = hashes.offsets[row : row + 2]
        min_indices[start], window_counts[row] = (
            end - 1 - np.argmin(keys[start:end][::-1]),
            1,
        )
    return RaggedArray(
        min_indices[_prefix_mask(hashes, window_counts)],
        lengths_to_offsets(window_counts),
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _prefix_mask(rows: RaggedArray, counts: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first `counts[i]` values of each row i."""
    run_lengths = np.column_stack([counts, rows.lengths - counts]).ravel()
    return np.repeat(np.tile([True, False], len(rows)), run_lengths)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return splitmix64_finalize(
            splitmix64_finalize(blocks) + remaining_bytes.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = ragged_arange((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[extra_blocks.owners]
    block_offsets = 8 * (extra_blocks.values + 1)
    hashes[long_spans] += extra_blocks.sums(
        hash_blocks(
            starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
        )
    )
    return hashes
