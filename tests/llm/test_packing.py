import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depotflow.llm.packing import assemble_sequences, pack_documents, pack_pieces
from depotflow.llm.packing_plan import plan_packing
from depotflow.llm.queries import packed_pieces, read_documents
from depotflow.llm.tokenizing import default_tokenizer_path, build_broadcast_encoder
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def count_sequences(placements, capacity):
    """Assert (sequence, offset, length) triples fill sequences 0..n-1 without gaps; return n."""
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence] and offset + length <= capacity
        end_offsets[sequence] += length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return len(end_offsets)


def count_planned_sequences(counts, capacity, n_groups=512, small_share=0.25):
    placements = {}
    for length, rank, n_pieces, sequence, per_sequence, offset in plan_packing(
        counts, capacity, n_groups, small_share
    ):
        for n in range(n_pieces):
            placements[length, rank + n] = (
                sequence + n // per_sequence,
                offset + n % per_sequence * length,
                length,
            )
    assert placements.keys() == {
        (length, n) for length, count in counts.items() for n in range(count)
    }
    return count_sequences(placements.values(), capacity)


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 20))
def test_plan_assigns_each_piece_exactly_once(counts, n_groups):
    n_sequences = count_planned_sequences(counts, 60, n_groups)
    assert n_sequences * 60 >= sum(length * count for length, count in counts.items())


def test_configuration_packing_is_optimal_where_best_fit_is_not():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_planned_sequences(counts, 100, n_groups=5, small_share=0.2) == 900
    assert count_planned_sequences(counts, 100, small_share=1) == 1100


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**9 // length for length in range(1, 2049)}
    plan = plan_packing(counts, 2048, 256, 0.3)
    n_sequences = max(
        row.first_sequence + row.n_pieces // row.per_sequence for row in plan
    )
    assert len(plan) < 20_000
    assert n_sequences * 2048 < 1.005 * sum(
        length * count for length, count in counts.items()
    )


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_packing({11: 1}, 10, 4, 0.25)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_broadcast_encoder_matches_reference_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    encode = build_broadcast_encoder(spark, path)
    fragments = st.text(max_size=8) | st.sampled_from(
        ["<|endoftext|>", "'s", "  ", "\n", " " * 5000]
    )

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(st.lists(fragments).map("".join))
    def assert_token_ids_match(text):
        (token_ids,) = encode(pa.array([text]))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_token_ids_match()


def test_tokenizes_long_run_of_mixed_whitespace(spark):
    text = "\xa0 " * 600_000 + "x"
    path = default_tokenizer_path()
    (token_ids,) = build_broadcast_encoder(spark, path)(pa.array([text]))
    assert token_ids.tolist() == Tokenizer.from_file(path).encode(text).ids


def test_document_tokens_round_trip_through_packed_sequences(spark, as_if_large):
    boundary_rows = [(800 + n, " a" * n) for n in (62, 63, 64, 127)]
    rows = (
        [(n, generate_text(n, n % 40)) for n in range(200)]
        + boundary_rows
        + make_edge_case_documents()
    )
    packed_df = pack_documents(
        with_conflicting_columns(table(spark, rows)), capacity=64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    count_sequences([(row.sequence_id, row.offset, row.length) for row in pieces], 64)
    unpacked_pieces = Counter(
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in pieces
    )
    assert unpacked_pieces == Counter(expected_pieces(rows, 64))


def test_packing_preserves_extra_columns(spark):
    schema = "doc_id bigint, piece int, length bigint, rank string, offset string"
    packed_df = pack_pieces(
        table(spark, [(None, 0, 4, "mine", "old")] * 3, schema), capacity=8
    )
    assert sorted(row[3:] for row in packed_df.collect()) == [
        ("mine", 0, 0),
        ("mine", 0, 4),
        ("mine", 1, 0),
    ]


def test_packing_is_near_optimal_on_sample_data(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(read_documents(spark, sample_dir).collect(), 2048)
    assert {row[:5] for row in pieces} == {
        (*row[:4], zlib.crc32(row[4])) for row in expected
    }
    n_sequences = count_sequences(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 2048
    )
    assert n_sequences < 1.005 * sum(row.length for row in pieces) / 2048


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(table(spark, [])).isEmpty()
