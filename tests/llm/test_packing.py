from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsmith.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from barsmith.llm.queries import get_tokenizer_path
from barsmith.llm.token_pieces import TokenEncoder, tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, table

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000aZ1.'é日😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, TokenEncoder(tokenizer.to_str())


def validate_sequence_lengths(rows, capacity: int) -> list[int]:
    """Check that sequences have no gaps or overflow, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@settings(deadline=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, lengths = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_best_fit_selects_fullest_bin_with_capacity():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 5])


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(11)
    texts = (
        [prose(rng, rng.randint(1, 40)) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + [prose(rng, 5000)]
    )
    texts += [" a" * count for count in (62, 63, 64, 127, 128)]
    path = get_tokenizer_path("byte_bpe_50k.json")
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents(spark, texts), path, 64), 64, 100, 2
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = sorted(packed_df.collect())
    restored = defaultdict(list)
    validate_sequence_lengths(rows, 64)
    for row in rows:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    tokenizer = Tokenizer.from_file(path)
    assert list(restored.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]


def test_merges_underfilled_bins_across_groups(spark):
    pieces_df = table(spark, [(1 + i % 7,) for i in range(640)], "length long")
    lengths = validate_sequence_lengths(
        pack_pieces(pieces_df, 100, group_pieces=64, fan_in=2).collect(), 100
    )
    assert len(lengths) <= math.ceil(sum(lengths) / 100) + 1


def test_packing_respects_order_by(spark):
    rows = [(5, -i) for i in range(200)]
    packed_df = pack_pieces(
        table(spark, rows, "length long, due int"), 10, 20, order_by="due"
    )
    sorted_rows = packed_df.orderBy("sequence_id", "offset").collect()
    assert [row.due for row in sorted_rows] == list(range(-199, 1))
    assert validate_sequence_lengths(sorted_rows, 10) == [10] * 100


def test_pieces_over_half_capacity_get_separate_sequences(spark):
    packed_df = pack_pieces(
        table(spark, [(6,)] * 200, "length long"), 10, group_pieces=50
    )
    assert validate_sequence_lengths(packed_df.collect(), 10) == [6] * 200


def test_handles_invalid_lengths_and_column_name_collisions(spark):
    rows = [(length, "mine", "old") for length in [None, 0, 11, 5, 5]]
    packed_rows = pack_pieces(
        table(spark, rows, "length int, key string, offset string"), 10
    ).collect()
    placements = {(row.length, row.offset) for row in packed_rows}
    assert placements == {(None, None), (0, None), (11, None), (5, 0), (5, 5)}
    assert {row.key for row in packed_rows} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_into_pieces(
        make_documents(spark, []), get_tokenizer_path("byte_bpe_50k.json")
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []
