from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from barsmith.llm.queries import get_tokenizer_path
from barsmith.llm.token_counts import (
    PieceCounter,
    UnigramVocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, junk, prose, table


def build_reference_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    max_score = max(vocabulary.scores.values())
    reserved = [
        (piece, max_score)
        for piece in ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    ]
    pieces = [*reserved, *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    steps = [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    tokenizer.normalizer = normalizers.Sequence(steps)
    return tokenizer


@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -13.0]),
        min_size=1,
        max_size=14,
    ),
    st.booleans(),
    st.lists(st.text("aab é▁😀\n", max_size=25), min_size=1, max_size=6),
)
@settings(deadline=None, max_examples=300)
def test_ties_and_unknown_tokens_match_reference_tokenizer(
    scores, byte_fallback, texts
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    tokenizer = build_reference_tokenizer(vocabulary)
    expected = [len(tokenizer.encode(text)) for text in texts]
    assert PieceCounter(vocabulary).count(pa.array(texts)).tolist() == expected


def test_tie_break_prefers_longest_final_piece():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert PieceCounter(UnigramVocabulary(scores)).count(
        pa.array(["abc"])
    ).tolist() == [3]


def test_counts_tokens_in_edge_case_rows_with_full_vocabulary(spark):
    rng = random.Random(10)
    vocabulary = read_vocabulary(get_tokenizer_path("piece_bpe_32k.model"))
    texts = EDGE_CASE_TEXTS * 2 + [
        prose(rng, 60_000),
        junk(rng, 200),
        "  indented    code\t;",
    ]
    rows = [(None, text, "old") for text in texts]
    df = table(spark, rows, "doc_id long, text string, n_tokens string")
    counts_df = count_tokens(df, vocabulary)
    tokenizer = build_reference_tokenizer(vocabulary)
    expected = [(None, text, len(tokenizer.encode(text or ""))) for text in texts]
    assert list(map(tuple, counts_df.collect())) == expected
    assert count_tokens(make_documents(spark, []), vocabulary).collect() == []


def test_reads_vocabulary_from_saved_unigram_tokenizer(tmp_path):
    vocabulary = UnigramVocabulary({"▁a": -1.5, "b": -2.0}, byte_fallback=True)
    build_reference_tokenizer(vocabulary).save(str(tmp_path / "unigram.json"))
    assert read_vocabulary(str(tmp_path / "unigram.json")) == vocabulary
