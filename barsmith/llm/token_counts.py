"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text. A Viterbi pass then tracks only
the best score and that path's token count at each character, so no backtracking is needed. The
rules match the unigram model in the `tokenizers` library:

- Ties between paths are broken by the longest final piece.
- An out-of-vocabulary character is unknown, and scores 10 below the lowest-scoring piece.
- With byte fallback, unknown characters count as one token per UTF-8 byte. Otherwise, consecutive
  unknown characters count as a single token.
"""

from __future__ import annotations

import itertools
import json
import re
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from barsmith.llm.arrays import lengths_to_offsets, row_sums
from barsmith.llm.text import (
    to_code_points,
    slice_by_bytes,
    split_at_boundaries,
    to_utf8_bytes,
    with_text_metrics,
)

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_BATCH_BYTES = 16 << 20
_LATTICE_BYTES = 1 << 20
_UTF8_LIMITS = (0, 0x80, 0x800, 0x10000)


class UnigramVocabulary(NamedTuple):
    """Vocabulary pieces and their scores, with spaces represented by `SPACE_MARKER`."""

    scores: dict[str, float]
    byte_fallback: bool = False


def read_vocabulary(path: str) -> UnigramVocabulary:
    """Read pieces and scores from a SentencePiece `.model` or a unigram `tokenizers` JSON file.

    Control and byte pieces are excluded, and the file's normalizer is not applied. Non-unigram
    SentencePiece models are also read as unigram vocabularies; their own segmentation may differ.
    """
    if path.endswith(".json"):
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        model = tokenizer["model"]
        if model.get("type") != "Unigram":
            raise ValueError(f"{path} holds no unigram model")
        special_tokens = {
            token["content"] for token in tokenizer["added_tokens"] if token["special"]
        }
        scores = {
            piece: score
            for piece_id, (piece, score) in enumerate(model["vocab"])
            if piece_id != model["unk_id"] and piece not in special_tokens
            if not re.fullmatch("<0x[0-9A-F]{2}>", piece)
        }
        return UnigramVocabulary(scores, model.get("byte_fallback", False))
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    exclusion_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        i for i in range(len(model)) if not any(check(i) for check in exclusion_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in piece_ids
    }
    return UnigramVocabulary(scores, any(map(model.is_byte, range(len(model)))))


class PieceCounter:
    """Counts the pieces in the highest-scoring segmentation of each text."""

    def __init__(self, vocabulary: UnigramVocabulary):
        if not vocabulary.scores or "" in vocabulary.scores:
            raise ValueError("a vocabulary needs pieces, and none may be empty")
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(vocabulary.scores):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._scores = np.array(list(vocabulary.scores.values()), np.float64)
        self._lengths = np.array([len(piece) for piece in vocabulary.scores])
        self._unknown_score = self._scores.min() - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        # Words are independent unless a piece or a run of unknown characters can cross a boundary.
        self._by_words = SPACE_MARKER in vocabulary.scores and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocabulary.scores
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, segmenting each distinct word once if words are independent."""
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
        )
        data, lengths = to_utf8_bytes(prefixed)
        is_space = data == ord(" ")
        words = split_at_boundaries(
            data, lengths, is_space & ~np.roll(is_space, 1) & self._by_words
        )
        escaped = pc.replace_substring(words.vocabulary, " ", SPACE_MARKER)
        counts = np.concatenate(
            [self._solve(chunk) for chunk in slice_by_bytes(escaped, _LATTICE_BYTES)]
        )
        return row_sums(counts[words.ids], words.lengths) * (lengths > 1)

    def _solve(self, words: pa.Array) -> np.ndarray:
        """Run the Viterbi pass one character position at a time, vectorized across words."""
        code_points, lengths = to_code_points(words)
        matches = self._automaton.iter(code_points.tobytes().decode("utf-32-le"))
        # Matches are ordered by end position, then by descending length.
        ends, piece_ids = (
            np.fromiter(itertools.chain.from_iterable(matches), np.int64)
            .reshape(-1, 2)
            .T
        )
        spans = self._lengths[piece_ids]
        scores = self._scores[piece_ids]
        match_offsets = lengths_to_offsets(
            np.bincount(ends, minlength=len(code_points))
        )
        is_unknown = np.ones(len(code_points), bool)
        is_unknown[ends[spans == 1]] = False

        # Each word's lattice has a start node and one node after each character.
        best_scores = np.full(len(code_points) + len(lengths), -np.inf)
        counts = np.zeros(len(best_scores), np.int32)
        after_unknown = np.zeros(len(best_scores), bool)
        offsets = lengths_to_offsets(lengths)
        active_words = np.arange(len(lengths))
        last_nodes = offsets[1:] + active_words
        best_scores[offsets[:-1] + active_words] = 0.0
        for depth in range(1, lengths.max() + 1):
            active_words = active_words[lengths[active_words] >= depth]
            char_idx = offsets[active_words] + depth - 1
            nodes = char_idx + active_words + 1
            match_idx = match_offsets[char_idx]
            stop = match_offsets[char_idx + 1]
            while len(remaining := np.flatnonzero(match_idx < stop)):
                nodes = nodes[remaining]
                match_idx = match_idx[remaining]
                stop = stop[remaining]
                span = spans[match_idx]
                path_scores = best_scores[nodes - span] + scores[match_idx]
                improved = np.flatnonzero(
                    (span <= depth) & (path_scores > best_scores[nodes])
                )
                updated = nodes[improved]
                best_scores[updated], counts[updated] = (
                    path_scores[improved],
                    counts[updated - span[improved]] + 1,
                )
                match_idx += 1
            if len(unknown_idx := np.flatnonzero(is_unknown[char_idx])):
                nodes = char_idx[unknown_idx] + active_words[unknown_idx] + 1
                path_scores = best_scores[nodes - 1] + self._unknown_score
                if self._byte_fallback:
                    increments = np.searchsorted(
                        _UTF8_LIMITS, code_points[char_idx[unknown_idx]], "right"
                    )
                else:
                    increments = ~after_unknown[nodes - 1]
                improved = path_scores > best_scores[nodes]
                updated = nodes[improved]
                best_scores[updated], counts[updated] = (
                    path_scores[improved],
                    counts[updated - 1] + increments[improved],
                )
                after_unknown[updated] = True
        return counts[last_nodes]


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace `n_tokens`, the token count of each row's full `text`.

    A space is prepended to the text, as in SentencePiece. Null or empty text has zero tokens. Rows
    are processed without a shuffle; duplicates are preserved and empty input yields empty output.
    """
    counter = PieceCounter(vocabulary)
    return with_text_metrics(
        documents,
        "text",
        lambda texts: [counter.count(texts)],
        "n_tokens long",
        _BATCH_BYTES,
    )
