"""Detect licence notices in texts using a positional inverted index of rare words.

For each notice, the index stores the words with the highest inverse document frequency (IDF) across
notices, with their positions. Only those words are looked up. Hits that imply roughly the same
start position for the same notice are combined, and a notice matches if its key phrases appear
there verbatim. The texts are processed with built-in DataFrame functions only.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_or,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    expr,
    from_json,
    getbit,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from barsmith.llm.license_notices import LICENSE_NOTICES, LicenseNotice
from barsmith.llm.text import sanitize_text
from barsmith.workspace import materialize

NUM_RARE_WORDS = 12

# English stop words. They can be rare among the notices, but appear in nearly every text.
_STOP_WORDS = frozenset(
    "a an and any are as at be by for from has have if in into is it no not of on or that the this "
    "to was with".split()
)

# Every ASCII character except digits and lower-case letters is a word separator.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_SCHEMA = """array<struct<
    word: string, notice: int, label: string, is_base: boolean, place: int, bit: bigint,
    phrase: array<string>, lead: int, required: bigint, weights: array<double>>>"""


def scan_licenses(
    documents: DataFrame,
    base_phrases: Mapping[str, str] | None = None,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    min_score: float = 0.4,
    slop: int = 8,
) -> DataFrame:
    """Scan the full `text` of every row for `notices` and for literal `base_phrases`.

    `base_phrases` maps phrases to labels. Words are runs of digits, letters and non-ASCII
    characters, and A-Z is lower-cased. The words of a notice may shift by up to `slop` positions
    relative to each other. Returns one row per input row, with `doc_id` and:

    - `n_words`: the word count.
    - `n_base`: the number of base phrase matches.
    - `first_word`, `last_word`: the first and last zero-based start of those matches, or null.
    - `base_labels`: the labels of the matched base phrases, sorted and comma-separated.
    - `labels`: the labels of the matched base phrases and notices, in the same format.
    - `score`: the highest fraction of indexed IDF weight found for any matched notice, or 0. A
      notice must reach `min_score`, and a base phrase scores 1.

    A null text is treated as empty and has no labels. Duplicate rows are preserved, ids may be
    null, other columns are ignored, and empty input returns an empty DataFrame. Only hits are
    shuffled, never texts.
    """
    base_notices = [
        LicenseNotice(label, f"[{phrase}]")
        for phrase, label in (base_phrases or {}).items()
    ]
    postings = _build_inverted_index(base_notices, notices)
    context_radius = (
        max((len(posting["phrase"]) for posting in postings), default=1) - 1
    )
    rare_words = sorted({posting["word"] for posting in postings})
    doc_contexts = materialize(
        _extract_rare_word_contexts(documents, rare_words, context_radius),
        "licence-words",
    )

    # The index size depends only on the notices, so it is small enough to broadcast.
    index = documents.sparkSession.range(1).select(
        inline(from_json(lit(json.dumps(postings)), _POSTINGS_SCHEMA))
    )
    hits = doc_contexts.select("row", inline("hits")).join(broadcast(index), "word")
    phrase_start = least("position", lit(context_radius)) - col("lead") + 1
    candidate_phrase = when(
        phrase_start > 0, F.slice("context", phrase_start, size("phrase"))
    )
    hits = hits.filter(candidate_phrase == col("phrase")).withColumn(
        "start", expr("position - place")
    )

    slop_window = (
        Window.partitionBy("row", "notice").orderBy("start").rangeBetween(0, slop)
    )
    aligned = hits.withColumn("found", bit_or("bit").over(slop_window))
    matches = aligned.filter("found & required = required").withColumn(
        "score", _weighted_match_score()
    )
    base_start = when(col("is_base"), col("start").cast("long"))
    summaries = (
        matches.filter(col("is_base") | (col("score") >= min_score))
        .groupBy("row")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _concat_distinct_labels(when(col("is_base"), col("label"))).alias(
                "base_labels"
            ),
            _concat_distinct_labels(col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    results = doc_contexts.drop("hits").join(summaries, "row", "left").drop("row")
    return results.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _extract_rare_word_contexts(
    documents: DataFrame, rare_words: list[str], radius: int
) -> DataFrame:
    """Assign row ids and extract each row's rare words with `radius` words of context per side."""
    lowered = translate(sanitize_text(), string.ascii_uppercase, string.ascii_lowercase)
    # Padding both ends with a separator makes the first and last tokens empty, and no others.
    tokens = split(concat(lit(" "), lowered, lit(" ")), _SEPARATOR_PATTERN)
    tokenized = documents.select("doc_id", tokens.alias("parts"))

    def build_hit(pos: Column) -> Column:
        context = F.slice("parts", greatest(pos - radius, lit(1)) + 1, 2 * radius + 1)
        word = col("parts")[pos]
        return struct(
            (pos - 1).alias("position"), word.alias("word"), context.alias("context")
        )

    positions = sequence(lit(0), size("parts") - 1)
    rare_positions = F.filter(positions, lambda pos: col("parts")[pos].isin(rare_words))
    return tokenized.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        (size("parts") - 2).cast("long").alias("n_words"),
        transform(rare_positions, build_hit).alias("hits"),
    )


def _weighted_match_score() -> Column:
    def sum_weights(weights: Column) -> Column:
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    matched_weights = transform(
        "weights", lambda weight, bit: weight * getbit("found", bit)
    )
    return sum_weights(matched_weights) / sum_weights(col("weights"))


def _concat_distinct_labels(label: Column) -> Column:
    return array_join(sort_array(collect_set(label)), ",")


def _build_inverted_index(
    base_notices: Sequence[LicenseNotice], notices: Sequence[LicenseNotice]
) -> list[dict]:
    """Build postings for the rarer half of each notice's words and each key phrase's rarest word.

    A hit counts only if the posting's `phrase`, starting `lead` words earlier, also matches.
    """
    all_notices = [*base_notices, *notices]
    parsed = [_parse_notice(notice) for notice in all_notices]
    doc_freq = Counter(word for words, _ in parsed for word in set(words))
    postings = []
    for notice_id, (notice, (words, phrases)) in enumerate(zip(all_notices, parsed)):
        sort_keys = [
            (word in _STOP_WORDS, doc_freq[word], -len(word)) for word in words
        ]
        by_rarity = sorted(range(len(words)), key=sort_keys.__getitem__)
        spans = {
            next(pos for pos in by_rarity if pos in span): span for span in phrases
        }
        if notice_id >= len(base_notices):
            for pos in by_rarity[: min(NUM_RARE_WORDS, (len(words) + 1) // 2)]:
                if words[pos] not in _STOP_WORDS:
                    spans.setdefault(pos, range(pos, pos + 1))
        weights = [
            math.log(1 + len(all_notices) / doc_freq[words[pos]]) for pos in spans
        ]
        postings += [
            {
                "word": words[pos],
                "notice": notice_id,
                "label": notice.label,
                "is_base": notice_id < len(base_notices),
                "place": pos,
                "bit": 1 << bit,
                "phrase": words[span.start : span.stop],
                "lead": pos - span.start,
                "required": (1 << len(phrases)) - 1,
                "weights": weights,
            }
            for bit, (pos, span) in enumerate(spans.items())
        ]
    return postings


def _parse_notice(notice: LicenseNotice) -> tuple[list[str], list[range]]:
    """Return a notice's words and the index ranges of its key phrases."""
    words, phrases = [], []
    lowered = notice.text.encode().lower().decode()
    for i, segment in enumerate(re.split(r"[\[\]]", lowered)):
        segment_words = [word for word in re.split(_SEPARATOR_PATTERN, segment) if word]
        if i % 2 and segment_words:
            phrases.append(range(len(words), len(words) + len(segment_words)))
        words += segment_words
    if not 0 < len(phrases) < 64 - NUM_RARE_WORDS:
        raise ValueError(
            f"{notice.label}: a notice needs 1 to {63 - NUM_RARE_WORDS} key phrases"
        )
    return words, phrases
