from __future__ import annotations

import random
import re

import pytest

from barsmith.llm import license_scan
from barsmith.llm.license_notices import LICENSE_NOTICES
from barsmith.llm.license_scan import scan_licenses
from barsmith.llm.queries import LICENSE_PHRASES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    ascii_lower,
    prose,
    table,
)


def plain_scan(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_results_match_naive_scan(spark):
    rng = random.Random(8)
    parts = [
        *LICENSE_PHRASES,
        "CC-BY_NC",
        "cc by",
        "MIT",
        "Under\nTHE",
        "license",
        "mİt",
        "é",
        "2",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(200)]
    texts += EDGE_CASE_TEXTS + [prose(rng, 50_000) + " cc by nc", "cc by nc " * 3000]
    rows = collect_sorted_by_id(
        scan_licenses(make_documents(spark, texts), LICENSE_PHRASES)
    )
    assert [tuple(row[1:6]) for row in rows] == list(map(plain_scan, texts))
    for row in rows:
        assert not row.n_base or set(row.base_labels.split(",")) <= set(
            row.labels.split(",")
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_each_notice_matches_only_its_own_label(spark):
    rng = random.Random(9)
    texts = [
        f"{prose(rng, 20)} {notice.text} {prose(rng, 20)}" for notice in LICENSE_NOTICES
    ]
    rows = collect_sorted_by_id(scan_licenses(make_documents(spark, texts)))
    assert [row.labels for row in rows] == [notice.label for notice in LICENSE_NOTICES]
    assert [row.score for row in rows] == pytest.approx([1] * len(LICENSE_NOTICES))


def test_edits_lower_score_and_key_phrases_are_required(spark):
    prefix = "Redistribution and use in source and binary forms"
    suffix = "are permitted provided"
    texts = [
        f"{prefix} of this little program, changed or not, {suffix}",
        f"{prefix}, with or without modification, are forbidden provided that the conditions",
        f"{prefix} {'and so on ' * 30} {suffix}",
    ]
    edited, missing_phrase, distant_phrases = collect_sorted_by_id(
        scan_licenses(make_documents(spark, texts))
    )
    assert edited.labels == "bsd" and 0.4 <= edited.score < 1
    assert (missing_phrase.labels, distant_phrases.labels) == ("", "")


def test_inverted_index_excludes_common_words():
    indexed_words = {
        posting["word"]
        for posting in license_scan._build_inverted_index([], LICENSE_NOTICES)
    }
    assert not indexed_words & set(
        "it was in the house and that is for a friend to be with".split()
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "cc by nc", 0, 0), (1, "cc by nc", 0, 0), (None, None, 0, 0)]
    df = table(spark, rows, "doc_id long, text string, row int, labels int")
    expected_match = (1, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0)
    actual = list(map(tuple, collect_sorted_by_id(scan_licenses(df, LICENSE_PHRASES))))
    assert actual == [
        expected_match,
        expected_match,
        (None, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
