from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm.jaccard_join import jaccard_join, keep_one_per_group
from barsmith.llm.set_tiles import build_tile, link_tiles, iter_intersection_sizes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    ascii_lower,
    prose,
    table,
    split_words,
)


def brute_force_jaccard_clusters(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    component_ids, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                min_id, max_id = sorted((component_ids[i], component_ids[j]))
                component_ids = [
                    min_id if cid == max_id else cid for cid in component_ids
                ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, degrees)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = split_words(text)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = split_words(
            prose(rng, rng.randint(0, 2))
        )
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate a corpus for near-duplicate detection.

    Includes exact duplicates, a large near-duplicate cluster, a chain of incremental edits,
    texts with a common prefix, and texts with a two-word vocabulary.
    """
    rng = random.Random(2)
    base_text = prose(rng, 150)
    common_prefix = prose(rng, 60)
    edit_chain = [prose(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_text, rng.choice([0, 1, 1, 2, 4, 6]))
        for _ in range(120)
    ]
    texts += [f"{common_prefix} {prose(rng, rng.randint(1, 30))}" for _ in range(50)]
    texts += [" ".join(rng.choices("aB", k=rng.randint(1, 70))) for _ in range(120)]
    texts += (
        edit_chain
        + EDGE_CASE_TEXTS * 2
        + [prose(rng, 30_000)] * 2
        + [prose(rng, 80) for _ in range(20)]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "limits"),
    [(4, 85, {"tile_shingles": 60_000, "block_bytes": 20_000}), (5, 80, {})],
)
def test_join_matches_brute_force(spark, width, percent, limits):
    texts = make_near_duplicate_corpus()
    result_df = jaccard_join(make_documents(spark, texts), width, percent, **limits)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert list(
        map(tuple, collect_sorted_by_id(result_df))
    ) == brute_force_jaccard_clusters(texts, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"w{n}" for n in range(*span)) for span in [(0, 20), (0, 17), (4, 20)]
    ]
    rows = collect_sorted_by_id(
        jaccard_join(make_documents(spark, texts), width=1, percent=85)
    )
    assert [row.component_id for row in rows] == [0, 0, 2]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents(spark, [])).count() == 0


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b", "x"),
        (3, "a b", "x"),
        (5, "A  B", "y"),
        (7, None, "z"),
        (None, "c", "n"),
    ]
    deduplicated_df = keep_one_per_group(
        table(spark, rows, "doc_id long, text string, component_id string")
    )
    assert list(map(tuple, collect_sorted_by_id(deduplicated_df))) == [
        (3, "a b", "x"),
        (7, None, "z"),
        (None, "c", "n"),
    ]


def build_tile_from_sets(sets: list[set[int]]):
    sizes = np.array([len(members) for members in sets])
    elements = np.array([element for members in sets for element in members])
    return build_tile(sizes, np.ones_like(sizes), elements, sizes)


SETS_STRATEGY = st.lists(
    st.sets(st.integers(-5, 8), min_size=1), min_size=1, max_size=8
)


@given(SETS_STRATEGY, SETS_STRATEGY)
@settings(deadline=None)
def test_intersection_sizes_match_brute_force(left, right):
    actual = [
        sizes.tolist()
        for sizes in iter_intersection_sizes(
            build_tile_from_sets(left), build_tile_from_sets(right)
        )
    ]
    assert actual == [[len(a & b) for b in right] for a in left]


def test_clique_returns_degrees_and_spanning_edges_instead_of_all_pairs():
    tile = build_tile_from_sets([{*range(100), 1000 + index} for index in range(200)])
    links = link_tiles(tile, tile, 80)
    assert links.left_counts.tolist() == [199] * 200
    assert len(links.edges) < 400
