"""Test the operators on the sample tables with production settings."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from barsmith.llm import queries
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters
from tests.support import get_physical_plan, sample_dir


def read_sample_table(name: str, scale: str = "sf0.01") -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir(scale)}/{name}.parquet")


def run(query, spark, scale: str = "sf0.01") -> pd.DataFrame:
    return query(spark, sample_dir(scale)).toArrow().to_pandas()


def test_nearest_neighbours_meet_recall_target(spark):
    embeddings = read_sample_table("embeddings", "sf0.1").sort_values("vec_id")
    ids, vectors = embeddings.vec_id.to_numpy(), np.stack(embeddings.embedding).astype(
        float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (ids[query_idx], ids[neighbour_idx])
        for query_idx in np.flatnonzero(ids % 50 == 0)
        for neighbour_idx in np.argsort(-(vectors @ vectors[query_idx]))[1:6]
    }
    actual = run(queries.multi_index_neighbours, spark, "sf0.1")
    assert len(actual) == len(expected)
    assert len(expected & set(zip(actual.query_id, actual.vec_id))) >= 0.9 * len(
        expected
    )


def test_jaccard_join_matches_brute_force(spark):
    texts = (
        read_sample_table("documents", "sf0.001").sort_values("doc_id").text.tolist()
    )
    actual = run(queries.shingle_jaccard_join, spark, "sf0.001")
    assert sorted(
        actual.itertuples(index=False, name=None)
    ) == brute_force_jaccard_clusters(texts, 4, 85)


def test_classifier_is_accurate_on_held_out_labels(spark):
    scored = run(queries.quality_classifier, spark)
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(read_sample_table("labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_quality_rules_agree_with_labels(spark):
    scored = (
        run(queries.quality_rules, spark)
        .merge(read_sample_table("labels"))
        .query("n_words >= 50")
    )
    assert (scored.kept == scored.quality.astype(bool)).mean() >= 0.99


def test_language_model_beats_baseline_on_held_out_documents(spark):
    held_out = run(queries.language_model_scores, spark).query("held_out")
    assert held_out.score.sum() > held_out.base_score.sum()


def test_source_mixing_allocates_full_word_budget(spark):
    mixed = run(queries.source_curriculum, spark).merge(read_sample_table("documents"))
    source_stats = mixed.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(mixed["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_packing_is_near_optimal_and_preserves_all_tokens(spark):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    texts = read_sample_table("documents", "sf0.001").set_index("doc_id").text
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = run(queries.packed_sequences, spark, "sf0.001")
    assert pieces.length.sum() == sum(map(len, token_ids.values()))
    assert (
        pieces.sequence_id.nunique()
        <= 1.02 * pieces.length.sum() / queries.SEQUENCE_TOKENS
    )
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.url_verdicts, "pages"),
        (queries.license_labels, "documents"),
        (queries.unigram_token_counts, "documents"),
    ],
)
def test_returns_one_result_per_input_row(spark, query, name):
    assert sorted(run(query, spark).iloc[:, 0]) == sorted(
        read_sample_table(name).iloc[:, 0]
    )


@pytest.mark.parametrize("query", [queries.source_curriculum, queries.license_labels])
def test_query_runs_entirely_in_jvm(spark, monkeypatch, query):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(query(spark, sample_dir("sf0.001"))))
    assert len(plans) > 1 and not re.search("Python|Pandas|Arrow|RDD", "".join(plans))
