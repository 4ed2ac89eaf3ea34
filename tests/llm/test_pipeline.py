from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from barsmith.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, make_labelled_texts, prose, table

SCHEMA = "doc_id long, text string, source string, kept int, score int, position int"
TEXTS, LABELS = make_labelled_texts(160)
CLEAN_DOC_IDS = {doc_id for doc_id, label in enumerate(LABELS) if label}
LONG = 999


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    extra_texts = [TEXTS[1], TEXTS[2] + " one more", junk(rng, 100)]
    texts = [
        *enumerate(TEXTS + extra_texts + EDGE_CASE_TEXTS),
        (3, TEXTS[3]),
        (LONG, prose(rng, 2500)),
    ]
    rows = [
        (doc_id, text, ["a", "b", "b", "b", None][doc_id % 5], 1, 2, None)
        for doc_id, text in texts
    ]
    path = tmp_path_factory.mktemp("corpus")
    table(spark, rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels_df = table(spark, list(enumerate(LABELS)), "doc_id long, quality int")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    id_counts = {}
    input_rows = set(input_df.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert (
            docs_df.dtypes == input_df.dtypes and set(docs_df.collect()) <= input_rows
        )
        id_counts[name] = Counter(row.doc_id for row in docs_df.collect())

    assert id_counts["quality_rules"] == Counter([*CLEAN_DOC_IDS, 3, 160, 161, LONG])
    assert id_counts["quality_classifier"] == id_counts["quality_rules"]
    assert id_counts["near_duplicates"] == Counter([*CLEAN_DOC_IDS, LONG])
    assert id_counts["source_mixing"].keys() < id_counts["near_duplicates"].keys()
    assert max(id_counts["source_mixing"].values()) == 3
    first_pieces_df = corpus_pipeline.pack_documents(spark, docs_df, folder).filter(
        "piece = 0"
    )
    assert (
        Counter(row.doc_id for row in first_pieces_df.collect())
        == id_counts["source_mixing"]
    )


@pytest.mark.parametrize("stored", [True, False])
def test_packing_preserves_input_order(spark, folder, stored):
    rng = random.Random(13)
    # Each text fills more than half a sequence, and later texts produce larger files.
    rows = [(doc_id, prose(rng, 20 * doc_id) + " a" * 1100) for doc_id in range(12)]
    docs_df = table(spark, rows, "doc_id long, text string").repartitionByRange(
        6, "doc_id"
    )
    docs_df = docs_df.sortWithinPartitions("doc_id")
    docs_df = materialize(docs_df, "in-order") if stored else docs_df
    packed_df = corpus_pipeline.pack_documents(spark, docs_df, folder)
    assert [row.doc_id for row in packed_df.orderBy("sequence_id").collect()] == list(
        range(12)
    )


def test_classifier_stage_alone_drops_low_quality_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 160")
    filtered_df = corpus_pipeline.drop_low_quality(spark, docs_df, folder)
    assert {row.doc_id for row in filtered_df.collect()} == CLEAN_DOC_IDS


def test_pipeline_handles_empty_tables(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
