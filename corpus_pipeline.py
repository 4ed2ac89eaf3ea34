"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the input table folder. Both
quality models are trained on that folder's labelled documents, since filtered input would contain
too few negative examples. Run with `spark-submit corpus_pipeline.py TABLES OUTPUT`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from barsmith.llm.curriculum import (
    expand_to_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
)
from barsmith.llm.jaccard_join import keep_one_per_group
from barsmith.llm.numbering import with_file_order
from barsmith.llm.packing import pack_pieces
from barsmith.llm.quality_network import classify_quality, fit_byte_network
from barsmith.llm.quality_rules import apply_quality_rules, fit_ngram_regression
from barsmith.llm.queries import (
    SCHEDULES,
    SEQUENCE_TOKENIZER,
    SEQUENCE_TOKENS,
    read_corpus_table,
    read_quality_labels,
    get_tokenizer_path,
)
from barsmith.llm.text import (
    restore_passthrough_columns,
    word_count,
    alias_passthrough_columns,
)
from barsmith.llm.token_pieces import tokenize_into_pieces
from barsmith.session import build_session
from barsmith.workspace import materialize


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or rejected by the n-gram model."""
    labels = read_quality_labels(spark, sf_dir)
    model = fit_ngram_regression(read_corpus_table(spark, sf_dir), labels)
    return restore_passthrough_columns(
        apply_quality_rules(alias_passthrough_columns(docs, "text"), model).filter(
            "kept"
        ),
        docs,
        "text",
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the byte-level classifier. Null text is treated as empty."""
    labels = read_quality_labels(spark, sf_dir)
    network = fit_byte_network(read_corpus_table(spark, sf_dir), labels)
    accepted_df = classify_quality(
        alias_passthrough_columns(docs, "text"), network
    ).filter("predicted = 1")
    return restore_passthrough_columns(accepted_df, docs, "text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return keep_one_per_group(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled 0 to 3 times to match the source mix."""
    input_cols = ("doc_id", "source", "text")
    plan = plan_curriculum(
        alias_passthrough_columns(docs, *input_cols),
        assign_schedules_round_robin(docs, SCHEDULES),
        word_count(),
    )
    return restore_passthrough_columns(
        expand_to_training_order(plan), docs, *input_cols
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its checksum and sequence position.

    Sequence ids follow the order in which the rows were written, which is the training order. A
    repeated document is packed once per occurrence, and null text becomes a single EOS token.
    """
    positioned_df = with_file_order(docs.select("doc_id", "text"), "place")
    tokenizer_path = get_tokenizer_path(SEQUENCE_TOKENIZER)
    pieces = tokenize_into_pieces(
        positioned_df, tokenizer_path, SEQUENCE_TOKENS, keep=["doc_id", "place"]
    )
    packed_df = pack_pieces(pieces, SEQUENCE_TOKENS, order_by="place")
    return packed_df.drop("place").withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_rule_breakers),
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each result in the shared folder.

    Every stage except the last preserves all input columns, regardless of their names. All stages
    return an empty result for empty input.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
