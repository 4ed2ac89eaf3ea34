"""Queries that run the corpus operators with production settings on Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, size

from barsmith.llm.curriculum import (
    SamplingSchedule,
    plan_curriculum,
    assign_schedules_round_robin,
)
from barsmith.llm.jaccard_join import jaccard_join
from barsmith.llm.language_model import score_with_corpus_model
from barsmith.llm.license_scan import scan_licenses
from barsmith.llm.multi_index import fit_multi_index, find_nearest_neighbours
from barsmith.llm.packing import pack_pieces
from barsmith.llm.quality_network import classify_quality, fit_byte_network
from barsmith.llm.quality_rules import apply_quality_rules, fit_ngram_regression
from barsmith.llm.text import word_count
from barsmith.llm.token_counts import count_tokens, read_vocabulary
from barsmith.llm.token_pieces import tokenize_into_pieces
from barsmith.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    fit_url_model,
    match_rules,
)
from barsmith.workspace import materialize

SEQUENCE_TOKENS = 2048
SEQUENCE_TOKENIZER = "byte_bpe_50k.json"

# High-weight sources decay over time, medium-weight ones are constant, and low-weight ones ramp up.
SCHEDULES = (
    SamplingSchedule(5, (3, 2, 1)),
    SamplingSchedule(2, (1, 1)),
    SamplingSchedule(1, (1, 2, 4)),
)

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", col("quality").alias("label"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def multi_index_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ID is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % 50 == 0)
    return find_nearest_neighbours(
        vectors, query_vectors, fit_multi_index(vectors, k=5), k=5
    )


def shingle_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 85% or more."""
    return jaccard_join(read_corpus_table(spark, data_dir), width=4, percent=85)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a byte-level network with a third of the labels held out, and score every document."""
    documents = read_corpus_table(spark, data_dir)
    held_out = _assign_fold(3) == 1
    network = fit_byte_network(
        documents, read_quality_labels(spark, data_dir).filter(~held_out)
    )
    scored_df = classify_quality(documents, network)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_curriculum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 5, 2 and 1, and order documents by first curriculum position."""
    documents = read_corpus_table(spark, data_dir)
    sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    plan = plan_curriculum(
        sizes, assign_schedules_round_robin(sizes, SCHEDULES), col("size")
    )
    sampled_size = (col("size") * size("positions")).alias("taken")
    report = plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "positions"
    )
    return report.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents that pass the rules and the n-gram model."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    model = fit_ngram_regression(documents, read_quality_labels(spark, data_dir))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = apply_quality_rules(documents, model)
    return scored_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "probability"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-matched URLs."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(match_rules(pages, URL_RULES))
    return filter_urls(pages, URL_RULES, model).drop("url")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences it declares."""
    return scan_licenses(read_corpus_table(spark, data_dir), LICENSE_PHRASES)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a unigram model with a 32,000-piece vocabulary."""
    vocabulary = read_vocabulary(get_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(read_corpus_table(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model trained on six of seven corpus folds."""
    return score_with_corpus_model(
        read_corpus_table(spark, data_dir), training=_assign_fold(7) != 2
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    documents = read_corpus_table(spark, data_dir)
    pieces = tokenize_into_pieces(
        documents, get_tokenizer_path(SEQUENCE_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
