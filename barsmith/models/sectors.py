"""Predict industry sectors from company descriptions, for tickers without an industry code.

The model is complement naive Bayes (Rennie et al., 2003), which unlike standard naive Bayes is not
biased towards large sectors. It is stored as a table keyed by word and sector, so it scales to any
vocabulary size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    right,
    split,
    sqrt,
    struct,
    try_divide,
    upper,
    zeroifnull,
    zip_with,
)

from barsmith.listings.shares import sic_to_sector
from barsmith.listings.snapshots import merge_snapshots
from barsmith.operators.small import broadcast_if_small
from barsmith.storage.files import escape_glob
from barsmith.workspace import materialize


def get_latest_descriptions(tickers: DataFrame) -> DataFrame:
    """Return each ticker's latest `description`, with the `sector` and `cik` of that date."""
    by_ticker = tickers.filter("description <> ''").groupBy("ticker")
    latest_dates = by_ticker.agg(F.max("snapshot_date").alias("snapshot_date"))
    # Select the latest dates first to avoid shuffling older copies of long descriptions.
    latest = tickers.join(
        broadcast_if_small(latest_dates), ["ticker", "snapshot_date"], "semi"
    )
    merged = merge_snapshots(latest, "description", "sic_code", "cik")
    sector = sic_to_sector(col("sic_code")).alias("sector")
    return merged.select("ticker", "description", "cik", sector)


def train(companies: DataFrame) -> DataFrame:
    """Return each `word`'s `idf` and its total TF-IDF weight (`mass`) per `sector`.

    Each description is L2-normalized so that long descriptions do not dominate.
    """
    terms = materialize(_count_words(companies, "sector"), "description-words")
    idf = log((companies.count() + 1) / (count("*") + 1)).alias("idf")
    tf_idf = col("count") * col("idf")
    l2_norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("ticker")))
    return (
        terms.join(terms.groupBy("word").agg(idf), "word")
        .withColumn("mass", zeroifnull(try_divide(tf_idf, l2_norm)))
        .groupBy("word", "idf", "sector")
        .agg(F.sum("mass").alias("mass"))
    )


def predict(companies: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's `predicted_sector`: the one with the lowest complement likelihood."""
    model = companies.sparkSession.read.parquet(escape_glob(model_path))
    # Safe to collect: industry codes are 16-bit, so there are at most 656 sectors.
    sector_masses = dict(model.groupBy("sector").sum("mass").collect())
    smoothed_total = (
        sum(sector_masses.values()) + model.select("word").distinct().count()
    )

    word_mass = col("word_mass")
    tf_idf = col("count") * col("idf")
    word_stats = model.withColumn(
        "word_mass", F.sum("mass").over(Window.partitionBy("word"))
    )
    ticker_evidence = (
        _count_words(companies)
        .join(word_stats, "word")
        .groupBy("ticker", "sector")
        .agg(
            F.sum(-tf_idf * log1p(-col("mass") / (word_mass + 1))).alias("evidence"),
            F.sum(tf_idf * try_divide("mass", word_mass)).alias("weight"),
        )
        .groupBy("ticker")
        .agg(
            map_from_entries(collect_list(struct("sector", "evidence"))).alias(
                "evidence"
            ),
            F.sum("weight").alias("weight"),
        )
    )
    sectors = sorted(sector_masses)
    log_normalizers = lit(
        [math.log(smoothed_total - sector_masses[sector]) for sector in sectors]
    )

    def score_sector(sector: Column, log_normalizer: Column) -> Column:
        score = (
            zeroifnull(col("evidence")[sector]) + zeroifnull("weight") * log_normalizer
        )
        return struct(score, -log_normalizer, sector.alias("sector"))

    best_sector = array_max(zip_with(lit(sectors), log_normalizers, score_sector))[
        "sector"
    ]
    joined = companies.join(ticker_evidence, "ticker", "left")
    return joined.select(*companies.columns, best_sector.alias("predicted_sector"))


def impute_sectors(tickers: DataFrame, model_path: str) -> DataFrame:
    """Train and save the model, then predict sectors for unlabelled and holdout tickers.

    Issuers whose CIK ends in 0 or 5 are held out so that accuracy can be measured from the result.
    Splitting by issuer prevents leakage between share classes of the same company.
    """
    companies = materialize(get_latest_descriptions(tickers), "descriptions")
    is_holdout = coalesce(right("cik", lit(1)).isin("0", "5"), lit(False))
    is_training = col("sector").isNotNull() & ~is_holdout
    train_df = companies.filter(is_training)
    inference_df = companies.filter(~is_training)
    if train_df.isEmpty():
        predictions = inference_df.withColumn("predicted_sector", lit(None).cast("int"))
    else:
        train(train_df).write.parquet(model_path)
        predictions = predict(inference_df, model_path)
    return predictions.select("ticker", "sector", "predicted_sector")


def _count_words(companies: DataFrame, *extra_cols: str) -> DataFrame:
    # Uppercase first to case-fold letters such as sharp s (U+00DF), which lowercasing alone misses.
    folded = lower(upper("description"))
    words = companies.select(
        "ticker", *extra_cols, explode(split(folded, r"\P{L}+")).alias("word")
    )
    return words.groupBy(words.columns).count()
