"""Predict the probability that a trade report will be corrected or cancelled.

All features are coarse categories known when the report arrives. Trades are first aggregated by
features and label, and the logistic regression uses the counts as weights. This gives the same fit
as training on individual trades, but scans them only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, log10, when

from barsmith.functions import clock, rules
from barsmith.workspace import materialize


def build_features() -> dict[str, Column]:
    latency = col("time_ns") - col("time_participant_ns")
    return {
        "venue": col("exchange"),
        "off_exchange": col("trf").isNotNull(),
        "size_class": floor(2 * log10(col("size") + 1)),
        "latency_class": when(latency > 0, floor(log10(latency))).otherwise(-1),
        "regular_hours": clock.in_regular_hours(
            clock.nanos_to_timestamp(col("time_ns"))
        ),
        "odd_lot": rules.has_condition(rules.ODD_LOT),
        "out_of_sequence": rules.has_condition(rules.OUT_OF_SEQUENCE),
    }


def train(trades: DataFrame) -> PipelineModel:
    """Fit the model to trades whose outcome is known."""
    feature_cols = list(build_features())
    label = (~rules.is_uncorrected()).cast("double").alias("label")
    counts = trades.withColumns(build_features()).groupBy(*feature_cols, label).count()
    # Laplace prior: add one row with null features per label so any training set can be fitted.
    prior = trades.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "1 AS count"
    )
    train_df = materialize(counts.unionByName(prior, allowMissingColumns=True), "cells")
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=4096,
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5)
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def score(trades: DataFrame, model_path: str) -> DataFrame:
    """Score trades with the saved model, adding a `probability` column."""
    scored = PipelineModel.load(model_path).transform(
        trades.withColumns(build_features())
    )
    return scored.select(
        *trades.columns, vector_to_array("probability")[1].alias("probability")
    )


def backtest(trades: DataFrame, holdout_start: dt.date, model_path: str) -> DataFrame:
    """Train on the days before `holdout_start`, save the model, and score the holdout period."""
    is_training = col("time_ns") < clock.day_start_ns(holdout_start)
    train(trades.filter(is_training)).save(model_path)
    corrected = (~rules.is_uncorrected()).alias("corrected")
    scored = score(trades.filter(~is_training), model_path)
    return scored.select(
        "ticker", "time_ns", "sequence_number", corrected, "probability"
    )
