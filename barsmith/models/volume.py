"""Forecast a ticker's next daily volume from its earlier bars.

A single linear model is fitted across all tickers. Its features are the mean log volume and log
trade count over the last day, week, month and full history, plus day-of-week indicators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, lit, log, row_number, weekday

from barsmith.analytics.daily import history
from barsmith.workspace import materialize

MIN_HISTORY = 5

_LOOKBACKS = {"day": -1, "week": -5, "month": -20, "ever": Window.unboundedPreceding}
_NON_FEATURE_COLUMNS = ("ticker", "day", "actual")


def build_examples(daily_bars: DataFrame) -> DataFrame:
    """Return each bar's log volume as the label `actual`, with features known before that day."""
    features = {
        f"{metric}_{name}": avg(log(metric)).over(history().rowsBetween(start, -1))
        for metric in ("volume", "count")
        for name, start in _LOOKBACKS.items()
    }
    weekdays = {
        f"weekday_{day}": (weekday("day") == day).cast("double") for day in range(1, 5)
    }
    is_weekend = (weekday("day") >= 5).cast("double")
    # Occasional weekend trades are unrelated to usual volume; the interaction term can offset it.
    weekends = {"weekend": is_weekend, "weekend_level": is_weekend * col("volume_ever")}
    return (
        daily_bars.withColumns(
            {**features, **weekdays, "number": row_number().over(history())}
        )
        .filter(col("number") > MIN_HISTORY)
        .withColumns({"actual": log("volume"), **weekends})
        .select(*_NON_FEATURE_COLUMNS, *features, *weekdays, *weekends)
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit the model, falling back to the last week's mean if the training set is empty."""
    if train_df.isEmpty():
        fallback = SQLTransformer(
            statement="SELECT *, volume_week AS predicted FROM __THIS__"
        )
        return PipelineModel([fallback])
    feature_cols = [
        name for name in train_df.columns if name not in _NON_FEATURE_COLUMNS
    ]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    regression = LinearRegression(
        labelCol="actual", predictionCol="predicted", solver="normal", regParam=0.01
    )
    return Pipeline(stages=[assembler, regression]).fit(train_df)


def backtest(
    daily_bars: DataFrame, holdout_start: dt.date, model_path: str
) -> DataFrame:
    """Train on the days before `holdout_start`, save the model, and forecast the holdout period.

    `baseline` is the naive forecast: the previous bar's log volume.
    """
    examples = materialize(build_examples(daily_bars), "volume-examples")
    is_training = col("day") < lit(holdout_start)
    train(examples.filter(is_training)).save(model_path)
    forecasts = PipelineModel.load(model_path).transform(examples.filter(~is_training))
    return forecasts.select(
        *_NON_FEATURE_COLUMNS, col("volume_day").alias("baseline"), "predicted"
    )
