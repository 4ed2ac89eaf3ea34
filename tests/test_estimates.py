"""Validate sketches and fitted models against exact results, brute force or holdout data."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import islice, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, upper

from barsmith.analytics import queries as analytics
from barsmith.analytics import sketches
from barsmith.analytics.daily import daily_returns
from barsmith.models import (
    anomalies,
    corrections,
    factors,
    profiles,
    queries,
    sectors,
    volume,
)
from barsmith.operators.bars import build_daily_bars
from barsmith.sources.datasets import read_tickers, read_trades
from tests.builders import make_flagged_trades, make_df, trade
from tests.support import (
    DEFINITIONS,
    assert_same_rows,
    run_sql_definition,
    run_sql,
    sample_dir,
)


def run_exact_query(select_sql: str, data_dir: str) -> pd.DataFrame:
    statement = f"WITH flagged AS ({DEFINITIONS.sql('flagged_trades')}) {select_sql}"
    return run_sql(statement, data_dir).to_pandas()


def pivot_daily_returns(data_dir: str) -> pd.DataFrame:
    returns = run_sql_definition("daily_returns", data_dir).to_pandas()
    return returns.pivot(index="day", columns="ticker", values="daily_return")


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark):
    data_dir = sample_dir("sf0.1")
    trades = run_exact_query(
        "SELECT *, price * size AS notional FROM flagged WHERE intraday", data_dir
    )
    estimates = analytics.approx_trade_size_quantiles(spark, data_dir)
    actual = {row.ticker: row for row in estimates.collect()}

    assert actual.keys() == set(trades["ticker"])
    for ticker, ticker_trades in trades.groupby("ticker"):
        assert actual[ticker].trade_count == len(ticker_trades)
        for name, estimate in list(actual[ticker].asDict().items())[2:]:
            measure, percentile = name.split("_p")
            values = ticker_trades[measure].to_numpy()
            quantile = int(percentile) / 100
            assert estimate in values
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(
                ticker_trades
            ) - 1
            assert (values < estimate).sum() <= (quantile + 0.005) * len(
                ticker_trades
            ) + 1


def test_active_ticker_estimates_approximate_distinct_counts_per_period(spark):
    data_dir = sample_dir("sf0.1")
    expected = run_exact_query(
        """SELECT exchange, period, date_trunc(period, day)::DATE AS period_start,
                  count(*) AS trade_count, count(DISTINCT ticker) AS tickers
           FROM (SELECT *, unnest(['day', 'month', 'year']) AS period FROM flagged) GROUP BY ALL""",
        data_dir,
    )
    actual = analytics.approx_active_tickers(spark, data_dir).toArrow().to_pandas()
    joined = expected.merge(actual)
    assert len(joined) == len(expected) == len(actual)
    assert (
        abs(joined.ticker_estimate - joined.tickers)
        <= np.maximum(2, 0.05 * joined.tickers)
    ).all()


def test_finds_frequent_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    ticker_expr = """CASE WHEN id % 3 = 0 THEN 'THIRD' WHEN id % 300 IN (1, 2, 4) THEN ''
                     WHEN id % 300 IN (5, 7) THEN 'BELOW' ELSE string(id) END AS ticker"""
    trades = spark.range(90_000).selectExpr(ticker_expr, "DATE '2024-01-02' AS day")
    result = sketches.find_frequent_tickers(trades).collect()
    assert {(row.month_key, row.month_trades) for row in result} == {(202401, 90_000)}
    counts = {row.ticker: row.count_estimate for row in result}
    assert counts == pytest.approx({"THIRD": 30_000, "": 900}, abs=90)


def test_principal_components_match_numpy_svd(spark):
    returns = pivot_daily_returns(sample_dir("sf0.01"))
    returns = returns.loc[:, (returns.count() >= 30) & (returns.nunique() > 1)]
    z_scores = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).T
    vectors, values, _ = np.linalg.svd(z_scores, full_matrices=False)
    result = (
        queries.return_principal_components(spark, sample_dir("sf0.01"))
        .toArrow()
        .to_pandas()
    )

    loadings = result.pivot(index="ticker", columns="component", values="loading")
    assert list(loadings.index) == list(z_scores.index)
    expected_loadings = vectors * np.sign(vectors.sum(axis=0))
    assert loadings.to_numpy() == pytest.approx(expected_loadings[:, :3], abs=1e-8)
    explained_variance = result.groupby("component")["explained"].first()
    assert explained_variance.to_numpy() == pytest.approx(
        values[:3] ** 2 / (values**2).sum()
    )


def test_principal_components_handle_over_thirty_years_of_trading_days(spark):
    rng = np.random.default_rng(4)
    num_tickers = 300
    num_days = 8001
    matrix = rng.normal(size=(num_tickers, 3)) @ rng.normal(
        0, [[3], [2], [1]], (3, num_days)
    )
    matrix = np.where(
        rng.random(matrix.shape) < 0.1, matrix + rng.normal(size=num_days), np.nan
    )
    z_scores = (matrix - np.nanmean(matrix, axis=1)[:, None]) / np.nanstd(
        matrix, axis=1
    )[:, None]
    vectors = np.linalg.svd(np.nan_to_num(z_scores), full_matrices=False).U[:, :3]
    rows, columns = np.isfinite(matrix).nonzero()
    returns = {
        "ticker": [f"T{row:03}" for row in rows],
        "day": columns.astype("datetime64[D]"),
        "daily_return": matrix[rows, columns],
    }
    result = factors.principal_components(
        spark.createDataFrame(pa.table(returns))
    ).toPandas()
    loadings = result.pivot(
        index="ticker", columns="component", values="loading"
    ).to_numpy()
    assert loadings == pytest.approx(vectors * np.sign(vectors.sum(axis=0)), abs=1e-8)


@pytest.mark.parametrize(("tickers", "rows"), [("TWIN1|TWIN2|FLAT", 2), ("FLAT", 0)])
def test_component_count_is_limited_by_matrix_rank(spark, awkward_dir, tickers, rows):
    trades = read_trades(spark, awkward_dir).where(col("ticker").rlike(tickers))
    result = factors.principal_components(
        daily_returns(build_daily_bars(trades))
    ).collect()
    assert [row[1:] for row in result] == [
        pytest.approx((1, 1.0, math.sqrt(0.5)))
    ] * rows


def test_garch_fits_are_self_consistent_and_no_worse_than_grid_search(spark):
    def evaluate_garch(log_returns, alpha, beta):
        mean_square = variance = sum(
            log_return**2 for log_return in log_returns
        ) / len(log_returns)
        log_likelihood = 0.0
        for log_return in log_returns:
            log_likelihood -= (math.log(variance) + log_return**2 / variance) / 2
            variance = (
                (1 - alpha - beta) * mean_square
                + alpha * log_return**2
                + beta * variance
            )
        return mean_square, log_likelihood, variance

    returns = pivot_daily_returns(sample_dir("sf0.01"))
    fits = queries.garch_volatility(spark, sample_dir("sf0.01")).collect()
    assert {fit.ticker for fit in fits} == set(returns.columns[returns.count() >= 40])
    for fit in fits:
        log_returns = np.log(1 + returns[fit.ticker].dropna()).tolist()
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
        actual = fit.mean_square, fit.score, fit.next_variance
        assert actual == pytest.approx(
            evaluate_garch(log_returns, fit.alpha, fit.beta), rel=1e-9
        )
        grid_scores = [
            evaluate_garch(log_returns, a / 20, b / 20)[1]
            for a in range(20)
            for b in range(20 - a)
        ]
        assert fit.score >= max(grid_scores) - 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_volume_forecasts_outperform_previous_day_baseline(spark, scale):
    forecasts = (
        queries.forecast_daily_volume(spark, sample_dir(scale)).toArrow().to_pandas()
    )
    rmse = (
        (forecasts[["predicted", "baseline"]].sub(forecasts.actual, axis=0)) ** 2
    ).mean() ** 0.5
    assert len(forecasts) >= 500 and forecasts.day.min() == queries.HOLDOUT_START_DATE
    assert rmse.predicted <= 0.85 * rmse.baseline


def test_volume_features_do_not_leak_same_day_or_future_data(spark, awkward_dir):
    trades = read_trades(spark, awkward_dir)
    cutoff = lit(dt.date(2024, 2, 1))
    with_duplicates = trades.unionByName(trades.where(col("day") >= cutoff))
    original_features, perturbed_features = (
        volume.build_examples(build_daily_bars(df))
        .where(col("day") <= cutoff)
        .drop("actual")
        for df in (trades, with_duplicates)
    )
    assert_same_rows(original_features, perturbed_features)


def test_correction_model_meets_minimum_holdout_auc(spark):
    data_dir = sample_dir("sf0.1")
    predictions = (
        queries.predict_trade_corrections(spark, data_dir).toArrow().to_pandas()
    )
    holdout = run_exact_query(
        "SELECT correction FROM flagged WHERE day >= '2024-02-15'", data_dir
    )
    positives = predictions.corrected.sum()
    negatives = (~predictions.corrected).sum()
    mean_rank = predictions.probability.rank()[predictions.corrected].mean()

    assert (len(predictions), positives) == (
        len(holdout),
        (holdout.correction != 0).sum(),
    )
    assert predictions.probability.between(0, 1).all()
    assert (mean_rank - (positives + 1) / 2) / negatives >= 0.68


def test_models_handle_empty_training_data(spark, awkward_dir, tmp_path):
    trades = read_trades(spark, awkward_dir)
    early_cutoff = dt.date(2000, 1, 1)
    scores = corrections.backtest(trades, early_cutoff, f"{tmp_path}/corrections")
    assert {row.probability for row in scores.collect()} == {0.5}
    forecasts = volume.backtest(
        build_daily_bars(trades), early_cutoff, f"{tmp_path}/volume"
    ).collect()
    assert forecasts and all(math.isfinite(row.predicted) for row in forecasts)
    company = {
        "ticker": "A",
        "snapshot_date": early_cutoff,
        "description": "Makes things.",
    }
    imputed = sectors.impute_sectors(
        make_df(spark, "tickers", [company]), f"{tmp_path}/sectors"
    )
    assert [tuple(row) for row in imputed.collect()] == [("A", None, None)]


def test_profile_clustering_converges_with_low_inertia(spark, store):
    data_dir = sample_dir("sf0.01")
    session_trades = run_exact_query(
        """SELECT ticker, minutes_from_open // 30 AS slot
           FROM flagged WHERE intraday AND minutes_from_open BETWEEN 0 AND 389""",
        data_dir,
    )
    counts = pd.crosstab(session_trades.ticker, session_trades.slot).loc[
        lambda pdf: pdf.sum(axis=1) >= 50
    ]
    features = counts.div(counts.sum(axis=1), axis=0)
    profiles_df = profiles.build_trading_profiles(read_trades(spark, data_dir))
    result = (
        profiles.cluster_profiles(store, profiles_df)
        .toArrow()
        .sort_by("ticker")
        .to_pandas()
    )

    assert dict(zip(result.ticker, result.trade_count)) == dict(counts.sum(axis=1))
    centroids = features.groupby(result.cluster.to_numpy()).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert result.distance.to_numpy() == pytest.approx(squared_distances.min(axis=1))
    assert (
        result.distance.sum()
        <= 0.6 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    stored_centroids = (
        store.read(profiles.PROFILE_CENTROIDS).orderBy("cluster").collect()
    )
    assert np.array([row.centre for row in stored_centroids]) == pytest.approx(
        centroids
    )


@pytest.mark.parametrize(("copies", "expected"), [(49, []), (50, [("A", 50, 0, 0.0)])])
def test_fewer_profiles_than_clusters(spark, store, copies, expected):
    profiles_df = profiles.build_trading_profiles(
        make_flagged_trades(spark, [trade("2024-01-02 10:00:00")] * copies)
    )
    assert [
        tuple(row) for row in profiles.cluster_profiles(store, profiles_df).collect()
    ] == expected


def test_holdout_sector_predictions_are_accurate_and_case_insensitive(spark, tmp_path):
    tickers = read_tickers(spark, sample_dir("sf0.1"))
    model_path = f"{tmp_path}/model"
    predictions = sectors.impute_sectors(tickers, model_path).collect()
    is_correct = [
        row.sector == row.predicted_sector
        for row in predictions
        if row.sector is not None
    ]
    assert len(is_correct) > 20 and np.mean(is_correct) >= 0.6

    uppercase_df = sectors.get_latest_descriptions(tickers).withColumn(
        "description", upper("description")
    )
    uppercase_predictions = sectors.predict(uppercase_df, model_path).select(
        "ticker", "sector", "predicted_sector"
    )
    assert set(predictions) <= set(uppercase_predictions.collect())


def test_sector_model_retains_rare_terms_in_large_vocabulary(spark, tmp_path):
    # Synthetic descriptions: each has the same filler words plus one unique term.
    filler = " ".join(
        map("".join, islice(product("abcdefghijklmnopq", repeat=4), 70_000))
    )
    rare_terms = {10: "zinc", 20: "yoghurt", 30: "rubber"}

    def make_companies(prefix):
        columns = {
            "sector": list(rare_terms),
            "description": [prefix + term for term in rare_terms.values()],
        }
        return spark.createDataFrame(pa.table(columns | {"ticker": list("ABC")}))

    sectors.train(make_companies(f"{filler} ")).write.parquet(f"{tmp_path}/model")
    predictions = sectors.predict(make_companies(""), f"{tmp_path}/model").collect()
    assert [row.predicted_sector for row in predictions] == list(rare_terms)


def test_review_list_flags_injected_anomalies_but_not_stock_splits(spark, store):
    rng, rows = random.Random(2), []
    for day in range(1, 31):
        for ticker in ("CALM", "SURGE", "SPIKE", "ERRORS", "SPLIT"):
            split_ratio = 10 if ticker == "SPLIT" and day >= 20 else 1
            for minute in range(rng.randint(25, 35)):
                price = rng.gauss(50, 0.1) / split_ratio
                size = rng.randint(50, 150) * split_ratio
                row = trade(
                    f"2024-01-{day:02} 10:{minute:02}:00", price, size, ticker=ticker
                )
                anomaly_overrides = {
                    "SURGE": {"size": size * 30},
                    "SPIKE": {"price": price * (3 if minute == 5 else 1)},
                    "ERRORS": {"correction": 8 if minute < 17 else 0},
                }
                rows.append(
                    row | anomaly_overrides.get(ticker, {}) if day == 12 else row
                )
    snapshots = [
        {
            "ticker": "SPLIT",
            "snapshot_date": date,
            "share_class_shares_outstanding": shares,
        }
        for date, shares in ((dt.date(2024, 1, 1), 1e6), (dt.date(2024, 1, 23), 1e7))
    ]
    result = anomalies.build_review_list(
        store, make_flagged_trades(spark, rows), make_df(spark, "tickers", snapshots)
    )
    assert [
        (row.place, row.ticker, row.day.day, row.reason) for row in result.collect()
    ] == [
        (1, "SPIKE", 12, "price_range"),
        (2, "SURGE", 12, "volume"),
        (3, "ERRORS", 12, "corrections"),
    ]
