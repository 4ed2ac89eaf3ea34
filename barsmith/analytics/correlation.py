"""Each ticker's most correlated peers, and the clusters that mutual peers form.

An exact answer has to weigh every ticker against every other, but Spark never sees those pairs.
Tickers are hashed into blocks of a fixed size, which are stored once. A task keeps one block, reads
the others from shared storage in turn, and holds on to each of its tickers' best partners so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from barsmith.analytics import return_matrix
from barsmith.analytics.daily import build_return_series
from barsmith.operators.components import group_tickers
from barsmith.storage.files import Folder, resolve_arrow_path
from barsmith.workspace import materialize, register_pickle_by_value, temporary_folder

BLOCK_SIZE = 1024
_MAX_PARTITIONS = 20_000
_PEERS_SCHEMA = """
    ticker string, peer string, correlation double, rounded double, common_days bigint, place int"""


def find_correlated_peers(
    returns: DataFrame,
    places: int = 5,
    min_days: int = 30,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Rank each ticker's partners by Pearson correlation over the days that both have a return.

    The order follows `rounded`, the correlation to nine decimals, and then the peer's symbol.
    """
    register_pickle_by_value(return_matrix.__name__)
    series = materialize(build_return_series(returns, min_days), "return-series")
    blocks = max(1, math.ceil(series.count() / block_size))
    spark = returns.sparkSession
    with temporary_folder(spark, "return-blocks") as path:
        dealt = series.withColumn("block", pmod(xxhash64("ticker"), lit(blocks)))
        dealt.repartition("block").write.partitionBy("block").parquet(
            path, mode="append"
        )
        names, (system, root) = Folder(spark, path).glob("block=*"), resolve_arrow_path(
            path
        )

        def read(name: str) -> pd.DataFrame:
            return pq.read_table(
                f"{root}/{name}", filesystem=system, partitioning=None
            ).to_pandas()

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for own in (
                read(names[index]) for batch in batches for index in batch["id"]
            ):
                yield return_matrix.find_top_peers(
                    own, map(read, names), places, min_days
                )

        tasks = spark.range(len(names), numPartitions=min(blocks, _MAX_PARTITIONS))
        return materialize(tasks.mapInPandas(search, _PEERS_SCHEMA), "peers")


def find_correlation_clusters(
    returns: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Cluster tickers along links between strongly correlated, mutual peers."""
    returns = materialize(returns.select("ticker", "day", "daily_return"), "returns")
    strong = find_correlated_peers(returns).where(col("rounded") >= min_correlation)
    ends = least("ticker", "peer").alias("a"), greatest("ticker", "peer").alias("b")
    links = materialize(strong.groupBy(*ends).count().where("count = 2"), "links")

    link_counts = links.select(explode(array("a", "b")).alias("ticker")).groupBy(
        "ticker"
    )
    clusters = group_tickers(returns.select("ticker").distinct(), links)
    return clusters.join(link_counts.count(), "ticker", "left").select(
        "ticker",
        col("group_ticker").alias("cluster_ticker"),
        col("group_size").alias("cluster_size"),
        zeroifnull("count").cast("int").alias("links"),
    )
