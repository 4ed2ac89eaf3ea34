"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration generates a new pseudo-random node order. Every node selects the minimum of itself and its
neighbours as its representative, and nodes with the same representative are merged. The graph
shrinks by a constant factor per iteration regardless of topology, and the neighbours of a
high-degree node are reduced by an aggregation rather than collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from barsmith.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node connected to another by an edge (`a`, `b`).

    Each component is identified by one of its nodes.
    """
    representatives_by_iteration = []
    remaining_edges = materialize(_normalize_edges(edges), "edges")
    while True:
        representatives = materialize(
            _select_representatives(
                remaining_edges, seed=len(representatives_by_iteration)
            ),
            "leaders",
        )
        representatives_by_iteration.append(representatives)
        remaining_edges = materialize(
            _contract_edges(remaining_edges, representatives), "edges"
        )
        if remaining_edges.isEmpty():
            break

    labels = representatives_by_iteration.pop()
    for representatives in reversed(representatives_by_iteration):
        parent_labels = labels.toDF("component", "fused_into")
        labels = representatives.join(parent_labels, "component", "left").select(
            "node", coalesce("fused_into", "component").alias("component")
        )
    return labels


def group_tickers(tickers: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group_ticker`, the smallest ticker in the connected component, and `group_size`.

    `tickers` has one row per ticker. A ticker without edges forms its own group.
    """
    components = connected_components(edges).withColumnRenamed("node", "ticker")
    members = materialize(components, "components")
    groups = members.groupBy("component").agg(
        F.min("ticker").alias("group_ticker"), count("*").alias("group_size")
    )
    ticker_groups = members.join(groups, "component").drop("component")
    return tickers.join(ticker_groups, "ticker", "left").withColumns(
        {
            "group_ticker": coalesce("group_ticker", "ticker"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a <> b").select(least("a", "b"), greatest("a", "b"))
    return ordered.toDF("a", "b").distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    relabelled = edges.join(representatives.toDF("a", "new_a"), "a").join(
        representatives.toDF("b", "new_b"), "b"
    )
    return _normalize_edges(relabelled.select("new_a", "new_b").toDF("a", "b"))
