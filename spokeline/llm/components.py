"""Connected components of link tables that no single machine could hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.common import stored


def smallest_reachable(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes named by the links, and the smallest node each can reach."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    root = np.arange(len(nodes))
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        if not apart.any():
            return nodes, nodes[root]
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = smallest_reachable(*(np.asarray(batch.column(i)) for i in (0, 1)))
        moved = nodes != roots
        yield pa.record_batch({"node": nodes[moved], "low": roots[moved]})


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches, ``component``, for every node of
    ``links`` (two columns of 64-bit ids, either order, repeats allowed) other than
    the components' smallest nodes themselves.

    Each round points all larger neighbours of a node at its smallest neighbour,
    then all smaller ones, until every component is a star. Both halves take a
    minimum per node, which Spark reduces before the shuffle, and join it back, so
    a node with any number of links stays cheap. Nothing is sent to the driver but
    two numbers a round.
    """
    a, b = links.columns
    stars = links.where(F.col(a) != F.col(b)).select(F.col(a).alias("a"), F.col(b).alias("b"))
    stars = stored(stars.mapInArrow(_contract, "node long, low long").distinct(), "links")
    before = None
    while True:
        ways = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = ways.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        large = (ways.where("low > node").join(lowest, "node")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        lowest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(lowest, "node")
        small = (small.select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .unionByName(lowest.select("node", F.col("least").alias("low")))
                 .where("node <> low").distinct())
        stars = stored(small, "stars")
        state = stars.agg(F.count("*"), F.sum(F.hash("node", "low").cast("long"))).first()
        if tuple(state) == before:
            return stars.select("node", F.col("low").alias("component"))
        before = tuple(state)
