"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import stage

# Links that one task holds at a time.
CHUNK = 500_000


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a - b`` connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as ``a - b``, one per node at most."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = local_roots(at[: len(a)], at[len(a) :], len(nodes))
    keep = root != np.arange(len(nodes))
    return nodes[keep], nodes[root[keep]]


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep one link per node in every ``CHUNK`` links."""
    held: list[pa.RecordBatch] = []

    def thinned() -> pa.RecordBatch:
        a, b = forest(*(np.concatenate([x.column(i).to_numpy() for x in held]) for i in (0, 1)))
        return pa.RecordBatch.from_pydict({"a": a, "b": b})

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= CHUNK:
            yield thinned()
            held = []
    if held:
        yield thinned()


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one other node that hangs on none. Links may repeat."""
    hung = F.struct(F.col("a").alias("node"), F.col("b").alias("on"))
    held = F.struct(F.col("b").alias("node"), F.col("b").alias("on"))
    ends = links.select(F.explode(F.array(hung, held)).alias("x"))
    nodes = ends.groupBy("x.node").agg(F.min("x.on").alias("low"), F.max("x.on").alias("high"))
    return nodes.filter("low != high").isEmpty()


def _thinned(links: DataFrame) -> DataFrame:
    """Links written as they are, then thinned by the fewer and larger tasks that read them.
    This also drops most repeated links, without a shuffle."""
    return stage(stage(links, "links").mapInArrow(_thin, "a long, b long"), "links")


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two columns of longs) that is
    not the smallest of its component; ``root`` is the smallest.

    Alternates two steps that hang every node's neighbours on the smallest
    neighbour, larger nodes first, until all hang on their root. A node's links
    are joined as a stream and never held together in memory.
    """
    links = _thinned(links.toDF("a", "b"))
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = stage(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")), "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("x"))
        links = _thinned(small.select(F.col("x.b").alias("a"), F.col("x.low").alias("b")).filter("a != b"))
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
