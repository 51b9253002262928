"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quayside.llm.tables import stored

LINKS_PER_TASK = 1_000_000  # what one task can hold with ease: some 100 MB while it works


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """``links(a, b)``, undirected, to ``(node, root)``: each linked node with the smallest node it reaches.

    Every round points the neighbours of a node at the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes. The
    link count never grows, and rounds grow with the logarithm of a
    component's size. Each round is stored, so a lost executor repeats one
    round at most. As soon as no more than ``LINKS_PER_TASK`` links are left, one
    task finishes them. Self-links and repeated links are ignored.
    """
    links, seen = _kept(_directed(links.select("a", "b")), job)
    while seen[0] > LINKS_PER_TASK:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = _directed(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links, now = _kept(_directed(smaller.union(least.select("a", F.col("m").alias("b")))), job)
        if now == seen:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots).distinct()
        seen = now
    return links.coalesce(1).mapInArrow(_finished, "node long, root long")


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All links at once, to each node with the smallest node it reaches."""
    ends = [np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches]
    if not ends:
        return
    nodes, at = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
    a, b = at.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["node", "root"])


def _directed(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _kept(links: DataFrame, job: str) -> tuple[DataFrame, tuple]:
    """The stored links, with their number and a sum of their hashes, both taken while they are written."""
    seen = Observation()
    links = stored(links.observe(seen, F.count("*").alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes")), job)
    return links, (seen.get.get("links"), seen.get.get("hashes"))
