"""Connected components and PageRank."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.operators.skew import lookup
from clubstats.plans.lineage import next_pass


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest node of its component, for every node that isn't a root.

    ``edges`` has two columns of node ids. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. Chains halve with each pass, and a node's
    neighbours are only ever aggregated or joined, never gathered.
    """
    one, other = edges.columns
    links = edges.select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("root")
    )
    links = next_pass(links.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(links):
        links = next_pass(_small_star(_large_star(links)))
    return links


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Move the lower end of each link on to its own lowest neighbour."""
    onward = _min_neighbours(links).withColumnRenamed("node", "root")
    return lookup(links, onward, ["root"]).select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the lowest of them."""
    return (
        lookup(links, _min_neighbours(links), ["node"], "inner")
        .select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("lowest").alias("root"),
        )
        .where(F.col("node") != F.col("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node with a lower neighbour has no other link."""
    ends = links.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    busy = (F.min("side") == 0) & (F.count("*") > 1)
    return ends.groupBy("end").agg(busy.alias("busy")).where("busy").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-14
) -> DataFrame:
    """The weighted PageRank ``score`` of each ``node`` of a catalogue; the scores sum to 1.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight`` that the cluster has summed.
    A node without outgoing edges passes its score to all nodes equally. The power iteration runs
    on one matrix, with eight bytes for each two nodes.
    """
    # The error shrinks by the damping factor in each step, which bounds the number of steps.
    n_steps = math.ceil(math.log(tolerance / 2, damping))
    ids = np.sort(nodes.toArrow()["node"].to_numpy())
    links = edges.toArrow()
    weights = np.zeros((len(ids), len(ids)))
    weights[
        np.searchsorted(ids, links["source"]), np.searchsorted(ids, links["target"])
    ] = links["weight"]
    weights[weights.sum(axis=1) == 0] = 1.0
    passed_on = weights / weights.sum(axis=1, keepdims=True)
    scores = even = np.ones(len(ids)) / len(ids)
    for _ in range(n_steps):
        scores = (1 - damping) * even + damping * scores @ passed_on
    return nodes.sparkSession.createDataFrame(pa.table({"node": ids, "score": scores}))
