"""Distributed connected components using star contraction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.frames import checkpoint_and_cleanup
from eventlake.llm.parcels import group_by_destination

DEFAULT_LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, edges_per_task: int = DEFAULT_LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` of a two-column integer edge list to its ``root``, the component's smallest id.

    Each iteration has two steps. First, edges are partitioned by their larger endpoint into tasks of bounded size,
    which run a local union-find and emit one edge from each node to its smallest reachable node. Then pointer jumping
    redirects each edge to its parent's smallest parent. This halves path lengths, giving O(log n) iterations.
    High-degree nodes only pass through partial aggregates or joins that can split skewed keys. Edges with a null
    endpoint are ignored.
    """
    src, dst = (F.col(name).cast("bigint") for name in links.columns)
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    links = checkpoint_and_cleanup(links.where(src != dst).select(*endpoints))
    num_tasks = max(1, math.ceil(links.count() / edges_per_task))
    # Partition by both endpoints on the first pass, which leaves each node with at most one edge per task.
    stars_df = _contract_edges(links, ["node", "root"], num_tasks)
    while num_tasks > 1:
        parents_df = checkpoint_and_cleanup(
            stars_df.groupBy("node").agg(
                F.min("root").alias("further"), F.count("*").alias("targets")
            )
        )
        two_hop_df = stars_df.join(
            parents_df.select(F.col("node").alias("root"), "further").hint("merge"),
            "root",
            "left",
        )
        two_hop_df = checkpoint_and_cleanup(two_hop_df)
        if (
            two_hop_df.where(F.col("further").isNotNull()).isEmpty()
            and parents_df.where(F.col("targets") > 1).isEmpty()
        ):
            break
        stars_df = _contract_edges(
            two_hop_df.select("node", F.coalesce("further", "root").alias("root")),
            ["node"],
            num_tasks,
        )
    return stars_df


def _contract_edges(
    links: DataFrame, partition_cols: list[str], num_tasks: int
) -> DataFrame:
    assigned_df = links.withColumn(
        "to", F.pmod(F.hash(*partition_cols), F.lit(num_tasks))
    )
    return checkpoint_and_cleanup(
        group_by_destination(assigned_df, num_tasks).applyInArrow(
            _to_star_edges, "node bigint, root bigint"
        )
    )


def _to_star_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[leaves], "root": nodes[roots[leaves]]})
