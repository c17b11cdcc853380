"""Connected components by iterative graph contraction, with each pass checkpointed to a table.

Each pass contracts bounded blocks of edges into star graphs. A node that appears in several blocks
connects their hubs, and these edges form the next pass's much smaller graph. Hubs are chosen in a
new pseudo-random order each time, so even long chains converge in a logarithmic number of passes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from costlake.llm.documents import Batches, map_batches, checkpoint_step
from costlake.storage import release


def connected_components(edges: DataFrame, block_links: int = 1 << 19) -> DataFrame:
    """Label each ``node`` of the ``left``-``right`` edges with its ``component``, a member's id.

    Nodes are non-null 64-bit integers. A task holds about ``block_links`` edges at a time.
    """
    levels, hubs = [], []
    while True:
        contract = partial(_contract_edges, block_links, len(levels))
        blocks = edges.select("left", "right").hint("rebalance", "left")
        hubs.append(
            checkpoint_step(
                map_batches(blocks, contract, "node long, hub long"), "hubs"
            )
        )
        hub_bounds = F.min("hub").alias("component"), F.max("hub").alias("top")
        parents = checkpoint_step(hubs[-1].groupBy("node").agg(*hub_bounds), "parents")
        levels.append(parents)
        multi_hub_nodes = parents.filter("component != top")
        if multi_hub_nodes.isEmpty():
            break
        hub_edges = hubs[-1].join(multi_hub_nodes, "node").filter("hub != component")
        edges = hub_edges.select("component", "hub").toDF("left", "right").distinct()

    labels = levels[-1].select("node", "component")
    for level in reversed(levels[:-1]):
        roots = labels.select(
            col("node").alias("component"), col("component").alias("root")
        )
        labels = level.join(roots, "component", "left").select(
            "node", coalesce("root", "component").alias("component")
        )
    labels = checkpoint_step(labels, "components")
    release(*levels, *hubs)
    return labels


def _coalesce_batches(batches: Batches, target_rows: int) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            pending.append(batch.slice(start, target_rows))
            if sum(map(len, pending)) >= target_rows:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)


def _contract_edges(block_links: int, seed: int, batches: Batches) -> Batches:
    multiplier = np.random.default_rng(seed).integers(1 << 62, 1 << 63) | 1
    for block in _coalesce_batches(batches, block_links):
        endpoints = np.concatenate(
            [block["left"].to_numpy(), block["right"].to_numpy()]
        )
        # Multiplying by an odd number permutes the 64-bit integers, so there are no collisions.
        _, first, ranks = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        nodes = endpoints[first]
        roots = _label_components(len(nodes), *np.split(ranks, 2))
        yield pa.record_batch({"node": nodes, "hub": nodes[roots]})


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with the smallest index in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
