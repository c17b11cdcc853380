"""Plan byte transfers for resharding by solving a minimum-cost flow problem."""

from collections.abc import Sequence

import numpy as np

_INFINITE_COST = np.iinfo(np.int64).max // 4
_SOURCE = -1


def solve_min_cost_transfers(
    sizes: Sequence[int], capacities: Sequence[int], costs: np.ndarray | None = None
) -> np.ndarray:
    """Return a matrix of bytes to transfer from each old shard (row) to each new shard (column).

    Bytes that keep their shard index cost nothing. Any other byte costs 1, or the non-negative
    integer in ``costs``, which can for example penalize cross-region transfers. The flow starts with
    all bytes that can stay in place and is augmented along successive shortest paths, which may
    cancel earlier flow. Time and memory depend only on the number of shards.
    """
    surplus = np.array(sizes, np.int64)
    free_capacity = np.array(capacities, np.int64)
    shape = (len(surplus), len(free_capacity))
    costs = np.ones(shape, np.int64) if costs is None else np.array(costs, np.int64)
    if costs.shape != shape or (costs < 0).any() or (free_capacity < 0).any():
        raise ValueError(
            f"capacities and a {shape[0]} by {shape[1]} table of costs must be >= 0"
        )
    if surplus.sum() > free_capacity.sum():
        raise ValueError(
            f"{surplus.sum()} bytes do not fit into a capacity of {free_capacity.sum()}"
        )

    flow = np.zeros(shape, np.int64)
    diagonal = np.arange(min(shape))
    costs[diagonal, diagonal] = 0
    flow[diagonal, diagonal] = np.minimum(surplus[diagonal], free_capacity[diagonal])
    surplus -= flow.sum(axis=1)
    free_capacity -= flow.sum(axis=0)
    while surplus.any():
        forward_edges, backward_edges = _shortest_path(
            costs, flow, surplus, free_capacity
        )
        source = forward_edges[-1][0]
        target = forward_edges[0][1]
        bottleneck = min(
            surplus[source],
            free_capacity[target],
            *(flow[edge] for edge in backward_edges),
        )
        for edges, delta in (
            (forward_edges, bottleneck),
            (backward_edges, -bottleneck),
        ):
            for edge in edges:
                flow[edge] += delta
        surplus[source] -= bottleneck
        free_capacity[target] -= bottleneck
    return flow


def _shortest_path(
    costs: np.ndarray, flow: np.ndarray, surplus: np.ndarray, free_capacity: np.ndarray
) -> tuple[list, list]:
    """Find the shortest augmenting path from a surplus to free capacity with Bellman-Ford.

    Returns the path's forward edges and backward edges, each in reverse order.
    """
    dist_old = np.where(surplus > 0, 0, _INFINITE_COST)
    dist_new = np.full(len(free_capacity), _INFINITE_COST)
    parent_old = np.full(len(surplus), _SOURCE)
    parent_new = np.zeros(len(free_capacity), np.intp)
    frontier_old = np.flatnonzero(surplus)
    while len(frontier_old):
        forward_dist = dist_old[frontier_old, None] + costs[frontier_old]
        frontier_new = np.flatnonzero(forward_dist.min(axis=0) < dist_new)
        if not len(frontier_new):
            break
        dist_new[frontier_new] = forward_dist.min(axis=0)[frontier_new]
        parent_new[frontier_new] = frontier_old[
            forward_dist.argmin(axis=0)[frontier_new]
        ]
        backward_dist = np.where(
            flow[:, frontier_new] > 0,
            dist_new[frontier_new] - costs[:, frontier_new],
            _INFINITE_COST,
        )
        frontier_old = np.flatnonzero(backward_dist.min(axis=1) < dist_old)
        dist_old[frontier_old] = backward_dist[frontier_old].min(axis=1)
        parent_old[frontier_old] = frontier_new[
            backward_dist[frontier_old].argmin(axis=1)
        ]

    new_shard = int(np.where(free_capacity > 0, dist_new, _INFINITE_COST).argmin())
    forward_edges, backward_edges = [], []
    while True:
        old_shard = int(parent_new[new_shard])
        forward_edges.append((old_shard, new_shard))
        if (new_shard := int(parent_old[old_shard])) == _SOURCE:
            return forward_edges, backward_edges
        backward_edges.append((old_shard, new_shard))
