"""Binary labelling of a small graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import Counter
from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    terminal_capacities: Sequence[tuple[int, int]],
    edges: Iterable[tuple[int, int, int]],
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the source side.

    The maximum flow is computed in push-relabel style: each node's initial excess is its source capacity minus its sink
    capacity, and excess is pushed along shortest residual paths until none can reach a node with a deficit.

    Args:
        terminal_capacities: The capacities of each node's edge from the source and its edge to the sink.
        edges: Undirected edges as (node, neighbor, capacity) tuples.
    """
    excess = [from_source - to_sink for from_source, to_sink in terminal_capacities]
    residual = [Counter() for _ in terminal_capacities]
    for node_id, neighbor, capacity in edges:
        residual[node_id][neighbor] += capacity
        residual[neighbor][node_id] += capacity
    while True:
        bfs_order = [node for node, amount in enumerate(excess) if amount < 0]
        distance = dict.fromkeys(bfs_order, 0)
        for node in bfs_order:
            for neighbor in residual[node]:
                if neighbor not in distance and residual[neighbor][node]:
                    distance[neighbor] = distance[node] + 1
                    bfs_order.append(neighbor)
        if all(excess[node] <= 0 for node in bfs_order):
            return [node not in distance for node in range(len(terminal_capacities))]
        for node in reversed(bfs_order):
            for neighbor, capacity in residual[node].items():
                if excess[node] > 0 and distance.get(neighbor) == distance[node] - 1:
                    flow = min(excess[node], capacity)
                    excess[node] -= flow
                    excess[neighbor] += flow
                    residual[node][neighbor] -= flow
                    residual[neighbor][node] += flow
