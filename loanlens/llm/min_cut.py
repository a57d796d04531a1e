"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the sink.

    Flow is pushed along shortest augmenting paths. Once a node with excess flow cannot reach the
    sink, it never will, so it and all nodes reachable from it are assigned to the source side.

    Args:
        capacities: Each node's terminal capacity: from the source if positive, to the sink if
            negative.
        edges: ``(node, neighbour, capacity)`` tuples, where capacity is the cost of cutting the
            edge.
    """
    excess = list(capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for node, other, capacity in edges:
        residual[node][other] = residual[other][node] = (
            residual[node].get(other, 0) + capacity
        )
    on_source_side = [False] * len(excess)

    def augment_or_mark_source_side(start: int) -> None:
        parents, queue = {start: start}, deque([start])
        while queue and excess[queue[0]] >= 0:
            node = queue.popleft()
            for other, capacity in residual[node].items():
                if capacity and other not in parents and not on_source_side[other]:
                    parents[other] = node
                    queue.append(other)
        if not queue:
            for node in parents:
                on_source_side[node] = True
            return
        end = node = queue[0]
        path = []
        while node != start:
            path.append((parents[node], node))
            node = parents[node]
        flow = min(
            excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
        )
        excess[start] -= flow
        excess[end] += flow
        for tail, head in path:
            residual[tail][head] -= flow
            residual[head][tail] += flow

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            augment_or_mark_source_side(start)
    return on_source_side
