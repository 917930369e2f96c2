"""Binary labelling of a small graph using a minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labels. A label that contradicts a node's score (positive means True) costs the score's
    absolute value, and cutting an edge (a, b, capacity) costs its capacity. Ties resolve to False.

    Scores are the capacities from the source (positive) and to the sink (negative). Flow is pushed along shortest
    augmenting paths until none remain. Nodes still reachable from excess supply in the residual graph form the
    source side of the cut and are skipped in later searches.
    """
    supply = list(scores)
    source_side = [False] * len(scores)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if supply[node] < 0:
                path = []
                while node != start:
                    path.append((predecessors[node], node))
                    node = predecessors[node]
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            source_side[node] = True
        return []

    for start in range(len(supply)):
        while (
            supply[start] > 0
            and not source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
            supply[start] -= flow
            supply[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side
