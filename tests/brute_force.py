"""Brute-force reference implementations of the graph and ranking rules, for checking Spark jobs on small inputs."""

from collections import defaultdict
from itertools import pairwise


def build_adjacency(edge_rows):
    """Build a driver -> rival -> (laps, delta_per_lap) map from edge rows that include both directions."""
    graph = defaultdict(dict)
    for driver, rival, laps, delta in edge_rows:
        graph[driver][rival] = (laps, delta)
    return dict(graph)


def compute_hop_distances(graph, origin, excluded_edge=frozenset()):
    """Return the hop count from `origin` to each node reachable without traversing `excluded_edge`."""
    distances, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbor in graph.get(node, {}):
            if neighbor not in distances and {node, neighbor} != excluded_edge:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def chains(graph, origin, target, depth):
    """Return the chains used in a comparison, each as a tuple of nodes from `origin` to `target`."""
    if origin not in graph or target not in graph:
        return []
    target_neighbors = set(graph[target]) - {origin}
    candidates = [(origin, target)] if target in graph[origin] else []
    visited, frontier = {origin, target}, [(origin,)]
    while frontier and not (
        candidates and len(frontier[0]) + 2 > len(candidates[0]) + max(depth, 0)
    ):
        frontier = [
            (*chain, node)
            for chain in frontier
            for node in graph[chain[-1]]
            if node not in visited
        ]
        visited |= {chain[-1] for chain in frontier}
        candidates += [
            (*chain, target) for chain in frontier if chain[-1] in target_neighbors
        ]
        frontier = [chain for chain in frontier if chain[-1] not in target_neighbors]
    return candidates


def score(graph, chain):
    """Return a chain's (gap, weight): the sum of its edge deltas and its minimum lap count."""
    edges = [graph[a][b] for a, b in pairwise(chain)]
    return sum(delta for _, delta in edges), min(laps for laps, _ in edges)


def compare(graph, origin, target, depth=1):
    scores = [score(graph, chain) for chain in chains(graph, origin, target, depth)]
    return (
        sum(gap * weight for gap, weight in scores)
        / sum(weight for _, weight in scores)
        if scores
        else None
    )


def sorted_order(initial_order, swap_pairs):
    """Return the order after one bubble sort trial; `swap_pairs` holds the (left, right) pairs to swap."""
    order = list(initial_order)
    indices = [
        index for length in range(len(order), 1, -1) for index in range(length - 1)
    ]
    for index in indices * 3:
        if (order[index], order[index + 1]) in swap_pairs:
            order.insert(index, order.pop(index + 1))
    return order
