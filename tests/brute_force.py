"""Slow, obvious versions of the graph algorithms, for small graphs given as edge lists."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np


def random_edges(
    seed: int, nodes: int, edges: int, hub_share: float = 0.0
) -> list[tuple[str, str]]:
    """Random edges, repeats and self-links included. Node ``n0`` is each end with the chance ``hub_share``."""
    chance = random.Random(seed)

    def end() -> str:
        return "n0" if chance.random() < hub_share else f"n{chance.randrange(nodes)}"

    return [(end(), end()) for _ in range(edges)]


def ends_of(edges) -> list[str]:
    return sorted({end for edge in edges for end in edge})


def step(edges, ranks: dict[str, float], damping: float = 0.85) -> dict[str, float]:
    out_degree = Counter(src for src, _ in edges)
    mass = defaultdict(float)
    for src, dst in edges:
        mass[dst] += ranks[src] / out_degree[src]
    return {node: (1 - damping) / len(ranks) + damping * mass[node] for node in ranks}


def personalised_ranks(edges, nodes: list[str], damping: float = 0.85) -> np.ndarray:
    """The solved model: column j holds every node's score for a surfer who always restarts at node j."""
    index = {node: i for i, node in enumerate(nodes)}
    out_degree = Counter(src for src, _ in edges)
    moves = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        moves[index[dst], index[src]] += 1 / out_degree[src]
    return (1 - damping) * np.linalg.inv(np.eye(len(nodes)) - damping * moves)


def reachable(edges, start: str) -> set[str]:
    targets = defaultdict(set)
    for src, dst in edges:
        targets[src].add(dst)
    seen, frontier = {start}, {start}
    while frontier:
        frontier = set().union(*(targets[node] for node in frontier)) - seen
        seen |= frontier
    return seen


def strong_components(edges, nodes) -> dict[str, str]:
    reach = {node: reachable(edges, node) for node in nodes}
    return {
        node: min(other for other in reach[node] if node in reach[other])
        for node in nodes
    }


def bow_tie(edges, nodes) -> dict[str, tuple[str, str]]:
    component = strong_components(edges, nodes)
    sizes = Counter(component.values())
    core = min(sizes, key=lambda name: (-sizes[name], name))
    backwards = [(dst, src) for src, dst in edges]
    regions = {
        "core": {node for node in nodes if component[node] == core},
        "in": reachable(backwards, core),
        "out": reachable(edges, core),
        "tendril": reachable([*edges, *backwards], core),
        "island": set(nodes),
    }
    return {
        node: (component[node], next(name for name in regions if node in regions[name]))
        for node in nodes
    }


def traps(edges) -> dict[str, tuple[int, int, int]]:
    component = strong_components(edges, ends_of(edges))
    between = [(component[src], component[dst]) for src, dst in edges]
    inner = Counter(dst for src, dst in between if src == dst)
    entering = Counter(dst for src, dst in between if src != dst)
    leaking = {src for src, dst in between if src != dst}
    sizes = Counter(component.values())
    return {
        name: (sizes[name], inner[name], entering[name])
        for name in inner.keys() - leaking
    }


def cores(edges) -> dict[str, tuple[int, int]]:
    """Each node's core number and its neighbours in that core, by peeling off the node with the fewest."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    left, core, k = {node: len(others) for node, others in neighbours.items()}, {}, 0
    while left:
        node = min(left, key=left.get)
        k = core[node] = max(k, left.pop(node))
        for other in neighbours[node] & left.keys():
            left[other] -= 1
    return {
        node: (k, sum(core[other] >= k for other in neighbours[node]))
        for node, k in core.items()
    }


def betweenness(edges) -> dict[str, float]:
    """Exact betweenness over all ordered pairs, with one search per node (Brandes, 2001)."""
    edges = {(src, dst) for src, dst in edges if src != dst}
    targets = defaultdict(list)
    scores = dict.fromkeys(ends_of(edges), 0.0)
    for src, dst in edges:
        targets[src].append(dst)
    for start in list(targets):
        order, depth, paths, share = [start], {start: 0}, Counter({start: 1}), {}
        for node in order:
            for target in targets[node]:
                if target not in depth:
                    depth[target] = depth[node] + 1
                    order.append(target)
                if depth[target] > depth[node]:
                    paths[target] += paths[node]
        for node in reversed(order[1:]):
            onward = (target for target in targets[node] if depth[target] > depth[node])
            share[node] = sum(
                paths[node] / paths[target] * (1 + share[target]) for target in onward
            )
            scores[node] += share[node] / (len(scores) * (len(scores) - 1))
    return scores


def modularity(edges, community: dict[str, str]) -> float:
    links = {(src, dst) for src, dst in edges if src != dst}
    volume = Counter(community[end] for link in links for end in link)
    inside = sum(community[src] == community[dst] for src, dst in links)
    return inside / len(links) - sum(
        (ends / (2 * len(links))) ** 2 for ends in volume.values()
    )


def area_under_roc(positives, negatives) -> float:
    margins = np.subtract.outer(np.asarray(positives), np.asarray(negatives))
    return float((margins > 0).mean() + (margins == 0).mean() / 2)
