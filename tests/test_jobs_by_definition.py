"""Test jobs against pure-Python reference implementations or hand-computed results on a small synthetic crawl."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import combinations, count

import numpy as np
import pytest
from pytest import approx

from linktide.cli import discover_jobs
from tests import brute_force
from tests.helpers import timestamp_at, collect_sorted_rows, write_crawl_dataset

JANUARY = timestamp_at(days=-28, seconds=-1)
MARCH = timestamp_at()

# Columns: source, target, weight, nofollow flag, observation timestamp.
LINKS = [
    ("a", "b", 2.0, False, JANUARY),
    ("a", "b", None, None, MARCH),
    ("a", "c", 0.5, True, JANUARY),
    ("a", "a", 1.0, False, None),
    ("b", "c", math.nan, False, JANUARY),
    ("c", "a", -1.0, False, MARCH),
    ("c", "d", 3.0, False, MARCH),
    ("d", "e", 1.0, False, MARCH),
    ("x", "y", 1.0, False, JANUARY),
    ("a", None, 1.0, False, MARCH),
    *(
        (src, dst, 1.0, False, None)
        for src, targets in [("m", "abcde"), ("n", "abcdef"), ("o", "abcdg")]
        for dst in targets
    ),
]
SITES = {
    "a": 1,
    "b": 1,
    "c": 2,
    "d": 2,
    "e": 3,
    "f": None,
    "m": 2,
    "n": 2,
    "o": 2,
    "z": 4,
}
STATUS = {"a": 200, "b": 404, "e": 410}
HOSTS = {1: "one.example", 2: None, 4: "FOUR.example"}
SAVED_RANK_STATE = {
    "a": (0.4, "bbce"),
    "b": (0.1, "c"),
    "c": (0.2, "ab"),
    "d": (0.2, "c"),
    "m": (0.3, "c"),
    "n": (0.05, ""),
}
SAVED_RANK_STATE |= {"z": (0.25, ""), "unlisted": (0.5, "")}

TABLES = {
    "crawl_links": LINKS,
    "crawl_nodes": [
        (node, site, f"/{node}", MARCH, STATUS.get(node))
        for node, site in SITES.items()
    ],
    "crawl_sites": list(HOSTS.items()),
    "topic_picks": [
        ("art", "c"),
        ("art", "c"),
        ("art", "x"),
        ("art", None),
        ("law", "b"),
        ("none", "stranger"),
    ],
    "spam_labels": [
        (node, label, MARCH)
        for node, label in zip("aaaddbbq", [False, False, True, True, None] * 2)
    ],
    "finished_steps": [(1, MARCH), (3, MARCH)],
    "rank_state_lines": [
        *[
            (1, "f", 1, "a 1.5 b"),
            (1, "f", 2, "b 0.5"),
            (3, "g", 1, "a 0.1 z"),
            (3, "g", 2, "e NaN"),
            (4, "f", 1, "a 9"),
        ],
        *(
            (3, "f", line_no, f"{node}\t{rank} {' '.join(links)}")
            for line_no, (node, (rank, links)) in enumerate(SAVED_RANK_STATE.items())
        ),
    ],
    "adjacency_lines": [
        ("f", line_no, line)
        for line_no, line in enumerate(["a b b q", "a c", "b c", "", "p", "x y"])
    ],
    "recrawl_lines": [
        (1, timestamp_at(hours=2), timestamp_at(hours=2), "a  c"),
        (2, timestamp_at(hours=1), timestamp_at(hours=9), "a d"),
        (3, timestamp_at(), timestamp_at(), "b c"),
        (4, timestamp_at(), timestamp_at(), "new"),
        (5, timestamp_at(), timestamp_at(), None),
    ],
    "link_events": [
        (event_id, op, src, "b", timestamp_at(hours=hour), timestamp_at())
        for event_id, op, src, hour in [
            (1, "remove", "a", 0),
            (2, "add", "a", 1),
            (2, "add", "a", 1),
            (3, "add", "a", 2),
            (4, "remove", "a", 3),
            (5, "add", "a", 3),
            (7, "remove", "b", 5),
            (6, "add", "b", 5),
            (8, "ADD", "c", 0),
        ]
    ],
}

EDGES = [link[:2] for link in LINKS if link[1]]
NODES = sorted({*SITES, *brute_force.edge_endpoints(EDGES)})
TARGETS = {node: {dst for src, dst in EDGES if src == node} for node in NODES}
SOURCES = {node: {src for src, dst in EDGES if dst == node} for node in NODES}
OUT_DEGREE, IN_DEGREE = map(Counter, zip(*EDGES))
REVERSED_EDGES = [(dst, src) for src, dst in EDGES]
CROSS_SITE_LINKS = [
    (SITES[src], SITES[dst])
    for src, dst in EDGES
    if SITES.get(src) and SITES.get(dst) and SITES[src] != SITES[dst]
]
TRUSTED, SPAM = "ab", "d"


def iterate_pagerank(edges, ranks, teleport, damping=0.85):
    """Yield the ranks after each PageRank iteration. Edges are (src, dst) or (src, dst, weight) tuples."""
    edges = [(*edge, 1)[:3] for edge in edges]
    out_weights = {
        node: sum(weight for src, _, weight in edges if src == node) for node in ranks
    }
    while True:
        mass = defaultdict(float)
        for src, dst, weight in edges:
            mass[dst] += ranks[src] * weight / out_weights[src] if weight else 0
        ranks = {
            node: (1 - damping) * teleport.get(node, 0) + damping * mass[node]
            for node in ranks
        }
        yield ranks


def run_ten_iterations(edges, nodes, teleport=None, damping=0.85):
    initial_ranks = {
        node: 1.0 if teleport is None else teleport.get(node, 0) for node in nodes
    }
    steps = iterate_pagerank(
        edges,
        initial_ranks,
        dict.fromkeys(nodes, 1 / len(nodes)) if teleport is None else teleport,
        damping,
    )
    return [next(steps) for _ in range(10)][-1]


def run_until_converged(edges, ranks):
    for iterations, next_ranks in zip(
        count(1), iterate_pagerank(edges, ranks, dict.fromkeys(ranks, 1 / len(ranks)))
    ):
        if all(abs(next_ranks[node] - ranks[node]) < 0.001 for node in ranks):
            return next_ranks, iterations
        ranks = next_ranks


def rank_weighted():
    effective_weights = [
        0 if nofollow else 1 if weight is None else weight if weight > 0 else 0
        for *_, weight, nofollow, _ in LINKS
    ]
    return run_ten_iterations(
        [
            (*link[:2], weight)
            for link, weight in zip(LINKS, effective_weights)
            if link[1]
        ],
        NODES,
    ).items()


def rank_by_topic():
    for topic, teleport in {"art": {"c": 0.5, "x": 0.5}, "law": {"b": 1.0}}.items():
        yield from (
            (topic, node, rank)
            for node, rank in run_ten_iterations(EDGES, NODES, teleport).items()
            if rank
        )


def rank_by_month():
    previous_ranks = {}
    for month, cutoff in {date(2025, 1, 1): JANUARY, date(2025, 3, 1): MARCH}.items():
        edges = [
            (src, dst)
            for src, dst, *_, seen_at in LINKS
            if dst and seen_at and seen_at <= cutoff
        ]
        ranks = run_ten_iterations(edges, brute_force.edge_endpoints(edges))
        yield from [
            (month, node, rank, previous_ranks.get(node))
            for node, rank in ranks.items()
        ]
        previous_ranks = ranks


def rank_damping_sweep():
    for damping_percent in (50, 70, 85, 95):
        ranks = run_ten_iterations(EDGES, NODES, damping=damping_percent / 100)
        ranked_nodes = sorted(NODES, key=lambda node: -np.float32(ranks[node]))
        yield from (
            (damping_percent, node, ranks[node], position)
            for position, node in enumerate(ranked_nodes, 1)
        )


def rank_warm_start():
    initial_ranks = {
        node: (
            SAVED_RANK_STATE[node][0] if node in SAVED_RANK_STATE else 0.15 / len(NODES)
        )
        for node in NODES
    }
    ranks, iterations = run_until_converged(EDGES, initial_ranks)
    return [
        (node, rank, iterations, node in SAVED_RANK_STATE)
        for node, rank in ranks.items()
    ]


def rank_trusted_share():
    ranks, trusted_ranks = (
        run_ten_iterations(EDGES, NODES, dict.fromkeys(nodes, 1 / len(NODES)))
        for nodes in (NODES, TRUSTED)
    )
    return [
        (node, ranks[node], trusted_ranks[node], trusted_ranks[node] / ranks[node])
        for node in NODES
    ]


def rank_distrust():
    return [
        (node, score, node == SPAM)
        for node, score in run_ten_iterations(
            REVERSED_EDGES, NODES, {SPAM: 1.0}
        ).items()
    ]


def hubs_authorities():
    adjacency = np.array([[EDGES.count((src, dst)) for dst in NODES] for src in NODES])
    hubs = np.ones(len(NODES))
    for _ in range(10):
        authorities = hubs @ adjacency / (hubs @ adjacency).sum()
        hubs = adjacency @ authorities / (adjacency @ authorities).sum()
    return zip(NODES, hubs.tolist(), authorities.tolist())


def rank_sites():
    out_degrees, in_degrees = map(Counter, zip(*CROSS_SITE_LINKS))
    ranks = run_ten_iterations(CROSS_SITE_LINKS, [1, 2, 3, 4])
    return [
        (site, HOSTS.get(site), in_degrees[site], out_degrees[site], rank)
        for site, rank in ranks.items()
    ]


def rank_within_sites():
    for site in (1, 2, 3, 4):
        initial_ranks = {node: 1.0 for node in SITES if SITES[node] == site}
        ranks, iterations = run_until_converged(
            [edge for edge in EDGES if initial_ranks.keys() >= set(edge)], initial_ranks
        )
        yield from ((node, site, rank, iterations) for node, rank in ranks.items())


def site_rank_report():
    return [
        (1, "one.example", 2, 0.5, 0.25, "a", 0.4),
        (2, None, 4, 0.75, 0.375, "m", 0.3),
        (4, "FOUR.example", 1, 0.25, 0.125, "z", 0.25),
    ]


def site_link_exchange():
    return [(1, 2, 2, 7, 9 / 12)]


def broken_link_loss():
    return [(1, 5, 3, 2, 0.3), (2, 4, 1, 1, 0.1)]


def crawl_frontier():
    return [
        ("m", 2, "/m", 0.3, 1),
        ("z", 4, "/z", 0.25, 2),
        ("c", 2, "/c", 0.2, 3),
        ("d", 2, "/d", 0.2, 4),
    ]


def weak_components():
    for node in NODES:
        component = brute_force.reachable_nodes(EDGES + REVERSED_EDGES, node)
        yield node, min(component), len(component), sum(
            src in component for src, _ in EDGES
        )


def link_depth():
    depth_and_seed = {
        "b": (0, "b"),
        "c": (0, "c"),
        "x": (0, "x"),
        "a": (1, "c"),
        "d": (1, "c"),
        "e": (2, "c"),
        "y": (1, "x"),
    }
    return [(node, *depth_and_seed.get(node, (None, None))) for node in NODES]


def link_triangles():
    adjacency = {node: (TARGETS[node] | SOURCES[node]) - {node} for node in NODES}
    for node, neighbours in adjacency.items():
        triangle_flags = [
            second in adjacency[first] for first, second in combinations(neighbours, 2)
        ]
        if neighbours:
            yield node, len(neighbours), sum(triangle_flags), sum(triangle_flags) / max(
                len(triangle_flags), 1
            )


def cocited_nodes():
    for node in NODES:
        cocitations = {
            other: len(SOURCES[node] & SOURCES[other] - {node, other})
            for other in NODES
            if other != node
        }
        related_nodes = sorted(
            (other for other in cocitations if cocitations[other] >= 3),
            key=lambda other: -cocitations[other],
        )
        yield from (
            (node, position, other, cocitations[other])
            for position, other in enumerate(related_nodes[:5], 1)
        )


def approx_mirror_nodes():
    return [("m", "n", 5, 5 / 6)]


def degree_profile():
    node_types = {
        (0, 0): "isolated",
        (0, 1): "dead_end",
        (1, 0): "orphan",
        (1, 1): "inner",
    }
    for node in NODES:
        degrees = (OUT_DEGREE[node], IN_DEGREE[node])
        neighbour_counts = (len(TARGETS[node]), len(SOURCES[node]))
        yield node, *degrees, *neighbour_counts, EDGES.count((node, node)), node_types[
            tuple(map(bool, degrees))
        ], node in SITES


def degree_distribution():
    for direction, degree_by_node in {"in": IN_DEGREE, "out": OUT_DEGREE}.items():
        degrees = [degree_by_node[node] for node in NODES]
        for degree in set(degrees):
            tail_degrees = [other for other in degrees if other >= degree]
            yield direction, degree, degrees.count(degree), len(tail_degrees), sum(
                tail_degrees
            ) / len(EDGES)


def crawl_diff():
    old_adjacency = {
        "a": {"b", "q"},
        "b": {"c"},
        "x": {"y"},
        **dict.fromkeys("cpqy", set()),
    }
    for node in {*old_adjacency, *NODES}:
        old_targets = old_adjacency.get(node, set())
        new_targets = TARGETS.get(node, set())
        presence = (
            "new" if node not in old_adjacency else "both" if node in NODES else "old"
        )
        yield node, presence, len(old_targets & new_targets), len(
            new_targets - old_targets
        ), len(old_targets - new_targets)


def top_contributors():
    contributors_to_c = [
        ("c", 1, "m", 0.3, 3 / 7),
        ("c", 2, "d", 0.2, 2 / 7),
        ("c", 3, "a", 0.1, 1 / 7),
    ]
    return [
        ("a", 1, "c", 0.1, 1.0),
        ("b", 1, "a", 0.2, 2 / 3),
        ("b", 2, "c", 0.1, 1 / 3),
        *contributors_to_c,
        ("e", 1, "a", 0.1, 1.0),
    ]


def rank_mass_audit():
    return [
        (1, 2, 1, 2.0, 0.5, 0.15 + 0.85 * 1.5, 2.0),
        (3, 8, 3, 2.0, 0.8, 0.15 + 0.85 * 1.2, None),
    ]


def link_history():
    return [
        (2, "a", "b", timestamp_at(hours=1), timestamp_at(hours=3)),
        (5, "a", "b", timestamp_at(hours=3), None),
        (6, "b", "b", *[timestamp_at(hours=5)] * 2),
    ]


def merge_recrawl():
    recrawled_rows = [
        ("a", "c", "replaced", timestamp_at(hours=2)),
        ("b", "c", "confirmed", timestamp_at()),
        ("new", "", "inserted", timestamp_at()),
    ]
    return [*recrawled_rows, ("p", "", "kept", None), ("x", "y", "kept", None)]


JOBS_WITH_REFERENCE = {
    name: job for name, job in discover_jobs().items() if name in globals()
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently in separate Spark sessions and yield their futures by job name."""
    data_dir = write_crawl_dataset(tmp_path_factory.mktemp("crawl"), **TABLES)
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job: collect_sorted_rows(job(spark.newSession(), data_dir)),
                JOBS_WITH_REFERENCE[name],
            )
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_job_matches_reference(results, name):
    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    expected = sorted(map(tuple, globals()[name]()), key=non_float_sort_key)
    expected_approx = [
        tuple(approx(value) if isinstance(value, float) else value for value in row)
        for row in expected
    ]
    assert (
        sorted(results[name].result(), key=non_float_sort_key) == expected_approx != []
    )
