"""A small synthetic crawl dataset with edge-case rows and one hot key per table."""

import random

from tests.helpers import timestamp_at

_random = random.Random(7)

EDGE_CASE_IDS = [
    *("7", "007", "Doc", "doc", "x:1", "p->q", "|bar", '"q",1'),
    "z\N{LATIN SMALL LETTER E WITH ACUTE}",
    "ze\N{COMBINING ACUTE ACCENT}",
    "a\N{NO-BREAK SPACE}b",
    "\N{FULLWIDTH LATIN SMALL LETTER N}",
    *(
        "\U00020bb7",
        "end\N{LINE SEPARATOR}",
        "bell\x07",
        "bell",
        "9" * 39,
        "9" * 38 + "8",
        "null",
        "{brace}",
        "100%s",
    ),
]
IDS = EDGE_CASE_IDS + [f"n{i}" for i in range(24)]
SOURCES = IDS[::3]
HUB, DIRECTORIES = "7", SOURCES[1:5]


def _random_targets(max_count: int) -> list[str]:
    return [
        _random.choice([HUB, *_random.choices(IDS, k=5)])
        for _ in range(_random.randint(0, max_count))
    ]


def _join_with_random_whitespace(*tokens: str) -> str:
    whitespace = ["", " ", "\t"], [" ", " ", "  ", "\t", " \x0b", "\f"]
    return _random.choice(whitespace[0]) + "".join(
        token + _random.choice(whitespace[1]) for token in tokens
    )


def _generate_adjacency_lines() -> list[tuple]:
    lines = [
        _join_with_random_whitespace(
            node, *(_random_targets(8) if node in SOURCES else [])
        )
        for node in IDS[:-3]
    ]
    lines += ["", " \t", "twin n1 n2", "twin  n1\tn2 "]
    lines += ["tie n1 bell\x07", "tie n1 bell", "tie n9", "self self self n1 n2"]
    lines += ["again n1"] * 20 + ["lost nowhere nowhere"]
    return [(f"graph-{i % 3}.txt", i // 3 + 1, line) for i, line in enumerate(lines)]


def _generate_rank_state_lines() -> list[tuple]:
    valid_ranks = [
        "0.0125",
        "0.0125",
        "0.0125",
        "4.7E-4",
        "+.5",
        "2.",
        "0",
        "1e-2",
        "0.30000000001",
        "0.3",
    ]
    invalid_ranks = [
        "NaN",
        "Infinity",
        "0.1null",
        "0,25",
        "3.1E",
        "1.0E999",
        "1.5d",
        "0x1p3",
    ]
    invalid_ranks += ["\N{ARABIC-INDIC DIGIT THREE}", "1\N{LINE SEPARATOR}"]
    rows = []
    for step in (-1, 2, 5, 7, 8):
        nodes = _random.sample(IDS, len(IDS) - 4) + [HUB] * 15
        lines = [
            _join_with_random_whitespace(
                node,
                _random.choice(valid_ranks),
                *(_random_targets(6) if node in SOURCES else []),
            )
            for node in nodes
        ]
        lines += [f"bad{i} {rank} n1" for i, rank in enumerate(invalid_ranks)]
        lines += ["", " ", "rankless", "minus -0.25 n1"]
        rows += [
            (step, f"state-{i % 2}", i // 2 + 1, line) for i, line in enumerate(lines)
        ]
    return rows


def _generate_crawl_links() -> list[tuple]:
    edges = [(source, target) for source in SOURCES for target in _random_targets(8)]
    edges += [
        (source, target) for source in DIRECTORIES for target in _random.sample(IDS, 30)
    ]
    edges += [
        (f"mirror{i}", target) for i in range(7) for target in IDS[1 : 9 + i // 3]
    ]
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(4)] + [(HUB, "chain0")]
    edges += [("copy", "n1")] * 100 + [
        (None, "n1"),
        ("n1", None),
        (None, None),
        (HUB, ""),
        (HUB, "n1 "),
        ("", "n2"),
    ]
    weights = [None, 1.0, 0.5, 3.25, 0.0, -1.0, float("nan"), float("inf")]
    timestamps = [
        None,
        timestamp_at(days=-100),
        timestamp_at(days=-28, microseconds=-1),
        timestamp_at(days=-28),
        timestamp_at(microseconds=-1),
        timestamp_at(days=-21000),
    ]
    return [
        (*edge, *map(_random.choice, (weights, [None, False, False, True], timestamps)))
        for edge in edges
    ]


def _generate_crawl_nodes() -> list[tuple]:
    redirects = {"n1": "n2", "n2": "n4", "n4": "n5", "n5": "unlisted"}
    redirects |= {"n7": "n7", "n8": "n10", "n10": "n11", "n11": "n10"}
    redirects |= {f"n{i}": "n1" for i in range(13, 20)}
    site_ids = [1, 1, 1, -2, 3, 10**12, None]
    statuses = [None, None, 200, 404, 410, 503]
    timestamps = [None, timestamp_at(days=-60), timestamp_at(days=-5)]
    return [
        (
            node,
            _random.choice(site_ids),
            None,
            _random.choice(timestamps),
            _random.choice(statuses),
            redirects.get(node),
        )
        for node in [*IDS[:-2], "alone", "", "two words"]
    ]


def _generate_link_events() -> list[tuple]:
    rows = []
    for event_id in _random.sample(range(1000), 240):
        link = _random.choice(
            [
                ("copy", "n1"),
                (_random.choice(IDS), HUB),
                tuple(_random.choices(IDS, k=2)),
            ]
        )
        offset_minutes = _random.choice([0, 1440, 2880]) + 15 * _random.randint(-3, 3)
        delay_minutes = _random.choice([-5, 0, 1, 60, 61, 4000])
        op = _random.choice(["add", "add", "remove"])
        rows.append(
            (
                event_id,
                op,
                *link,
                timestamp_at(minutes=offset_minutes),
                timestamp_at(minutes=offset_minutes + delay_minutes),
            )
        )
    invalid_events = [
        (None, "a", "b", timestamp_at()),
        ("ADD", "a", "b", timestamp_at()),
    ]
    invalid_events += [
        ("add", None, "b", timestamp_at()),
        ("add", "a", None, timestamp_at()),
        ("add", "a", "b", None),
    ]
    return (
        rows
        + rows[:10]
        + rows[:1] * 60
        + [(1000 + i, *row, timestamp_at()) for i, row in enumerate(invalid_events)]
    )


def _generate_recrawl_lines() -> list[tuple]:
    lines = [
        _join_with_random_whitespace(
            _random.choice([HUB, *_random.choices(IDS, k=2)]), *_random_targets(4)
        )
        for _ in range(40)
    ]
    lines += [None, "", " ", "twin n1  n2", "newcomer stranger", "tie bell\x07 n1"]
    rows = [
        (
            i,
            timestamp_at(hours=_random.randint(0, 5)),
            timestamp_at(hours=_random.randint(0, 72)),
            line,
        )
        for i, line in enumerate(lines)
    ]
    return rows + rows[:8]


EDGE_CASE_TABLES = {
    "adjacency_lines": _generate_adjacency_lines(),
    "rank_state_lines": _generate_rank_state_lines(),
    "finished_steps": [(step, timestamp_at()) for step in (7, -1, 3, 5)],
    "recrawl_lines": _generate_recrawl_lines(),
    "crawl_nodes": _generate_crawl_nodes(),
    "crawl_links": _generate_crawl_links(),
    "crawl_sites": [(1, "One.example"), (-2, None), (99, "unused.example")],
    "link_events": _generate_link_events(),
    "topic_picks": [
        *(("a", node) for node in (HUB, HUB, SOURCES[2])),
        *(("A", "alone"), ("", "n1"), ("b", None), ("gone", "stranger")),
    ],
    "spam_labels": [
        (
            *map(_random.choice, ([*IDS, "stranger"], [True, False, False, None])),
            timestamp_at(days=-_random.randint(1, 90)),
        )
        for _ in range(70)
    ],
}
