import random
import re
from re import _constants as syntax
from re import _parser

import pytest

from linktide.llm import jobs
from linktide.llm.license_rules import RULES
from linktide.llm.licenses import (
    Detection,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sorted_rows,
    write_corpus,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SCANNER = LicenseScanner(RULES)


def generate_matching_text(parsed_pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regular expression."""
    parts = []
    for opcode, operand in parsed_pattern:
        if opcode is syntax.LITERAL:
            parts.append(chr(operand))
        elif opcode is syntax.RANGE:
            parts.append(chr(rng.randint(*operand)))
        elif opcode is syntax.CATEGORY:
            parts.append("7")
        elif opcode is syntax.IN:
            parts.append(generate_matching_text([rng.choice(operand)], rng))
        elif opcode is syntax.BRANCH:
            parts.append(generate_matching_text(rng.choice(operand[1]), rng))
        else:
            min_repeats, max_repeats, subpattern = operand
            parts += [
                generate_matching_text(subpattern, rng)
                for _ in range(rng.randint(min_repeats, min(max_repeats, 3)))
            ]
    return "".join(parts)


def test_every_rule_matches_and_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    assert len(RULES) > 200
    for rule in RULES:
        examples = {
            generate_matching_text(_parser.parse(rule.pattern), rng) for _ in range(40)
        }
        assert all(
            set(rule.keywords.split()) & set(example.split()) for example in examples
        ), rule
        label_sets = [
            {detection.label for detection in SCANNER.scan(example.encode())[1]}
            for example in examples
        ]
        assert all(
            rule.label in labels if rule.label else not labels for labels in label_sets
        ), rule


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the GNU General Public License, version 3.", ["gpl-3"]),
        ("the GNU Lesser General Public License", ["lgpl"]),
        ("GNU Lesser General Public License, version 2.1 or later", ["lgpl-2.1"]),
        ("GNU Affero General Public License v3.0", ["agpl-3"]),
        ("// SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc", "cc-by-nc-sa"]),
        (
            "This is not licensed under the Apache License, nor compatible with the GNU GPL.",
            [],
        ),
        ("Not released under the MIT License", ["mit"]),
        (
            "Copyright (c) 2020 Somebody. Tous droits réservés.",
            ["copyright", "all-rights-reserved"],
        ),
        ("Submit licenses mit Freunden", []),
    ],
)
def test_most_specific_match_takes_precedence(text, labels):
    assert [detection.label for detection in SCANNER.scan(text.encode())[1]] == labels


def test_resolves_overlaps_by_priority_containment_and_order():
    first, tied, contained, overlapping = (
        Detection(*span, 50, False)
        for span in [(0, 4, "a"), (0, 4, "b"), (1, 3, "c"), (3, 6, "d")]
    )
    low_priority = Detection(5, 9, "e", 40, False)
    pinned = Detection(1, 2, "f", 1, True)
    assert resolve_overlaps(
        [low_priority, first, tied, contained, overlapping, pinned]
    ) == [first, pinned, overlapping]


def test_report_counts_every_occurrence_of_pinned_phrases(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *LICENSE_PHRASES,
        "CC_BY-NC",
        "Under\nthe MIT",
        "license",
        "écc by nc",
        "cc\xa0by nc",
        "sa 4.0",
        "not licensed",
        "0",
    ]
    rows = [
        (
            doc_id,
            "".join(
                fragment + rng.choice([" ", ", ", ""])
                for fragment in rng.choices(fragments, k=9)
            ),
        )
        for doc_id in range(80)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (100, f"{LONG_TEXT} cc by nc"),
        (101, "CC BY-NC " * 20_000),
    ]

    def build_expected_row(doc_id, text):
        lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        ngrams = [
            (start, " ".join(words[start : start + n]))
            for n in (3, 4)
            for start in range(len(words) - n + 1)
        ]
        labels_by_position = {
            start: LICENSE_PHRASES[phrase]
            for start, phrase in ngrams
            if phrase in LICENSE_PHRASES
        }
        span = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        return (
            doc_id,
            len(words),
            len(labels_by_position),
            *span,
            ",".join(sorted(set(labels_by_position.values()))),
        )

    report_rows = jobs.license_report(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert sorted_rows(row[:6] for row in report_rows) == sorted_rows(
        build_expected_row(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report_rows
    )
    assert all(
        0 < row.score <= 1 if row.labels else row.score == 0 for row in report_rows
    )


def test_handles_extra_columns_and_empty_input(spark):
    result_df = scan_licenses(make_documents_df(spark, [(1, "MIT licence")])).drop(
        "detections"
    )
    assert sorted_rows(result_df) == [(1, 2, ["mit"], 0.6)]
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
