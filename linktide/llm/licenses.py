"""Detect license notices in text using an ordered table of regex rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linktide.llm.batches import batch_udf
from linktide.llm.documents import select_texts
from linktide.llm.license_rules import RULES, TOP_PRIORITY, LicenseRule

_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words bigint, "
    "detections array<struct<start: bigint, end: bigint, label: string, priority: int, pinned: boolean>>"
)


class Detection(NamedTuple):
    """A rule match spanning the zero-based word offsets ``[start, end)``."""

    start: int
    end: int
    label: str | None
    priority: int
    pinned: bool


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``(doc_id, n_words, detections, labels, score)`` for every row of ``docs``, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. ``detections``
    holds the matches kept by :func:`resolve_overlaps`, in text order. ``labels`` holds their sorted
    distinct labels, and ``score`` is their highest priority on a scale from 0 to 1.

    A null or empty text has no words, no detections and a score of 0. IDs are passed through unchanged,
    so they may be null or duplicated.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(LicenseScanner(rules))
    scan_type = pa.struct(to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA)))

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        return pa.array(
            [broadcast_scanner.value.scan(text) for text in texts.to_pylist()],
            scan_type,
        )

    scan_result = batch_udf(docs.sparkSession, scan_batch, _SCAN_SCHEMA)(
        F.col("text").cast("binary")
    )
    scanned = (
        select_texts(docs)
        .select("doc_id", scan_result.alias("found"))
        .select("doc_id", "found.*")
    )
    labels = F.sort_array(F.array_distinct("detections.label"))
    score = F.coalesce(F.array_max("detections.priority"), F.lit(0)) / TOP_PRIORITY
    return scanned.withColumns({"labels": labels, "score": score})


class LicenseScanner:
    """Rule matcher with a prefilter: a rule's regex runs only on texts containing one of its keywords."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = [
            (rule, re.compile(f" (?:{rule.pattern})(?= )".encode())) for rule in rules
        ]
        self._rules_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._rules_by_keyword[keyword].append(rule_id)
        self._keywords = frozenset(self._rules_by_keyword)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        candidate_ids = {
            rule_id
            for keyword in self._keywords.intersection(words)
            for rule_id in self._rules_by_keyword[keyword]
        }
        if not candidate_ids:
            return len(words), []
        padded_text = b" ".join([b"", *words, b""])
        rules = (self._rules[rule_id] for rule_id in sorted(candidate_ids))
        matches = [
            (rule, match.span())
            for rule, regex in rules
            for match in regex.finditer(padded_text)
        ]
        if not matches:
            return len(words), []
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
        word_spans = np.searchsorted(
            space_offsets, [span for _, span in matches]
        ).tolist()
        detections = (
            Detection(*span, rule.label, rule.priority, rule.pinned)
            for (rule, _), span in zip(matches, word_spans)
        )
        return len(words), resolve_overlaps(detections)


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Resolve overlapping detections by highest priority, then longest span, then input order.

    A detection is suppressed if it is contained in an accepted detection or overlaps an accepted one of
    higher priority. Pinned detections are always accepted. Unlabelled detections suppress others but are
    not returned.
    """
    accepted = []
    priority_by_position: dict[int, int] = {}
    max_end_by_position: dict[int, int] = {}
    for detection in sorted(detections, key=lambda d: (-d.priority, d.start - d.end)):
        positions = range(detection.start, detection.end)
        is_contained = max_end_by_position.get(detection.start, 0) >= detection.end
        overlaps_higher_priority = any(
            priority_by_position.get(position, 0) > detection.priority
            for position in positions
        )
        if detection.pinned or not (is_contained or overlaps_higher_priority):
            accepted.append(detection)
            for position in positions:
                priority_by_position.setdefault(position, detection.priority)
                max_end_by_position[position] = max(
                    max_end_by_position.get(position, 0), detection.end
                )
    return sorted(detection for detection in accepted if detection.label)
