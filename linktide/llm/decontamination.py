"""Detect verbatim or reworded benchmark items in training documents.

A document window matches an item if they share enough words in order. A matching window can omit only a
bounded number of the item's words, so it must contain several of the rarest. Counting those prunes most
windows with no false negatives. The remaining candidates are verified by longest common subsequence (LCS).
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linktide.llm.batches import (
    group_indices,
    positions_in_group,
    configure_workers,
    find_runs,
    group_offsets,
)
from linktide.llm.documents import (
    row_key,
    select_texts,
    sanitize_text,
    exclude_documents,
)
from linktide.llm.words import Words
from linktide.plans.literals import literal_table
from linktide.plans.staging import materialize, stage

BENCHMARK_BLOCK_BYTES = 2 << 20

_ANSWER_MARKER = re.compile(r"(?im)(?:\banswer|^\s*a)\s*:")
_FALLBACK_ANSWER_WORDS = 4
_DISTINCTIVE_WORDS = 8
_RARE_WORDS = 5
_HIT_BATCH_SIZE = 1 << 18
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "near_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    Overlap is the LCS length of the item and a document window, divided by the item's word count. Windows
    start at every word and fit the item, half its length on either side, and its answer. The overlap must
    reach ``min_overlap``, or ``min_overlap_with_answer`` if the window contains the answer verbatim, and
    cover at least eight words or the whole item. Items shorter than ``min_item_words`` are skipped, since
    they could appear in any text by chance.
    """

    min_overlap: float = 0.75
    min_overlap_with_answer: float = 0.5
    min_item_words: int = 4


class BenchmarkItem(NamedTuple):
    """A benchmark item and its answer, as word hashes."""

    item_id: int | None
    words: list[int]
    answer: list[int]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, text_hash, item_id, overlap, answer_found, near_word)`` per document-item match.

    ``benchmark`` has an integer ``item_id``, a ``text`` and optionally an ``answer``. The answer defaults
    to whatever follows the text's last "Answer:" or "A:", falling back to its last four words. Case and
    punctuation are ignored. The benchmark is broadcast in blocks of about ``block_bytes`` of text,
    each of which requires one scan of the documents. The documents are never shuffled.

    Null and empty texts never match on either side. Ids are passed through, so they may be null or
    duplicated. Duplicate documents each produce their own rows, while items are deduplicated.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    answer = benchmark["answer"] if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        sanitize_text(F.col("text")),
        sanitize_text(answer),
    )
    items = items.toDF("item_id", "text", "answer").where("text <> ''").distinct()
    items = stage(items, size=F.sum(F.octet_length("text") + F.octet_length("answer")))
    if not items.count:
        return literal_table(spark, [], from_arrow_schema(_LEAK_SCHEMA).toDDL())

    configure_workers(spark)
    n_blocks = math.ceil(items.metrics["size"] / block_bytes)

    def search_block(block_idx: int) -> DataFrame:
        block = items.rows.where(
            F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block_idx
        ).toArrow()
        block = block.sort_by([(name, "ascending") for name in block.column_names])
        finder = spark.sparkContext.broadcast(
            _LeakFinder(_parse_items(block), criteria)
        )
        leaks = texts.mapInArrow(
            lambda batches: map(finder.value.leaks_in, batches),
            from_arrow_schema(_LEAK_SCHEMA),
        )
        leaks = materialize(leaks)
        finder.unpersist()
        return leaks

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, overlap, answer_found)`` for every row of ``docs``.

    The last three columns describe the :func:`find_leaks` match with the highest overlap, with ties broken
    by smallest item id. For an uncontaminated document they are null, 0 and false.
    """
    best_match = F.min(
        F.struct((-F.col("overlap")).alias("shortfall"), "item_id", "answer_found")
    )
    leaks = find_leaks(docs, benchmark, criteria).distinct().groupBy(row_key())
    leaks = leaks.agg(F.count("*").alias("n_items"), best_match.alias("best"))
    report = select_texts(docs).select(row_key()).join(leaks, "key", "left")
    return report.selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(-best.shortfall, 0) AS overlap",
        "coalesce(best.answer_found, false) AS answer_found",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    return exclude_documents(
        docs,
        stage(
            find_leaks(docs, benchmark, criteria)
            .select("doc_id", "text_hash")
            .distinct()
        ),
    )


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the bit-parallel LCS length, packing each DP table row into one integer (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    row = full_mask = (1 << len(left)) - 1
    for match_mask in filter(None, map(match_masks.get, right)):
        matched_bits = row & match_mask
        row = (row + matched_bits | row - matched_bits) & full_mask
    return len(left) - row.bit_count()


class _LeakFinder:
    """Matcher for one block of items, with each item's window width and minimum LCS length precomputed."""

    def __init__(self, items: Sequence[BenchmarkItem], criteria: LeakCriteria):
        self._items = [
            item for item in items if len(item.words) >= max(1, criteria.min_item_words)
        ]
        self._criteria = criteria
        self._sizes = sizes = np.array(
            [len(item.words) for item in self._items], np.int64
        )
        self._widths = (
            sizes
            + sizes // 2 * 2
            + np.array([len(item.answer) for item in self._items], np.int64)
        )
        min_ratio = min(criteria.min_overlap, criteria.min_overlap_with_answer)
        self._needed = np.maximum(
            np.minimum(sizes, _DISTINCTIVE_WORDS),
            np.ceil(min_ratio * sizes).astype(np.int64),
        )
        # Any value from 1 to _needed gives the same results. Higher values count more hits but verify fewer windows.
        self._needed_rare = np.minimum(self._needed, _RARE_WORDS + self._needed // 8)
        words = np.array(
            [word for item in self._items for word in item.words], np.uint32
        )
        self._vocabulary, self._terms = np.unique(words, return_inverse=True)

    def leaks_in(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"].to_pylist())
        hashes = words.hashes()
        offsets = group_offsets(words.sizes)
        leaks = []
        for (row, item_idx), candidates in groupby(
            self._candidates(hashes, words.sizes), itemgetter(0, 1)
        ):
            item = self._items[item_idx]
            doc_words = hashes[offsets[row] : offsets[row] + words.sizes[row]]
            if best := self._best_window(
                item_idx, doc_words, [candidate[2:] for candidate in candidates]
            ):
                leaks.append(
                    (
                        batch["doc_id"][row].as_py(),
                        batch["text_hash"][row].as_py(),
                        item.item_id,
                        *best,
                    )
                )
        return pa.RecordBatch.from_pylist(
            [dict(zip(_LEAK_SCHEMA.names, leak)) for leak in leaks], _LEAK_SCHEMA
        )

    def _candidates(
        self, hashes: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, item index, first start, last start) for each run of windows with enough rare words."""
        word_rows = group_indices(sizes)
        offsets = group_offsets(sizes)
        for items, positions, prev_pos in self._hits(hashes):
            # Each hit covers an interval of window starts. Shift by item so different items never overlap.
            starts = np.maximum(
                np.maximum(positions - self._widths[items], prev_pos) + 1,
                offsets[word_rows[positions]],
            )
            shifts = items * len(hashes)
            starts = np.sort(shifts + starts)
            ends = np.sort(shifts + positions)
            # With both endpoints sorted, n intervals overlap wherever starts[i + n - 1] <= ends[i].
            start_idx = np.arange(len(items)) + self._needed_rare[items] - 1
            starts = np.append(starts, np.iinfo(np.int64).max).take(
                start_idx, mode="clip"
            )
            matches = np.flatnonzero(starts <= ends)
            items = items[matches]
            lows = starts[matches] - shifts[matches]
            highs = ends[matches] - shifts[matches]
            rows = word_rows[highs]
            is_run_start = np.ones(len(matches), bool)
            is_run_start[1:] = (
                (items[1:] != items[:-1])
                | (rows[1:] != rows[:-1])
                | (lows[1:] > highs[:-1] + 1)
            )
            idx, lengths = find_runs(np.cumsum(is_run_start))
            columns = (
                rows[idx],
                items[idx],
                lows[idx] - offsets[rows[idx]],
                highs[idx + lengths - 1] - offsets[rows[idx]],
            )
            yield from zip(*(column.tolist() for column in columns))

    def _hits(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of rare-word hits as (item index, position, earlier position or -1) arrays.

        An item is never split across batches. A hit does not count in windows that include the earlier
        position, because they already contain the maximum number of occurrences counted for that word.
        """
        postings = np.sort(
            hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
        )
        words = (postings >> 32).astype(np.uint32)
        positions = postings.astype(np.uint32).astype(np.int64)
        term_offsets = np.searchsorted(words, self._vocabulary)
        term_counts = np.searchsorted(words, self._vocabulary, "right") - term_offsets
        items, terms, repeats = self._rare_words(term_counts)
        batch_ids = (
            group_offsets(term_counts[terms])[np.searchsorted(items, items)]
            // _HIT_BATCH_SIZE
        )
        for start, length in zip(*find_runs(batch_ids)):
            sizes = term_counts[terms[start : start + length]]
            rare_idx = start + group_indices(sizes)
            ranks = positions_in_group(sizes)
            idx = term_offsets[terms[rare_idx]] + ranks
            prev_pos = np.where(
                ranks >= repeats[rare_idx],
                positions.take(idx - repeats[rare_idx], mode="clip"),
                -1,
            )
            yield items[rare_idx], positions[idx], prev_pos

    def _rare_words(
        self, term_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (item index, term, repeat count) arrays for each item's rarest words.

        Selects as many words as a matching window may omit, plus the required number of rare words.
        """
        items = group_indices(self._sizes)
        terms = self._terms[np.lexsort((self._terms, term_counts[self._terms], items))]
        is_rare = (
            positions_in_group(self._sizes)
            < (self._sizes - self._needed + self._needed_rare)[items]
        )
        items, terms = items[is_rare], terms[is_rare]
        run_starts, repeats = find_runs(items * len(term_counts) + terms)
        return items[run_starts], terms[run_starts], repeats

    def _best_window(
        self, item_idx: int, doc_words: np.ndarray, ranges: Sequence[tuple[int, int]]
    ) -> tuple[float, bool, int] | None:
        """Return ``(overlap, answer_found, near_word)`` for the best match starting in ``ranges``, or None.

        Uses branch and bound: the combined span of a range's windows gives an upper bound on their scores,
        so the best range is bisected until it is a single window.
        """
        item = self._items[item_idx]
        width = int(self._widths[item_idx])
        heap = []
        while True:
            for low, high in ranges:
                if score := self._verify(
                    item_idx, doc_words[low : high + width].tolist()
                ):
                    heapq.heappush(heap, (-score[0], -score[1], low, high, score))
            if not heap:
                return None
            _, _, low, high, score = heapq.heappop(heap)
            if low == high:
                return *score, max(
                    0,
                    low
                    + _estimate_item_offset(
                        item.words, doc_words[low : low + width].tolist()
                    ),
                )
            mid = (low + high) // 2
            ranges = (low, mid), (mid + 1, high)

    def _verify(self, item_idx: int, region: list[int]) -> tuple[float, bool] | None:
        _, words, answer = self._items[item_idx]
        lcs_length = common_subsequence_length(words, region)
        if lcs_length < self._needed[item_idx]:
            return None
        answer_found = any(
            region[i : i + len(answer)] == answer
            for i, word in enumerate(region)
            if word == answer[0]
        )
        is_match = answer_found or lcs_length >= self._criteria.min_overlap * len(words)
        return (lcs_length / len(words), answer_found) if is_match else None


def _estimate_item_offset(words: Sequence[int], region: Sequence[int]) -> int:
    """Estimate where the item starts in ``region`` from the most common alignment of their shared words."""
    offsets = {word: offset for offset, word in reversed(list(enumerate(words)))}
    return Counter(
        pos - offsets[word] for pos, word in enumerate(region) if word in offsets
    ).most_common(1)[0][0]


def _parse_items(block: pa.Table) -> list[BenchmarkItem]:
    def hash_words(texts: Sequence[str]) -> list[list[int]]:
        words = Words(texts)
        return [
            part.tolist() for part in np.split(words.hashes(), np.cumsum(words.sizes))
        ]

    texts = block["text"].to_pylist()
    inline_answers = ["".join(_ANSWER_MARKER.split(text)[1:][-1:]) for text in texts]
    columns = (
        block["item_id"].to_pylist(),
        hash_words(texts),
        hash_words(block["answer"].to_pylist()),
        hash_words(inline_answers),
    )
    return [
        BenchmarkItem(
            item_id,
            words,
            explicit_answer or inline_answer or words[-_FALLBACK_ANSWER_WORDS:],
        )
        for item_id, words, explicit_answer, inline_answer in zip(*columns)
    ]
