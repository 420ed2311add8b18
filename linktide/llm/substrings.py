"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows.

Each window has two independent hashes. One selects its bucket; the other is shuffled there with the
document id, packed to about ten bytes. Windows match only if both bucket and hash agree, so the
false positive rate per window stays near 2**-43 regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.functions.text import tokens
from linktide.llm.batches import (
    batch_udf,
    flatten_lists,
    to_list_array,
    group_indices,
    positions_in_group,
    modular_powers,
    configure_workers,
    find_runs,
    splitmix64,
    group_offsets,
)
from linktide.llm.documents import select_texts
from linktide.plans.staging import materialize
from linktide.session import scoped_settings

WINDOW_WORDS = 50
BUCKET_TEXT_BYTES = 8 << 20

_BATCH_BYTES = 6 << 20
_BUCKETS_PER_PARTITION = 4
_IDENTITY_HASH_BASE = 0x9E3779B97F4A7C13
_BUCKET_HASH_BASE = 0xC2B2AE3D27D4EB4B
_PACKED_WINDOWS_SCHEMA = "bucket bigint, windows binary"
_DUPLICATES_SCHEMA = "doc_id bigint, window bigint"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate passages, returning ``(doc_id, text, n_words, n_removed, removed)`` for every row of ``docs``.

    A word is removed if it is in a run of ``window_size`` words that also appears in a document with a
    smaller id. ``removed`` lists the maximal ``(start, end)`` intervals of such words, zero-based and
    end-exclusive. ``text`` is the remaining text; the whitespace preceding a removed word is also removed.

    Words are split on ASCII whitespace and compared exactly. Null text is treated as empty. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from matching.
    """
    if window_size < 1:
        raise ValueError("a window needs a word")
    texts = select_texts(docs).drop("text_hash")
    with scoped_settings(docs.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        duplicates = materialize(_find_duplicate_windows(texts, window_size))
    annotated = texts.join(duplicates, "doc_id", "left")

    def compute_intervals(
        words: pa.ListArray, duplicates: pa.ListArray
    ) -> pa.ListArray:
        return _removal_intervals(words, duplicates, window_size)

    intervals_udf = batch_udf(
        docs.sparkSession, compute_intervals, "array<struct<start: int, end: int>>"
    )
    text = F.col("text")
    has_duplicates = F.col("repeats").isNotNull()
    annotated = annotated.withColumn(
        "removed", intervals_udf(F.when(has_duplicates, _word_hashes(text)), "repeats")
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return annotated.select(
        "doc_id",
        F.when(has_duplicates, _remove_word_intervals(text, F.col("removed")))
        .otherwise(text)
        .alias("text"),
        F.size(tokens(text)).cast("long").alias("n_words"),
        n_removed.alias("n_removed"),
        "removed",
    )


def window_hashes(
    words: np.ndarray, sizes: np.ndarray, window_size: int, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the polynomial hash of each sliding window of word hashes, and the window count per text."""
    counts = np.maximum(sizes - window_size + 1, 0)
    starts = np.repeat(group_offsets(sizes), counts) + positions_in_group(counts)
    powers, inverses = modular_powers(base, len(words), np.uint64)
    prefix_sums = np.append(np.uint64(0), np.cumsum(words.view(np.uint64) * powers))
    return (
        (prefix_sums[starts + window_size] - prefix_sums[starts]) * inverses[starts]
    ).view(np.int64), counts


def _find_duplicate_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the window hashes each document shares with a lower-id document, omitting documents with none."""
    spark = texts.sparkSession
    configure_workers(spark)
    with_ids = texts.filter(F.col("doc_id").isNotNull())
    text_bytes = with_ids.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        _BUCKETS_PER_PARTITION * n_partitions, math.ceil(text_bytes / BUCKET_TEXT_BYTES)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_windows_by_bucket(batch, window_size, n_buckets)
            for batch in _coalesce_batches(batches)
        )

    packed = with_ids.select(
        "doc_id", _word_hashes(F.col("text")).alias("words")
    ).mapInArrow(pack_batches, _PACKED_WINDOWS_SCHEMA)
    packed = packed.repartition(n_buckets // _BUCKETS_PER_PARTITION, "bucket")
    duplicates = packed.groupBy("bucket").applyInArrow(
        _find_bucket_duplicates, _DUPLICATES_SCHEMA
    )
    return duplicates.groupBy("doc_id").agg(F.collect_set("window").alias("repeats"))


def _pack_windows_by_bucket(
    batch: pa.RecordBatch, window_size: int, n_buckets: int
) -> pa.RecordBatch:
    """Hash a batch's windows and pack them into one binary payload per bucket.

    Only a window's lowest-id occurrence is sent to its bucket, so a passage shared by all documents arrives
    once per batch. Occurrences with higher ids are known duplicates and go to negative buckets, hashed by id.
    """
    words, sizes = flatten_lists(batch["words"])
    hashes, counts = window_hashes(words, sizes, window_size, _IDENTITY_HASH_BASE)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
    is_first, is_duplicate = _first_and_duplicate_masks(hashes, doc_ids)
    keys = np.where(
        is_duplicate,
        doc_ids,
        window_hashes(splitmix64(words), sizes, window_size, _BUCKET_HASH_BASE)[0],
    )
    slots = splitmix64(keys) % n_buckets
    slots = np.where(is_duplicate, slots, slots + n_buckets).astype(
        np.min_scalar_type(2 * n_buckets)
    )
    selected = np.flatnonzero(is_first | is_duplicate)
    selected = selected[np.argsort(slots[selected], kind="stable")]
    starts, lengths = find_runs(slots[selected])
    # Transpose into byte planes so the ids form long runs that compress well in the shuffle.
    byte_planes = (
        np.stack([hashes[selected], doc_ids[selected]], axis=1).view(np.uint8).T
    )
    payloads = [
        byte_planes[:, start : start + length].tobytes()
        for start, length in zip(starts, lengths)
    ]
    bucket_ids = slots[selected[starts]].astype(np.int64) - n_buckets
    return pa.record_batch(
        {"bucket": bucket_ids, "windows": pa.array(payloads, pa.binary())}
    )


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a bucket's payloads and yield duplicates, keeping only the lowest-id row per window in memory."""
    first_occurrences = np.empty((0, 2), np.int64)
    for batch in _coalesce_batches(batches):
        byte_planes = np.hstack(
            [
                np.frombuffer(buf, np.uint8).reshape(16, -1)
                for buf in batch["windows"].to_pylist()
            ]
        )
        windows = np.ascontiguousarray(byte_planes.T).view(np.int64)
        if batch["bucket"][0].as_py() >= 0:
            windows = np.vstack([first_occurrences, windows])
            is_first, is_duplicate = _first_and_duplicate_masks(*windows.T)
            first_occurrences = windows[is_first]
            windows = windows[is_duplicate]
        yield pa.record_batch({"doc_id": windows[:, 1], "window": windows[:, 0]})


def _first_and_duplicate_masks(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one row with the smallest id per hash, and all rows with a larger id for that hash."""
    order = np.argsort(hashes)
    starts, counts = find_runs(hashes[order])
    ids_by_hash = doc_ids[order]
    has_larger_id = ids_by_hash > np.repeat(
        np.minimum.reduceat(ids_by_hash, starts), counts
    )
    min_id_rows = order[~has_larger_id]
    is_first, is_duplicate = np.zeros((2, len(order)), bool)
    is_first[min_id_rows[find_runs(hashes[min_id_rows])[0]]] = True
    is_duplicate[order[has_larger_id]] = True
    return is_first, is_duplicate


def _removal_intervals(
    words: pa.ListArray, duplicates: pa.ListArray, window_size: int
) -> pa.ListArray:
    """Merge each text's overlapping or adjacent duplicate windows into maximal intervals."""
    hashes, counts = window_hashes(
        *flatten_lists(words), window_size, _IDENTITY_HASH_BASE
    )
    dup_hashes, dup_counts = flatten_lists(duplicates)
    dup_mask = np.zeros(len(hashes), bool)
    for start, count, offset, size in zip(
        group_offsets(counts), counts, group_offsets(dup_counts), dup_counts
    ):
        if size:
            dup_mask[start : start + count] = np.isin(
                hashes[start : start + count], dup_hashes[offset : offset + size]
            )
    rows = group_indices(counts)[dup_mask]
    starts = positions_in_group(counts)[dup_mask].astype(np.int32)
    is_new_span = (np.diff(rows, prepend=-1) != 0) | (
        np.diff(starts, prepend=0) > window_size
    )
    spans = pa.StructArray.from_arrays(
        [starts[is_new_span], starts[np.roll(is_new_span, -1)] + window_size],
        ["start", "end"],
    )
    return to_list_array(spans, np.bincount(rows[is_new_span], minlength=len(counts)))


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _word_hashes(text: Column) -> Column:
    return F.transform(tokens(text), lambda word: F.xxhash64(word))


def _remove_word_intervals(text: Column, intervals: Column) -> Column:
    def drop_intervals(segments: Column) -> Column:
        starts = F.array_prepend(intervals["end"], 0)
        ends = F.array_append(intervals["start"], F.size(segments))
        return F.flatten(
            F.zip_with(
                starts,
                ends,
                lambda start, end: F.slice(segments, start + 1, end - start),
            )
        )

    # Wrap in a one-element array so the text is split once instead of once per interval.
    segments = F.array(F.regexp_extract_all(text, F.lit(r"\s*+\S++|\s++"), 0))
    return F.array_join(F.transform(segments, drop_intervals)[0], "")
