"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

Texts are split into overlapping chunks, which are pre-tokenised independently. A chunk that starts inside
a pre-token initially yields incorrect boundaries. The pattern has no lookbehind, so two scans that share a
boundary agree from that point on, and consecutive chunks are stitched together there.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.llm.batches import batch_udf, flatten_lists, to_list_array, group_offsets
from linktide.llm.documents import select_texts

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# The pre-tokenisation pattern that the merge ranks were trained with.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern looks at most two characters ahead, so truncating a text can change only its last two pre-tokens.
_UNSTABLE_PRE_TOKENS = 2
_MAX_VECTORIZED_LENGTH = 32
_NO_TOKEN = np.iinfo(np.int32).max

# Larger than any token id, with an irregular bit pattern so that pair keys distribute well in a hash table.
_PAIR_RADIX = 0x9E3779B1


class Vocabulary:
    """Maps byte strings to merge ranks, which are also their token ids. All 256 single bytes must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.ranks = dict(ranks)

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ranks,)

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. Only the driver needs the file."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: Iterable[Iterable[str]]) -> pa.ListArray:
        """Encode pre-tokenised texts as token ids, merging each distinct pre-token only once."""
        pieces = pa.array(map(list, texts), pa.list_(pa.string()))
        distinct = pieces.values.cast(pa.binary()).dictionary_encode()
        ids = self._merge_all(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes. Null lists are treated as empty."""
        ids, sizes = flatten_lists(token_ids)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        return pc.binary_join(to_list_array(tokens, sizes), pa.scalar(b""))

    def _merge_all(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece by direct lookup, or by repeatedly merging its lowest-rank pair, leftmost first."""
        direct_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        is_token = direct_ids != _NO_TOKEN
        is_long = pc.binary_length(pieces).to_numpy() > _MAX_VECTORIZED_LENGTH
        groups = [(np.flatnonzero(is_token), direct_ids[is_token, None])]
        groups += self._merge_in_lockstep(pieces, np.flatnonzero(~is_token & ~is_long))
        for row in np.flatnonzero(~is_token & is_long):
            groups.append(([row], np.array([self._merge_long(pieces[row].as_py())])))
        sizes = np.zeros(len(pieces), np.int64)
        for rows, ids in groups:
            sizes[rows] = ids.shape[1]
        merged = np.empty(sizes.sum(), np.int32)
        starts = group_offsets(sizes)
        for rows, ids in groups:
            merged[starts[rows, None] + np.arange(ids.shape[1])] = ids
        return to_list_array(merged, sizes)

    def _merge_in_lockstep(
        self, pieces: pa.BinaryArray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of row indices and their token ids, applying one vectorised merge per piece per step.

        A piece is added to the matrix when the width has shrunk to its length, and removed when no merge applies.
        Rows are padded with ``_NO_TOKEN`` at both ends, so that every part has two neighbours.
        """
        selected = pieces.take(rows)
        sizes = pc.binary_length(selected).to_numpy()
        byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        initial_ids = byte_ids[np.frombuffer(selected.buffers()[2], np.uint8)]
        starts = group_offsets(sizes)
        max_size = sizes.max(initial=0)
        active, parts, ranks = (
            rows[:0],
            np.empty((0, max_size + 2), np.int32),
            np.empty((0, max_size + 1), np.int32),
        )
        for size in range(max_size, 0, -1):
            new_parts = initial_ids[starts[sizes == size, None] + np.arange(size)]
            new_parts = np.pad(new_parts, [(0, 0), (1, 1)], constant_values=_NO_TOKEN)
            active, parts = np.append(active, rows[sizes == size]), np.vstack(
                [parts, new_parts]
            )
            ranks = np.vstack(
                [ranks, self._joined(new_parts[:, :-1], new_parts[:, 1:])]
            )
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            can_merge = min_ranks != _NO_TOKEN
            yield active[~can_merge], parts[~can_merge, 1:-1]
            active, parts, ranks, pos, min_ranks = (
                arr.compress(can_merge, 0)
                for arr in (active, parts, ranks, pos, min_ranks)
            )
            before_merge = np.arange(size + 1) < pos[:, None]
            row_idx = np.arange(len(pos))
            parts = np.where(before_merge, parts[:, :-1], parts[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            parts[row_idx, pos] = min_ranks
            ranks[row_idx, pos - 1] = self._joined(parts[row_idx, pos - 1], min_ranks)
            ranks[row_idx, pos] = self._joined(min_ranks, parts[row_idx, pos + 1])

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._joins
        return ranks[
            pairs.get_indexer((left.astype(np.int64) * _PAIR_RADIX + right).ravel())
        ].reshape(left.shape)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece of any length in O(n log n), using a priority queue."""
        get_rank, size = self.ranks.get, len(piece)
        ends = list(range(1, size + 2))
        previous = list(range(-1, size))
        queue = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(piece[pos : pos + 2])) is not None
        ]
        heapify(queue)
        while queue:
            _, start, end = heappop(queue)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := get_rank(piece[previous[start] : end])) is not None:
                heappush(queue, (rank, previous[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(queue, (rank, start, ends[end]))
        return [
            get_rank(piece[start:end]) for start, end in zip(range(size), ends) if end
        ]

    @cached_property
    def _joins(self) -> tuple[pd.Index, np.ndarray]:
        """The merge table: an index of mergeable id pairs, and their merged ids followed by the ``_NO_TOKEN`` sentinel."""
        ranks = self.ranks
        splits = (
            (token[:pos], token[pos:])
            for token in ranks
            for pos in range(1, len(token))
        )
        merges = {
            ranks[a] * _PAIR_RADIX + ranks[b]: ranks[a + b]
            for a, b in splits
            if a in ranks and b in ranks
        }
        return pd.Index(list(merges), np.int64), np.array(
            [*merges.values(), _NO_TOKEN], np.int32
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``(doc_id, text_hash, token_ids)`` for every row of ``docs``, without special tokens.

    Token ids do not depend on the chunk sizes. Texts that fit in one chunk are encoded without a
    shuffle. Chunks of longer texts are distributed across the cluster, then regrouped and stitched.

    Null text is treated as empty. Document ids may be null or duplicated, and duplicate rows are preserved.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError("a chunk needs a character, and an overlap cannot be negative")
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def encode_short_texts(texts: pa.Array) -> pa.ListArray:
        return broadcast_vocab.value.encode(map(_pre_tokenize, texts.to_pylist()))

    def split_into_chunks(texts: pa.Array) -> pa.ListArray:
        width = chunk_chars + overlap_chars
        chunks = [
            [text[pos : pos + width] for pos in range(0, len(text), chunk_chars)]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    def scan_boundaries(chunks: pa.Array) -> pa.ListArray:
        return pa.array(
            map(settled_boundaries, chunks.to_pylist()), pa.list_(pa.int32())
        )

    def encode_stitched(chunks: pa.ListArray, boundaries: pa.ListArray) -> pa.ListArray:
        texts = (
            "".join(chunk[:chunk_chars] for chunk in parts.as_py()) for parts in chunks
        )
        return broadcast_vocab.value.encode(
            merge_chunk_scans(text, scans.as_py(), chunk_chars)
            for text, scans in zip(texts, boundaries)
        )

    texts = select_texts(docs)
    is_long = F.octet_length("text") > chunk_chars
    key = ["doc_id", "text_hash"]
    encoded_short = texts.where(~is_long).select(
        *key, batch_udf(spark, encode_short_texts, "array<int>")("text")
    )
    chunks = F.posexplode(
        batch_udf(spark, split_into_chunks, "array<string>")("text")
    ).alias("number", "chunk")
    scanned = (
        texts.where(is_long)
        .select(*key, chunks)
        .groupBy(*key, "number", "chunk")
        .count()
    )
    scanned = scanned.withColumn(
        "boundaries", batch_udf(spark, scan_boundaries, "array<int>")("chunk")
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("number", "chunk", "boundaries"))
    )
    grouped = scanned.groupBy(*key).agg(
        sorted_chunks.alias("parts"), F.max("count").cast("int").alias("copies")
    )
    token_ids = batch_udf(spark, encode_stitched, "array<int>")(
        "parts.chunk", "parts.boundaries"
    )
    encoded_long = grouped.select(
        *key, token_ids, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return encoded_short.union(encoded_long.drop("copy")).toDF(*key, "token_ids")


def decode_to_bytes(
    spark: SparkSession, token_ids: Column, vocabulary: Vocabulary
) -> Column:
    """Decode a column of token ids to raw bytes. A partial sequence may end inside a multi-byte character."""
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    return batch_udf(spark, lambda ids: broadcast_vocab.value.decode(ids), "binary")(
        token_ids
    )


def settled_boundaries(chunk: str) -> list[int]:
    """Return the pre-token boundaries of a chunk, starting at 0, that subsequent text cannot change."""
    return list(
        accumulate(map(len, _pre_tokenize(chunk)[:-_UNSTABLE_PRE_TOKENS]), initial=0)
    )


def merge_chunk_scans(
    text: str, scans: Sequence[Sequence[int]], chunk_chars: int
) -> Iterator[str]:
    """Yield the pre-tokens of a text, using the :func:`settled_boundaries` of its chunks.

    Each chunk's scan is used from the previous chunk's last boundary, if it contains that boundary too.
    Otherwise, such as when a pre-token is longer than the overlap, the text is rescanned until they align.
    """
    position = 0
    for chunk_index, scan in enumerate(scans):
        boundaries = [chunk_index * chunk_chars + boundary for boundary in scan]
        while position < boundaries[-1]:
            index = bisect_left(boundaries, position)
            if boundaries[index] == position:
                yield from (
                    text[start:end] for start, end in pairwise(boundaries[index:])
                )
                position = boundaries[-1]
            else:
                match = PRE_TOKEN.match(text, position)
                yield match.group()
                position = match.end()
    yield from _pre_tokenize(text[position:])


def _pre_tokenize(text: str) -> list[str]:
    return PRE_TOKEN.findall(text, concurrent=False)
