"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from linktide.llm.batches import batch_udf
from linktide.llm.clusters import with_component_min
from linktide.llm.documents import pack_rows, row_key, select_texts, exclude_documents
from linktide.llm.vantage import hamming_links
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import materialize, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the XXH64 shingle hashes.

    A-Z are lower-cased and words are split on ASCII whitespace. A text shorter than ``shingle_words``
    forms a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint, component_id, kept)`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id
    in the connected component, and ``kept`` flags that document. Fingerprints are deduplicated before
    the search.

    Null and empty texts have fingerprint zero and are linked like any other. Null ids sort last, and
    ties on id are broken by ``text_hash``. Duplicate rows each get the same result.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    simhash = batch_udf(docs.sparkSession, fingerprint_batch, "bigint")(
        F.col("text").cast("binary")
    )
    fingerprints = materialize(
        select_texts(docs).select("doc_id", "text_hash", simhash.alias("fingerprint"))
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    distinct = stage(distinct, most_copies=F.max("copies"))
    links = stage(hamming_links(distinct, max_distance))
    components = with_component_min(
        distinct.rows.withColumn("node", F.col("fingerprint")), links
    )
    hot_keys = estimate_hot_keys(
        fingerprints, "fingerprint", rows=distinct.metrics["most_copies"] or 0
    )
    return salted_join(fingerprints, components, "fingerprint", hot=hot_keys).select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per group of :func:`near_duplicate_groups`, even if that row has exact duplicates."""
    counts = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicates = stage(
        counts.filter("NOT kept OR count > 1"), repeated=F.count_if("kept")
    )
    unique = exclude_documents(docs, duplicates)
    if not duplicates.metrics["repeated"]:
        return unique
    repeated = salted_join(
        pack_rows(docs),
        duplicates.rows.filter("kept").select(row_key()),
        "key",
        "left_semi",
    )
    return unique.union(
        repeated.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
