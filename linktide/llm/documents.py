"""Shared helpers for normalizing documents and joining operator results back to the input rows.

Rows are keyed by ``doc_id`` and a hash of the text, so different documents stay distinct even when
their ids are null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.plans.staging import Staged

MAX_BROADCAST_BYTES = 32 << 20
ROW_KEY_BYTES = 64


def sanitize_text(text: Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text_hash, text)``, one row per document."""
    return docs.select(*_key_columns(docs), sanitize_text(docs["text"]).alias("text"))


def row_key() -> Column:
    """Build a struct join key from ``doc_id`` and ``text_hash``. Unlike a plain id, it is null-safe."""
    return F.struct("doc_id", "text_hash").alias("key")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``, nesting all columns in ``row`` to avoid name collisions. Unpack with ``row.*``."""
    return docs.select(
        F.struct(*_key_columns(docs)).alias("key"), F.struct("*").alias("row")
    )


def broadcast_if_small(lookup: DataFrame, size_in_bytes: int) -> DataFrame:
    """Broadcast ``lookup`` if its measured size is within the limit, to avoid shuffling the document text."""
    return F.broadcast(lookup) if size_in_bytes <= MAX_BROADCAST_BYTES else lookup


def exclude_documents(docs: DataFrame, exclusions: Staged) -> DataFrame:
    """Anti-join ``docs`` with ``exclusions`` on ``doc_id`` and ``text_hash``, preserving all columns."""
    keys = broadcast_if_small(
        exclusions.rows.select(row_key()), exclusions.count * ROW_KEY_BYTES
    )
    return docs.join(keys, F.struct(*_key_columns(docs)) == keys["key"], "left_anti")


def _key_columns(docs: DataFrame) -> list[Column]:
    return [
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text(docs["text"])).alias("text_hash"),
    ]
