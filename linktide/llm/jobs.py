"""Ready-to-run reports over a corpus directory with one Parquet file or subdirectory per table.

The tables are ``documents (doc_id, text, lang)``, ``benchmark (item_id, text)``,
``labels (doc_id, quality)`` and ``embeddings (vec_id, embedding, label)``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.functions.text import tokens
from linktide.llm.bpe import Vocabulary, decode_to_bytes, encode_texts
from linktide.llm.decontamination import contamination_report
from linktide.llm.embedding_dedup import find_near_duplicate_vectors
from linktide.llm.language import fit_language_model
from linktide.llm.licenses import scan_licenses
from linktide.llm.quality import fit_quality_model
from linktide.llm.secret_scan import BASE_RULES, BlobScanCache, scan_secrets
from linktide.llm.simhash import near_duplicate_groups
from linktide.llm.substrings import remove_repeated_passages

FOLDS = 5
QUALITY_THRESHOLD = 0.3
TOKEN_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {TOKEN_RANKS_FILE}"
        )
    return Vocabulary.from_file(Path(vocab_dir, TOKEN_RANKS_FILE))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item matches best."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the smallest vector id in its group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out fold's labels."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scores = fit_quality_model(docs, train_labels).score(docs)
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix with a model trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~_is_held_out())).identify(docs)
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.array_join("mixture.lang", ",").alias("languages"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = read_vocabulary(tokenizer_dir)
    token_ids = F.col("token_ids")
    return encode_texts(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_to_bytes(spark, token_ids, vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with a separate match count and positions for the three pinned phrases."""
    scans = scan_licenses(read_table(spark, data_dir, "documents"))
    return scans.withColumn(
        "base", F.filter("detections", lambda detection: detection["pinned"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def secret_report(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Report the secret spans in each document. Reuse a previous run's ``cache_dir`` to scan incrementally."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        read_table(spark, data_dir, "documents"), ledger=BlobScanCache(spark, cache_dir)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and report the removed word count and a digest of the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.array_join(tokens(F.col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def _is_held_out() -> Column:
    """Flag a deterministic 20% of document ids for model evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
