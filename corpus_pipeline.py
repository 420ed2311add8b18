"""Prepare training tokens: language filtering, deduplication, decontamination, secret redaction, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages except
the last preserve the input columns. Empty input produces empty output at every stage.

    python corpus_pipeline.py <corpus folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.llm.bpe import decode_to_bytes, encode_texts
from linktide.llm.decontamination import drop_contaminated
from linktide.llm.jobs import read_table, read_vocabulary
from linktide.llm.language import fit_language_model, filter_by_language_score
from linktide.llm.secret_scan import redact_secrets
from linktide.llm.simhash import drop_near_duplicates
from linktide.plans.staging import stage, staging_scope
from linktide.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those that match no known language.

    Rows whose text is null, empty or has no letters are dropped. A null ``lang`` alone does not drop a row.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per group of near duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs, length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning ``(doc_id, token_ids, n_tokens, round_trip)``.

    ``round_trip`` indicates whether the token ids decode back to the original text.
    """
    vocabulary = read_vocabulary()
    round_trip = F.xxhash64(
        decode_to_bytes(spark, F.col("token_ids"), vocabulary)
    ) == F.col("text_hash")
    return encode_texts(docs, vocabulary).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table.

    Each stage's output is materialized as Parquet in the shared staging directory and read back by the
    next stage. It is deleted once the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_staged = None
    for _, stage_fn in STAGES:
        staged = stage(stage_fn(spark, docs, sf_dir))
        if previous_staged is not None:
            previous_staged.discard()
        docs, previous_staged = staged.rows, staged
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    with staging_scope():
        run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
