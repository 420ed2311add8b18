"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.plans.literals import literal_table
from tests.helpers import write_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "bb": "ber sch lö zü weg pfe hol drä gst rof".split(),
    "cc": "ро ве ли до са му же пы ча".split(),
}

# Column names that the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "key row text_hash fingerprint component_id kept count first node score findings blob clean words repeats removed "
    "n_words labels position part token_ids verdict digest group vector bucket item_id"
).split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(-1, 150_000)

# Null, empty, blank and very long texts, a duplicate row, one ID with two texts, and null IDs.
EDGE_CASE_DOCUMENTS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\n"),
    (9_004, LONG_TEXT),
    (9_005, generate_text(-2, 70)),
    (9_005, generate_text(-2, 70)),
    (9_006, generate_text(-3, 70)),
    (9_006, generate_text(-4, 70)),
    (None, generate_text(-5, 70)),
    (None, generate_text(-6, 70)),
    (-(2**63), "\0 \U0001f600 e\u0301\u00a0\u2028İ 漢字"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return with_clashing_columns(literal_table(spark, list(rows), schema))


def write_corpus(corpus_dir: Path, **tables) -> str:
    """Write a corpus and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(corpus_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(corpus_dir)


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples, sorted for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def find_component_roots(num_nodes: int, edges) -> list[int]:
    """Return the lowest node index in each node's connected component."""
    roots = list(range(num_nodes))
    for left, right in edges:
        min_root, max_root = sorted((roots[left], roots[right]))
        if min_root != max_root:
            roots = [min_root if root == max_root else root for root in roots]
    return roots
