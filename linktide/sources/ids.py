"""Validate that node IDs can be serialized to text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.functions.text import is_single_token, join_links, tokens


def validated_id(col_name: str) -> Column:
    """Return the ID column, failing the job on evaluation if an ID would not round-trip as a single token."""
    return F.when(is_single_token(F.col(col_name)), F.col(col_name)).otherwise(
        _invalid_id_error(F.col(col_name))
    )


def validated_links(col_name: str) -> Column:
    """Like :func:`validated_id`, for an array of IDs."""
    links = F.col(col_name)
    first_invalid_id = F.get(F.filter(links, lambda link: ~is_single_token(link)), 0)
    return F.when(tokens(join_links(links)) == links, links).otherwise(
        _invalid_id_error(first_invalid_id)
    )


def quarantine_invalid_ids(
    df: DataFrame, id_columns: list[str], quarantine_path: str
) -> DataFrame:
    """Write rows with an ID that is not a single token to ``quarantine_path`` and return the valid rows."""
    reason = F.coalesce(
        *(
            F.when(~is_single_token(F.col(name)), f"unwritable_{name}")
            for name in id_columns
        )
    )
    df.withColumn("reason", reason).filter(reason.isNotNull()).write.parquet(
        quarantine_path
    )
    return df.filter(reason.isNull())


def _invalid_id_error(node_id: Column) -> Column:
    return F.raise_error(
        F.format_string("id '%s' cannot be written as one token", node_id)
    )
