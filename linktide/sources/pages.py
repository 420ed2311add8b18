"""Build a link graph from fetched ``(page_id, url, html)`` pages."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.functions.markup import href_of, is_base_tag, extract_link_tags
from linktide.functions.text import empty_links
from linktide.functions.urls import (
    url_rejection_reason,
    normalize_url,
    address_parts,
    resolve_url,
)
from linktide.operators.lists import undeclared_targets
from linktide.plans.staging import materialize


class FetchedPages:
    """A graph built from the pages' ``<a href>`` links, with the rejected pages and links.

    Nodes are HTTP(S) URLs. A page must have such a URL and non-null ``html``. Fetches of the same URL
    are deduplicated, keeping the highest ``page_id``. The HTML is parsed once, map-side: only
    the links are materialized and shuffled.
    """

    def __init__(self, pages: DataFrame):
        self._pages = pages

    @cached_property
    def _parsed(self) -> DataFrame:
        return materialize(_parse_pages(self._pages))

    @cached_property
    def _kept(self) -> DataFrame:
        latest = F.max(F.struct("page_id", "links", "dropped")).alias("latest")
        valid_pages = self._parsed.filter("reason IS NULL")
        return materialize(
            valid_pages.groupBy("node_id").agg(latest).select("node_id", "latest.*")
        )

    @property
    def lists(self) -> DataFrame:
        """``(node_id, links)`` for every page and target, preserving link order, duplicates and self-links."""
        fetched = self._kept.select("node_id", "links")
        return fetched.union(
            undeclared_targets(fetched).select("node_id", empty_links())
        )

    def dropped_pages(self) -> DataFrame:
        """Return rejected pages as ``(page_id, url, reason)``.

        ``reason`` is ``no_url``, a URL rejection reason, ``no_html`` or ``superseded``.
        """
        pages = self._parsed.select("page_id", "url", "reason")
        superseded = pages.filter("reason IS NULL").join(
            self._kept, "page_id", "left_anti"
        )
        return pages.filter("reason IS NOT NULL").union(
            superseded.withColumn("reason", F.lit("superseded"))
        )

    def dropped_links(self) -> DataFrame:
        """Return ``(page_id, node_id, link_no, href, reason)`` for links with invalid targets on retained pages."""
        return self._kept.select("page_id", "node_id", F.inline("dropped")).drop(
            "target"
        )


def _parse_pages(pages: DataFrame) -> DataFrame:
    url_parts = F.col("address")
    links = F.col("links")
    no_url, no_html = (
        F.when(F.col(name).isNull(), f"no_{name}") for name in ("url", "html")
    )
    base_href = F.coalesce(
        F.get(F.transform(F.filter("tags", is_base_tag), href_of), 0), F.lit("")
    )
    targets = F.transform(
        F.transform("hrefs", address_parts),
        lambda link: resolve_url(link, F.col("base")),
    )
    return (
        pages.select("page_id", "url", "html")
        .withColumns(
            {
                "address": address_parts(F.col("url")),
                "tags": extract_link_tags(F.col("html")),
            }
        )
        .withColumn(
            "hrefs",
            F.transform(F.filter("tags", lambda tag: ~is_base_tag(tag)), href_of),
        )
        .withColumn("base", address_parts(base_href))
        .withColumn("base", resolve_url(F.col("base"), url_parts))
        .withColumn("links", F.transform(targets, _validated_link_struct))
        .select(
            "page_id",
            "url",
            F.coalesce(no_url, url_rejection_reason(url_parts), no_html).alias(
                "reason"
            ),
            normalize_url(url_parts).alias("node_id"),
            F.filter(links, lambda link: link["reason"].isNull())["target"].alias(
                "links"
            ),
            F.filter(links, lambda link: link["reason"].isNotNull()).alias("dropped"),
        )
    )


def _validated_link_struct(target: Column, index: Column) -> Column:
    return F.struct(
        (index + 1).cast("long").alias("link_no"),
        F.get("hrefs", index).alias("href"),
        normalize_url(target).alias("target"),
        url_rejection_reason(target).alias("reason"),
    )
