"""Daily aggregates of link events. Redeliveries are deduplicated by event id, however far apart they arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.functions.numbers import zero_if_null
from linktide.functions.time import exceeds_time_gap, utc_day
from linktide.operators.sites import node_sites
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import materialize, scratch_folder
from linktide.sources.feeds import is_add, valid_events
from linktide.sources.tables import VersionedTable
from linktide.streaming.base import LinkEventJob, deduplicate_stream

MAX_DELAY = timedelta(hours=1)


class DailyLinkCounts(LinkEventJob):
    """Counts each target's adds and removes per UTC day. Late events go to the ``late`` folder instead.

    Lateness is computed from each row's event and arrival timestamps. A watermark would make it depend
    on processing order.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta = MAX_DELAY
    ):
        super().__init__(spark, folder)
        schema = (
            "dst string, event_day date, adds bigint, removes bigint, net_links bigint"
        )
        self.counts = self.table("counts", schema, "dst", "event_day")
        self._is_late: Column = exceeds_time_gap("arrived_at", "event_at", max_delay)

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(valid_events(feed).filter(~self._is_late), "event_id")
            .groupBy("dst", utc_day("event_at").alias("event_day"))
            .agg(
                F.count_if(is_add()).alias("adds"),
                F.count_if(~is_add()).alias("removes"),
            )
            .withColumn("net_links", F.col("adds") - F.col("removes"))
        )

    def side_outputs(self, feed: DataFrame) -> dict[str, DataFrame]:
        late_events = deduplicate_stream(
            valid_events(feed).filter(self._is_late), "event_id"
        )
        return {**super().side_outputs(feed), "late": late_events}

    def apply(self, batch: DataFrame, version: int) -> None:
        self.counts.merge(batch, version)

    def result(self) -> DataFrame:
        return self.counts.read()


class DailySiteGains(LinkEventJob):
    """Counts links gained from other sites and sums their sources' saved ranks, per site and UTC day."""

    def __init__(
        self, spark: SparkSession, folder: str, nodes: DataFrame, ranks: DataFrame
    ):
        super().__init__(spark, folder)
        schema = "site_id bigint, event_day date, adds bigint, ranked_adds bigint, source_rank double"
        self.gains = self.table("gains", schema, "site_id", "event_day")
        schema = "node_id string, site_id bigint, rank double"
        self._pages = VersionedTable(
            spark, scratch_folder(spark, "pages"), schema, ["node_id"]
        )
        self._pages.replace(
            node_sites(nodes).join(ranks.select("node_id", "rank"), "node_id", "left")
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        adds = deduplicate_stream(valid_events(feed).filter(is_add()), "event_id")
        return adds.select(
            "event_id", "src", "dst", utc_day("event_at").alias("event_day")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        sources = self._pages.around(batch.selectExpr("src AS node_id")).toDF(
            "src", "src_site", "rank"
        )
        targets = self._pages.around(batch.selectExpr("dst AS node_id")).selectExpr(
            "node_id AS dst", "site_id"
        )
        # Materialize between the joins so a small batch is broadcast in both, avoiding a shuffle of the pages table.
        adds = salted_join(
            materialize(salted_join(batch, sources, "src")),
            targets,
            "dst",
            hot=estimate_hot_keys(batch, "dst"),
        )
        gains = {
            "adds": F.lit(1),
            "ranked_adds": F.col("rank").isNotNull().cast("int"),
            "source_rank": zero_if_null("rank"),
        }
        self.gains.accumulate(
            adds.filter("src_site <> site_id").withColumns(gains), version
        )

    def result(self) -> DataFrame:
        return self.gains.read()
