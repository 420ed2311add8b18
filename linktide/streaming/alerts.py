"""Streaming jobs that monitor link events for signs of manipulation."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linktide.functions.numbers import zero_if_null
from linktide.functions.time import to_micros, exceeds_time_gap, time_bucket
from linktide.operators.history import SHORT_LIVED_THRESHOLD, short_lived_links
from linktide.plans.literals import literal_table
from linktide.plans.skew import salted_join
from linktide.plans.staging import Staged, materialize, stage
from linktide.sources.feeds import EVENT_ORDER, LINK, is_add, valid_events
from linktide.sources.tables import DELETED
from linktide.streaming.base import LinkEventJob, StreamJob, deduplicate_stream

BURST_GAP = timedelta(minutes=30)
BURST_SOURCES = 10
HEAVY_HITTER_SHARE = 0.001


class LinkBursts(LinkEventJob):
    """Alerts when at least ``min_sources`` sources add links to one target with no pause longer than ``max_gap``.

    Session windows would drop events behind the watermark and keep a hub's unbounded session in one
    task. Instead, adds are aggregated by target and time slot of width ``max_gap``. A slot never contains
    two bursts, so each burst is a run of slots, and a late add that bridges two runs merges them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = BURST_GAP,
        min_sources: int = BURST_SOURCES,
    ):
        super().__init__(spark, folder)
        span_schema = "started_at timestamp, ended_at timestamp, adds bigint"
        self.slots = self.table(
            "slots", f"dst string, slot bigint, {span_schema}", "dst", "slot"
        )
        self.sources = self.table(
            "sources", "dst string, slot bigint, src string", "dst", "slot", "src"
        )
        self.alerts = self.table(
            "alerts", f"dst string, {span_schema}, sources bigint", "dst", "started_at"
        )
        self._gap = max_gap
        self._min_sources = min_sources

    def transform(self, feed: DataFrame) -> DataFrame:
        adds = deduplicate_stream(valid_events(feed).filter(is_add()), "event_id")
        return adds.select(
            "dst", time_bucket("event_at", self._gap).alias("slot"), "src", "event_at"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        spans = batch.selectExpr(
            "dst", "slot", "event_at AS started_at", "event_at AS ended_at", "1 AS adds"
        )
        self.slots.accumulate(
            spans, version, started_at=F.min("started_at"), ended_at=F.max("ended_at")
        )
        self.sources.merge(batch.drop("event_at").distinct(), version)
        bursts = stage(
            self._changed_bursts(batch), first=F.min("slot"), last=F.max("slot")
        )
        self.alerts.merge(
            self._raised(bursts).unionByName(self._absorbed(bursts.rows, version)),
            version,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _raised(self, bursts: Staged) -> DataFrame:
        """Return alerts for the bursts that meet the distinct source threshold."""
        in_time_range = F.col("slot").between(
            bursts.metrics["first"], bursts.metrics["last"]
        )
        sources = self.sources.around(bursts.rows).filter(in_time_range)
        return (
            salted_join(sources, bursts.rows, ["dst", "slot"])
            .groupBy("dst", "started_at", "ended_at", "adds")
            .agg(F.count_distinct("src").alias("sources"), F.lit(False).alias(DELETED))
            .filter(F.col("sources") >= self._min_sources)
        )

    def _absorbed(self, bursts: DataFrame, version: int) -> DataFrame:
        """Return tombstones for existing alerts whose burst now starts earlier."""
        existing = self.alerts.around(bursts, before=version)
        new_starts = bursts.selectExpr("dst", "slot", "started_at AS new_start")
        matched = existing.withColumn(
            "slot", time_bucket("started_at", self._gap)
        ).join(new_starts, ["dst", "slot"])
        return matched.filter("started_at <> new_start").select(
            *existing.columns, F.lit(True).alias(DELETED)
        )

    def _changed_bursts(self, batch: DataFrame) -> DataFrame:
        """Return the slots, with burst totals, of each burst that the batch affects and that has enough adds."""
        updated_slots = (
            batch.select("dst", "slot").distinct().withColumn("touched", F.lit(True))
        )
        slots = self.slots.lookup(batch.select("dst")).join(
            updated_slots, ["dst", "slot"], "left"
        )
        # A target has at most one row per elapsed time slot, which bounds the size of these window partitions.
        slot_window = Window.partitionBy("dst").orderBy("slot")
        is_burst_start = exceeds_time_gap(
            "started_at", F.lag("ended_at").over(slot_window), self._gap
        )
        sessionized = slots.withColumn("opens", is_burst_start).withColumn(
            "burst", F.count_if("opens").over(slot_window)
        )
        burst_window = Window.partitionBy("dst", "burst")
        agg_fns = {
            "started_at": F.min,
            "ended_at": F.max,
            "adds": F.sum,
            "touched": F.max,
        }
        bursts = sessionized.withColumns(
            {name: agg_fn(name).over(burst_window) for name, agg_fn in agg_fns.items()}
        )
        return bursts.filter(F.col("touched") & (F.col("adds") >= self._min_sources))


class ShortLivedLinks(LinkEventJob):
    """Detects links removed within ``max_lifetime`` of being added, regardless of event arrival order.

    A batch can only match an add to a first or earlier removal, and only for links in the batch, within
    ``max_lifetime`` of its events. Only that part of the history is reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_lifetime: timedelta = SHORT_LIVED_THRESHOLD,
    ):
        super().__init__(spark, folder)
        link_schema = "src string, dst string"
        schema = f"{link_schema}, event_at timestamp, event_id bigint, op string"
        self.events = self.table("events", schema, *LINK, *EVENT_ORDER)
        schema = f"add_id bigint, remove_id bigint, {link_schema}, added_at timestamp, removed_at timestamp"
        self.matches = self.table("matches", schema, "add_id")
        self._life = max_lifetime

    def apply(self, batch: DataFrame, version: int) -> None:
        event_micros = F.unix_micros("event_at")
        events = stage(
            batch.distinct(),
            first=zero_if_null(F.min(event_micros)),
            last=zero_if_null(F.max(event_micros)),
        )
        self.events.merge(events.rows, version)
        bounds = events.metrics["first"] - to_micros(self._life), events.metrics[
            "last"
        ] + to_micros(self._life)
        in_time_range = F.col("event_at").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
        )
        candidates = self.events.around(events.rows).filter(in_time_range)
        link_history = materialize(
            salted_join(
                candidates, events.rows.select(*LINK).distinct(), LINK, "left_semi"
            )
        )
        self.matches.merge(short_lived_links(link_history, self._life), version)

    def result(self) -> DataFrame:
        return self.matches.read()


class HeavyHitterTargets(StreamJob):
    """Tracks the targets that receive at least ``share`` of all adds, including redeliveries.

    The state is a mergeable Misra-Gries summary (Agarwal et al., 2012) of ``2 / share`` counters.
    It never overestimates a count, and underestimates by at most ``share / 2`` of all adds. Every reported
    target therefore meets the threshold, and every target with at least ``1.5 * share`` is reported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, share: float = HEAVY_HITTER_SHARE
    ):
        super().__init__(spark, folder)
        self.counters = self.table("counters", "dst string, adds bigint", "dst")
        self.total = self.table("total", "adds bigint")
        self._share = share
        self._capacity = math.ceil(2 / share)

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed.filter(is_add()).select("dst").dropna()

    def apply(self, batch: DataFrame, version: int) -> None:
        existing = self.counters.read(before=version).withColumn("fresh", F.lit(0))
        combined = batch.selectExpr("dst", "1 AS adds", "1 AS fresh").union(existing)
        counts = stage(
            combined.groupBy("dst").sum().toDF(*combined.columns),
            fresh=zero_if_null(F.sum("fresh")),
        )
        top_counts = (
            counts.rows.select("adds").orderBy(F.desc("adds")).take(self._capacity + 1)
        )
        decrement = top_counts[-1]["adds"] if len(top_counts) > self._capacity else 0
        self.counters.replace(
            counts.rows.withColumn("adds", F.col("adds") - decrement).filter(
                "adds > 0"
            ),
            version,
        )
        total = self._total(before=version) + counts.metrics["fresh"]
        self.total.replace(
            literal_table(self.spark, [(total,)], "adds bigint"), version
        )

    def result(self) -> DataFrame:
        # The total is written last, so the counters for its latest version are already committed.
        next_version = (self.total.latest_version() or 0) + 1
        total = self._total(before=next_version)
        heavy_hitters = self.counters.read(before=next_version).filter(
            F.col("adds") >= self._share * total
        )
        return heavy_hitters.withColumn("total_adds", F.lit(total).cast("long"))

    def _total(self, before: int) -> int:
        row = self.total.read(before).first()
        return row["adds"] if row else 0
