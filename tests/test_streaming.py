"""Tests for streaming jobs with out-of-order events, crashes and restarts."""

import random
import shutil
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx
from linktide.operators.graph import Graph
from linktide.sources.crawl import SCHEMAS
from linktide.sources.tables import VersionedTable
from linktide.streaming.alerts import HeavyHitterTargets, LinkBursts, ShortLivedLinks
from linktide.streaming.base import read_parquet_stream
from linktide.streaming.daily import DailyLinkCounts
from tests.helpers import timestamp_at, collect_by_key, collect_sorted_rows, write_table


class FileStreamSource:
    """A test streaming source backed by a directory with one Parquet file per micro-batch."""

    def __init__(self, spark, base_dir, table="link_events"):
        self._spark = spark
        self._folder = base_dir / "feed"
        self._schema = SCHEMAS[table]
        self._folder.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            write_table(
                self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
                self._schema,
                rows,
            )
        return read_parquet_stream(
            self._spark, str(self._folder), self._schema, files_per_batch=1
        )


def make_event(event_id, op, src, dst, delay=0, **offset):
    return (
        event_id,
        op,
        src,
        dst,
        timestamp_at(**offset),
        timestamp_at(**offset, seconds=delay),
    )


def split_into_three_batches(rows):
    rows = random.Random(1).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


@pytest.fixture
def crash_after_each_write(monkeypatch):
    """Crash the job once after each table write in the second micro-batch, and return a runner that restarts it."""
    original_write = VersionedTable._write
    crashed_paths = set()

    def write_then_crash(table, rows, kind, number):
        original_write(table, rows, kind, number)
        if number == 2 and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise RuntimeError("power cut")

    monkeypatch.setattr(VersionedTable, "_write", write_then_crash)

    def run_with_restarts(make_job, stream_df):
        while True:
            try:
                result = make_job().catch_up(stream_df)
            except StreamingQueryException as exc:
                assert "power cut" in str(exc)
            else:
                assert crashed_paths
                return result

    return run_with_restarts


def test_job_fails_to_start_if_existing_tables_have_no_checkpoint(spark, tmp_path):
    stream_df = FileStreamSource(spark, tmp_path).deliver(
        [make_event(1, "add", "a", "b")]
    )
    HeavyHitterTargets(spark, str(tmp_path / "job")).catch_up(stream_df)
    shutil.copytree(
        tmp_path / "job",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        HeavyHitterTargets(spark, str(tmp_path / "copy")).catch_up(stream_df)


def test_late_add_event_merges_two_bursts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = LinkBursts(spark, str(tmp_path / "job"), min_sources=2)
    first_batch = [
        make_event(n, "add", f"s{n % 3}", "hub", minutes=minute)
        for n, minute in enumerate([0, 30, 90, 100])
    ]
    first_batch.append(make_event(4, "add", "s9", "hub", minutes=130, microseconds=1))
    alerts = collect_sorted_rows(job.catch_up(source.deliver(first_batch)))
    assert alerts == [
        ("hub", timestamp_at(), timestamp_at(minutes=30), 2, 2),
        ("hub", timestamp_at(minutes=90), timestamp_at(minutes=100), 2, 2),
    ]
    alerts = collect_sorted_rows(
        job.catch_up(
            source.deliver(
                [
                    make_event(5, "add", "s0", "hub", minutes=60, delay=10**6),
                    first_batch[0],
                ]
            )
        )
    )
    assert alerts == [("hub", timestamp_at(), timestamp_at(minutes=100), 5, 3)]


def test_late_remove_with_earlier_event_time_replaces_existing_match(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = ShortLivedLinks(spark, str(tmp_path / "job"))
    assert job.catch_up(
        source.deliver([make_event(9, "remove", "a", "b", hours=24)])
    ).isEmpty()
    add_events = [
        make_event(5, "add", "a", "b"),
        make_event(6, "add", "a", "b", microseconds=-1),
    ]
    assert collect_sorted_rows(
        job.catch_up(source.deliver(add_events)).select("add_id", "remove_id")
    ) == [(5, 9)]
    remove_events = [
        make_event(7, "remove", "a", "b", hours=3),
        make_event(4, "remove", "a", "b"),
    ]
    assert collect_sorted_rows(
        job.catch_up(source.deliver(remove_events)).select("add_id", "remove_id")
    ) == [(5, 7), (6, 4)]


def test_late_and_invalid_events_are_routed_to_separate_outputs(spark, tmp_path):
    ops_and_delays = [("add", 3600), ("add", 3601), ("remove", -9)]
    events = [
        make_event(event_id, op, "a", "b", delay)
        for event_id, (op, delay) in enumerate(ops_and_delays, 1)
    ]
    invalid_events = [make_event(4, "ADD", "a", "b"), make_event(5, "add", None, "b")]
    counts_df = DailyLinkCounts(spark, str(tmp_path / "job")).catch_up(
        FileStreamSource(spark, tmp_path).deliver(events, events + invalid_events)
    )
    assert collect_sorted_rows(counts_df) == [("b", timestamp_at().date(), 1, 1, 0)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "job" / "late")).select("event_id")
    ) == [(2,)]
    quarantine_df = spark.read.parquet(str(tmp_path / "job" / "quarantine"))
    assert collect_by_key(quarantine_df.select("event_id", "reason")) == {
        4: "unknown_op",
        5: "null_src",
    }


def test_arrival_time_watermark_evicts_state_without_data_loss(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = DailyLinkCounts(spark, str(tmp_path / "job"), max_delay=timedelta(days=30))
    first_event = make_event(1, "add", "a", "b")
    delayed_event = make_event(2, "add", "c", "b", delay=5 * 86400)
    for batch in ([first_event], [delayed_event], [first_event, delayed_event]):
        queries = job.start(source.deliver(batch).withWatermark("arrived_at", "1 day"))
        for query in queries:
            query.processAllAvailable()
            query.stop()
    assert collect_sorted_rows(job.result()) == [("b", timestamp_at().date(), 2, 0, 2)]
    state_row_counts = {
        operator.operatorName: operator.numRowsTotal
        for operator in queries[0].lastProgress.stateOperators
    }
    assert state_row_counts["dedupe"] == 1


def test_heavy_hitters_are_tracked_with_bounded_state(spark, tmp_path):
    rng = random.Random(6)
    targets = sorted(f"t{int(rng.paretovariate(0.6))}" for _ in range(3000))
    add_events = [
        make_event(event_id, "add", None, target)
        for event_id, target in enumerate(targets)
    ]
    job = HeavyHitterTargets(spark, str(tmp_path / "job"), share=0.04)
    heavy_hitters = collect_by_key(
        job.catch_up(
            FileStreamSource(spark, tmp_path).deliver(
                add_events[:1400], add_events[1400::2], add_events[1401::2]
            )
        )
    )
    exact_counts = Counter(targets)
    assert job.counters.read().count() <= 50 < len(exact_counts)
    assert heavy_hitters.keys() >= {
        target for target, count in exact_counts.items() if count >= 180
    }
    for target, (count, total) in heavy_hitters.items():
        assert total == 3000 and 120 <= count <= exact_counts[target] <= count + 60
