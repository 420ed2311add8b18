"""Per-link history derived from valid link events. Redelivered events are deduplicated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.functions.time import exceeds_time_gap
from linktide.plans.ordering import with_previous_value
from linktide.plans.skew import estimate_hot_keys
from linktide.sources.feeds import EVENT_ORDER, LINK, REMOVE, is_add

SHORT_LIVED_THRESHOLD = timedelta(hours=24)


def link_validity_intervals(events: DataFrame) -> DataFrame:
    """Return each link's validity intervals as ``(opened_by, src, dst, valid_from, valid_to)``.

    Links are initially absent. Events that repeat the previous operation are ignored, so the remaining
    events alternately open and close intervals. ``valid_to`` is null for an open interval.
    """
    hot_keys = estimate_hot_keys(events, *LINK)
    events = with_previous_value(
        events.distinct(), LINK, EVENT_ORDER, F.col("op"), "previous_op", hot_keys
    )
    transitions = events.filter(F.col("op") != F.coalesce("previous_op", F.lit(REMOVE)))
    transitions = with_previous_value(
        transitions, LINK, _latest_first(), F.col("event_at"), "valid_to", hot_keys
    )
    return transitions.filter(is_add()).selectExpr(
        "event_id AS opened_by", *LINK, "event_at AS valid_from", "valid_to"
    )


def short_lived_links(
    events: DataFrame, max_lifetime: timedelta = SHORT_LIVED_THRESHOLD
) -> DataFrame:
    """Pair each add event with the link's next remove event, if it occurs within ``max_lifetime``."""
    removal = F.when(~is_add(), F.struct(*EVENT_ORDER))
    hot_keys = estimate_hot_keys(events, *LINK)
    add_events = with_previous_value(
        events.distinct(), LINK, _latest_first(), removal, "removal", hot_keys
    ).filter(is_add())
    return add_events.filter(
        ~exceeds_time_gap("removal.event_at", "event_at", max_lifetime)
    ).selectExpr(
        "event_id AS add_id",
        "removal.event_id AS remove_id",
        *LINK,
        "event_at AS added_at",
        "removal.event_at AS removed_at",
    )


def _latest_first() -> list[Column]:
    return [F.desc(name) for name in EVENT_ORDER]
