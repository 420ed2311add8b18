"""Format conversations for fine-tuning, with a loss mask, using any chat template.

A template is an opaque function from turns to text. Rendering one more turn and comparing the two outputs
shows what that turn appended, or that the template rewrote earlier output.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import accumulate, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linktide.llm.batches import batch_udf, configure_workers
from linktide.llm.documents import sanitize_text
from linktide.plans.ordering import with_skewed_position
from linktide.plans.skew import estimate_hot_keys

PART_TURNS = 64
CONTEXT_TURNS = 8

_PLACEHOLDER_TEXTS = ("0", "1")
_AUDIT_BATCH_SIZE = 1_000
_RENDERING_SCHEMA = (
    "text string, rewritten_at int, "
    "spans array<struct<role: string, start: int, end: int, text_start: int, text_end: int, in_loss: boolean>>"
)
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)


class Turn(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """End-exclusive code point offsets of a turn including its markers, and of its text alone."""

    role: str
    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None
    in_loss: bool


class Rendering(NamedTuple):
    """Rendered text. ``rewritten_at`` is the zero-based index of the first span whose turn changed earlier output."""

    text: str
    rewritten_at: int | None
    spans: list[Span]


Template = Callable[[Sequence[Turn]], str]


class TaggedTemplate:
    """Renders each turn as ``<|role|>``, a newline, its text, ``</s>`` and a newline.

    Control strings inside a role or text are escaped with a backslash after their first character, and
    backslashes are doubled. No content can open or close a turn, so :meth:`parse` recovers every turn exactly.
    """

    CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

    _RISKY = re.compile(
        "|".join(
            [
                r"\\",
                *(
                    f"{re.escape(tag[0])}(?={re.escape(tag[1:])})"
                    for tag in CONTROL_STRINGS
                ),
            ]
        )
    )
    _ESCAPED = re.compile(r"\\(.)", re.DOTALL)
    _TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(
            f"<|{self.escape(role)}|>\n{self.escape(text)}</s>\n"
            for role, text in turns
        )

    @property
    def looks_back(self) -> int | None:
        """Zero, as turns render independently. Subclasses may render differently, so they must declare their own."""
        return 0 if type(self) is TaggedTemplate else None

    def escape(self, content: str) -> str:
        if not any(character in content for character in "\\<|["):
            return content
        return self._RISKY.sub(r"\g<0>\\", content)

    def unescape(self, content: str) -> str:
        return self._ESCAPED.sub(r"\1", content)

    def parse(self, text: str) -> list[Turn]:
        return [Turn(*map(self.unescape, turn)) for turn in self._TURN.findall(text)]


def format_conversations(
    turns: DataFrame,
    template: Template = TaggedTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = PART_TURNS,
    context_turns: int = CONTEXT_TURNS,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, text, rewritten_at, spans)``.

    The last three columns come from :func:`render`. Each conversation is split into parts of ``part_turns``
    turns, numbered from 0, whose texts concatenate to the rendering of the whole conversation.

    An opaque template's lookback cannot be inferred by probing, so by default one task renders a conversation
    from its full prefixes, as in :func:`render_in_parts`, in time quadratic in its turns. A template may declare,
    with a ``looks_back`` attribute, that it is append-only and that each turn's output depends on at most that
    many preceding turns. If that is within ``context_turns`` and ``part_turns``, each part is rendered independently
    after the last ``context_turns`` turns of the previous part, so no task holds an unbounded conversation.

    A null role or text is treated as empty. Rows are ordered by ``turn``, nulls last, and then by role and text.
    Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation.
    """
    if part_turns < 1 or context_turns < 0:
        raise ValueError("a part needs a turn, and its context cannot be negative")
    df = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key"),
        "turn",
        *(sanitize_text(F.col(name)).alias(name) for name in Turn._fields),
    )
    df = with_skewed_position(
        df,
        ["key"],
        [F.asc_nulls_last("turn"), *Turn._fields],
        estimate_hot_keys(df, "key"),
    )
    overlap = min(context_turns, part_turns)
    lookback = getattr(template, "looks_back", None)
    if lookback is not None and lookback <= overlap:
        return _format_in_parts(df, template, loss_roles, part_turns, overlap)
    return _format_whole(df, template, loss_roles, part_turns)


def _format_whole(
    df: DataFrame, template: Template, loss_roles: Collection[str], part_turns: int
) -> DataFrame:
    chats = df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("position", *Turn._fields))).alias("turns")
    )
    parts_type = pa.list_(
        pa.struct(to_arrow_schema(StructType.fromDDL(_RENDERING_SCHEMA)))
    )

    def render_chats(roles: pa.ListArray, texts: pa.ListArray) -> pa.ListArray:
        conversations = (
            list(map(Turn, *columns))
            for columns in zip(roles.to_pylist(), texts.to_pylist())
        )
        return pa.array(
            [
                render_in_parts(template, turns, loss_roles, part_turns)
                for turns in conversations
            ],
            parts_type,
        )

    parts = batch_udf(
        df.sparkSession, render_chats, f"array<struct<{_RENDERING_SCHEMA}>>"
    )("turns.role", "turns.text")
    parts = chats.select("key.conv_id", F.posexplode(parts).alias("part", "rendering"))
    return parts.select("conv_id", F.col("part").cast("long"), "rendering.*")


def _format_in_parts(
    df: DataFrame,
    template: Template,
    loss_roles: Collection[str],
    part_turns: int,
    overlap: int,
) -> DataFrame:
    part_indices = F.expr(
        f"sequence((position - 1) DIV {part_turns}, (position - 1 + {overlap}) DIV {part_turns})"
    )
    parts = df.withColumn("part", F.explode(part_indices)).groupBy("key", "part")
    parts = parts.agg(
        F.sort_array(F.collect_list(F.struct("position", *Turn._fields))).alias("turns")
    )
    parts = parts.withColumn(
        "context", F.when(F.col("part") > 0, overlap).otherwise(0)
    ).where("size(turns) > context")
    rendering_type = pa.struct(to_arrow_schema(StructType.fromDDL(_RENDERING_SCHEMA)))

    def render_parts(
        roles: pa.ListArray, texts: pa.ListArray, contexts: pa.Array
    ) -> pa.StructArray:
        conversations = (
            list(map(Turn, *columns))
            for columns in zip(roles.to_pylist(), texts.to_pylist())
        )
        inputs = zip(conversations, contexts.to_pylist())
        return pa.array(
            [render(template, turns, loss_roles, context) for turns, context in inputs],
            rendering_type,
        )

    rendering = batch_udf(df.sparkSession, render_parts, _RENDERING_SCHEMA)(
        "turns.role", "turns.text", "context"
    )
    return parts.select("key.conv_id", "part", rendering.alias("rendering")).select(
        "conv_id", "part", "rendering.*"
    )


def render(
    template: Template,
    turns: Sequence[Turn],
    loss_roles: Collection[str] = ("assistant",),
    context: int = 0,
) -> Rendering:
    """Render successive prefixes of a conversation, and locate each turn by the text it appends.

    The first ``context`` turns belong to an earlier part: they get no spans, and the text begins after them.

    The loss mask covers the text of the spans marked ``in_loss``. If a template rewrites history, offsets from
    earlier prefixes are invalid. Turns then have no ``start`` or ``end``, and their texts are located in the
    full output. With a non-zero ``context`` this raises ValueError, as it would invalidate the earlier part.
    Text that the template omits has no text offsets and is excluded from the loss.
    """
    text, spans = template(turns[:context]) if context else "", []
    context_chars = len(text)
    new_turns = list(enumerate(turns))[context:]
    for index, turn in new_turns:
        next_text = template(turns[: index + 1])
        if not next_text.startswith(text):
            if context:
                raise ValueError(
                    "a template that rewrites history must be rendered from the first turn"
                )
            text = template(turns)
            spans = [
                _build_span(
                    t, None, None, _find_text_span(template, turns, i, text), loss_roles
                )
                for i, t in new_turns
            ]
            return Rendering(text, index, spans)
        text_span = _find_text_span(template, turns[: index + 1], index, next_text)
        text_span = text_span and tuple(offset - context_chars for offset in text_span)
        spans.append(
            _build_span(
                turn,
                len(text) - context_chars,
                len(next_text) - context_chars,
                text_span,
                loss_roles,
            )
        )
        text = next_text
    return Rendering(text[context_chars:], None, spans)


def render_in_parts(
    template: Template,
    turns: Sequence[Turn],
    loss_roles: Collection[str],
    part_turns: int,
) -> list[Rendering]:
    """Render a whole conversation, and split the result after every ``part_turns`` turns.

    A split point is skipped if the template moves a turn's text across it.
    """
    text, rewritten_at, spans = render(template, turns, loss_roles)
    span_offsets = [
        [offset for offset in span[1:-1] if offset is not None] for span in spans
    ]
    ends = list(
        accumulate(
            (max(offsets, default=0) for offsets in span_offsets), max, initial=0
        )
    )
    starts = list(
        accumulate(
            (min(offsets, default=len(text)) for offsets in reversed(span_offsets)), min
        )
    )[::-1]
    split_points = [
        (index, ends[index])
        for index in range(0, len(turns), part_turns)
        if ends[index] <= starts[index]
    ]
    parts = []
    for (start_turn, start), (end_turn, end) in pairwise(
        [*split_points, (len(turns), len(text))]
    ):
        candidates = (
            ()
            if rewritten_at is None
            else range(max(start_turn, rewritten_at), end_turn)
        )
        rewrites = (
            i - start_turn
            for i in candidates
            if not template(turns[: i + 1]).startswith(template(turns[:i]))
        )
        part_spans = [_shift_span(span, -start) for span in spans[start_turn:end_turn]]
        parts.append(Rendering(text[start:end], next(rewrites, None), part_spans))
    return parts


def audit_formatting(
    formatted: DataFrame, template: TaggedTemplate = TaggedTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_conversations` and compute digests to compare with its source.

    Returns, per ``conv_id``: ``n_turns`` and ``turns_sha256`` over each parsed turn's role and text, each
    followed by a newline; ``loss_chars`` and ``loss_sha256`` over the unescaped text under the loss mask;
    ``formatted_chars``; and ``rewrites_history``. Digests are order-dependent, so all parts of a
    conversation stream through one task.
    """
    configure_workers(formatted.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        audits = (
            (key, *_audit_conversation(group, template))
            for key, group in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(audits, _AUDIT_BATCH_SIZE)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(batch_rows, pa.struct(schema))
            )

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_partition, _AUDIT_SCHEMA)
    )


def _audit_conversation(parts: Iterable[dict], template: TaggedTemplate) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for part in parts:
        text = part["text"]
        turns = template.parse(text)
        loss_segments = (
            text[span["text_start"] : span["text_end"]]
            for span in part["spans"]
            if span["in_loss"]
        )
        loss_text = "".join(map(template.unescape, loss_segments))
        turns_digest.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
        rewrites_history |= part["rewritten_at"] is not None
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
        rewrites_history,
    )


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, text: str
) -> tuple[int, int] | None:
    """Locate a turn's text by rendering it with two placeholders and finding their common prefix and suffix."""
    role = turns[index].role
    first, second = (
        template([*turns[:index], Turn(role, probe), *turns[index + 1 :]])
        for probe in _PLACEHOLDER_TEXTS
    )
    if first == second:
        return None
    prefix_len = _common_prefix_length(first, second)
    suffix_len = _common_prefix_length(first[::-1], second[::-1])
    affixes_match = text.startswith(first[:prefix_len]) and text.endswith(
        first[len(first) - suffix_len :]
    )
    return (
        (prefix_len, len(text) - suffix_len)
        if affixes_match and prefix_len + suffix_len <= len(text)
        else None
    )


def _common_prefix_length(first: str, second: str) -> int:
    return bisect_left(
        range(len(first)), True, key=lambda i: not second.startswith(first[: i + 1])
    )


def _shift_span(span: Span, shift: int) -> Span:
    role, *offsets, in_loss = span
    return Span(
        role,
        *(None if offset is None else offset + shift for offset in offsets),
        in_loss,
    )


def _build_span(
    turn: Turn,
    start: int | None,
    end: int | None,
    text_span: tuple | None,
    loss_roles: Collection[str],
) -> Span:
    return Span(
        turn.role,
        start,
        end,
        *(text_span or (None, None)),
        text_span is not None and turn.role in loss_roles,
    )
