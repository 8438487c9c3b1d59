"""Convert chat logs to training text by replaying each conversation's events and rendering the final messages.

An event has a ``conv_id``, a ``seq`` of any orderable type, the ``turn`` it applies to, a ``role``, a ``text``
and one of the following ``kind`` values:

``message``     starts a new message in the turn, after any existing ones;
``delta``       appends streamed text to the turn's last message;
``edit``        replaces the text of that message;
``regenerate``  replaces the text and discards all later turns, since they responded to the old text.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    when,
)

from shelfcast.llm.frames import map_groups, text_or_empty

EVENT_KINDS = MESSAGE, DELTA, EDIT, REGENERATE = (
    "message",
    "delta",
    "edit",
    "regenerate",
)
# Synthetic event that propagates a regeneration to each later part of the conversation.
_ABANDON = "abandon"
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``opening + role + separator + text + closing``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of every
    control string. Content therefore cannot be mistaken for a turn delimiter, and unescaping restores the original.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = self.opening + self.separator + self.closing
        if (
            min(map(len, self._controls())) < 2
            or len(self.separator) < 2
            or "\\" in markers
        ):
            raise ValueError("Markers need at least two characters, and no backslash.")

    def render(
        self, messages: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs and return the text with the loss spans, in code points, of the trained roles."""
        rendered_turns, loss_spans, offset = [], [], 0
        for role, text in messages:
            header = (
                self.opening
                + _escape(role, *self._controls(), self.separator)
                + self.separator
            )
            body = _escape(text, *self._controls())
            if role in self.trained_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            rendered_turns.append(header + body + self.closing)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), loss_spans

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse the text produced by `render` back into (role, text) pairs."""
        for turn in rendered.split(self.closing)[:-1]:
            role, _, text = turn.removeprefix(self.opening).partition(self.separator)
            yield unescape(role), unescape(text)

    def _controls(self) -> tuple[str, str]:
        return self.opening.strip(), self.closing.strip()


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert complete messages (``conv_id``, ``turn``, ``role``, ``text``) to an event log, one message per row."""
    null_seq = lit(None).cast("long")
    return turns_df.select(
        "conv_id",
        null_seq.alias("seq"),
        "turn",
        lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def render_conversations(
    events_df: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Render conversations into ``conv_id``, ``part``, ``text`` and ``loss_spans`` (code point ranges to train on).

    Each part covers ``part_turns`` turn numbers and is replayed independently, so even very long conversations are
    distributed across tasks. Concatenating the parts in ascending order gives the full text.

    A null role or text is treated as empty, a null turn sorts last, and null ids form a single conversation. Events
    of unknown kind are ignored, and any event starts a message if its turn has none. Redelivered events are
    deduplicated, except those with a null ``seq``, which cannot be identified as duplicates and sort first. Ties on
    ``seq`` are broken by turn, kind (in ``EVENT_KINDS`` order), role and text. Other columns are dropped.
    """
    turn = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    valid_df = events_df.filter(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        call_function("div", greatest(turn, lit(0)), lit(part_turns)).alias("part"),
        "seq",
        turn.alias("turn"),
        "kind",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )

    def render_part(events: Iterator) -> Iterator[tuple]:
        first_event = next(events)
        if messages := replay_events(chain([first_event], events)):
            yield first_event.conv_id, first_event.part, *template.render(messages)

    event_log_df = valid_df.unionByName(
        _build_abandon_events(valid_df), allowMissingColumns=True
    )
    sort_cols = [
        "seq",
        "turn",
        array_position(lit(list(EVENT_KINDS)), col("kind")),
        "role",
        "text",
    ]
    schema = f"{_conv_id_ddl(events_df)}, part long, text string, loss_spans array<struct<start: long, end: long>>"
    return map_groups(event_log_df, ["conv_id", "part"], sort_cols, render_part, schema)


def replay_events(events: Iterable) -> list[tuple[str, str]]:
    """Apply the events in order and return the final (role, text) pairs, sorted by turn."""
    turns: dict[int, list[tuple[str, list[str]]]] = {}
    for event in _deduplicate_events(events):
        if event.kind == _ABANDON:
            turns.clear()
            continue
        if event.kind == REGENERATE:
            turns = {
                turn: messages for turn, messages in turns.items() if turn <= event.turn
            }
        messages = turns.setdefault(event.turn, [])
        if event.kind == MESSAGE or not messages:
            messages.append((event.role, []))
        _, chunks = messages[-1]
        if event.kind != DELTA:
            chunks.clear()
        chunks.append(event.text)
    return [
        (role, "".join(chunks))
        for turn in sorted(turns)
        for role, chunks in turns[turn]
    ]


def audit_conversations(
    rendered_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered conversations into one row of counts and digests each, for reconciliation with the source.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_sha256``
    hashes the ``loss_chars`` unescaped code points under the loss mask. ``formatted_chars`` is the rendered length.
    Partial digests cannot be merged, so a conversation's parts are streamed sequentially through a single task.
    """

    def audit_conversation(parts: Iterator) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            for role, text in template.parse(part.text):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(part.text[span["start"] : span["end"]])
                for span in part.loss_spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(part.text)
        yield part.conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    audit_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    parts_df = rendered_df.select("conv_id", "part", "text", "loss_spans")
    return map_groups(
        parts_df,
        ["conv_id"],
        ["part"],
        audit_conversation,
        f"{_conv_id_ddl(rendered_df)}, {audit_ddl}",
    )


def _build_abandon_events(events_df: DataFrame) -> DataFrame:
    """Build an event that clears each part at the ``seq`` of the latest regeneration in an earlier part, if any."""
    is_regenerate = col("kind") == REGENERATE
    relevant_df = events_df.filter(is_regenerate | (col("part") > 0))
    parts_df = relevant_df.groupBy("conv_id", "part").agg(
        F.max(when(is_regenerate, col("seq"))).alias("seq")
    )
    window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return parts_df.withColumns(
        {"seq": F.max("seq").over(window), "kind": lit(_ABANDON)}
    ).filter("seq IS NOT NULL")


def _deduplicate_events(events: Iterable) -> Iterator:
    for event, duplicates in groupby(events):
        yield from duplicates if event.seq is None else [event]


def _escape(text: str, *controls: str) -> str:
    text = text.replace("\\", "\\\\")
    if not any(control in text for control in controls):
        return text
    return re.sub(f"(?s)(?={'|'.join(map(re.escape, controls))}).", r"\g<0>\\", text)


def _conv_id_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"
