"""Convert chat event logs to training transcripts.

A log has one row per event: ``conv_id``, ``turn`` (the message's position in the conversation), ``message_id``
(which distinguishes messages with the same turn), ``seq`` (the event order within a message), ``kind``, ``role`` and
``text``. ``replay_events`` reconstructs the final messages and ``render_transcripts`` formats them with a loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import StrEnum
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring,
    transform,
    when,
)

from starloom.llm.corpus import broadcast_if_small, sanitise_text
from starloom.llm.workers import prepare_workers
from starloom.sources.scratch import materialise

# Conversations are split into parts of this many turn numbers, which spreads very long ones across tasks.
TURNS_PER_PART = 64
LOSS_ROLE = "assistant"

_LAST_PART = 2**63 - 1
_AUDIT_COLUMNS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class EventType(StrEnum):
    """The operation that an event applies to its message."""

    MESSAGE = "message"  # creates the message, with its role and any initial text
    DELTA = "delta"  # appends streamed text
    EDIT = "edit"  # replaces the text
    REGENERATE = (
        "regenerate"  # replaces the response with this text and the deltas that follow
    )
    DELETE = (
        "delete"  # deletes the message, until it is recreated, edited or regenerated
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    When a role or text contains one of these markers or a ``reserved`` string, it is escaped with a backslash after
    its first character. Strings that differ from these only by backslashes are escaped too, which makes escaping
    reversible. All other text is unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has at least two characters and no backslash"
            )
        markers = self.controls[:3]
        suffixes = [
            marker[start:] for marker in markers for start in range(len(marker))
        ]
        if (
            sum(
                suffix.startswith(marker) or marker.startswith(suffix)
                for suffix in suffixes
                for marker in markers
            )
            > 3
        ):
            raise ValueError(
                "the turn markers must not overlap, or a text could complete one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never occur in escaped text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return regexp_replace(text, self._openings(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, rf"({self._openings()})\\", "$1")

    def turns(self, transcript: Column) -> Column:
        """Parse a transcript into ``array<struct<role, text>>``."""

        def parse_turn(turn: Column) -> Column:
            header, body = (
                split_part(turn, lit(self.role_end), lit(part_num))
                for part_num in (1, 2)
            )
            role = substr(header, lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return transform(
            array_remove(split(transcript, re.escape(self.turn_end)), ""), parse_turn
        )

    def _openings(self) -> str:
        """Build a regex matching the first character of each control string, ignoring backslashes in the rest."""
        heads = [re.escape(control[0]) for control in self.controls]
        tails = [
            "".join(r"\\*+" + re.escape(char) for char in control[1:])
            for control in self.controls
        ]
        # The leading character class avoids evaluating the alternation on characters that cannot match.
        return f"[{''.join(dict.fromkeys(heads))}](?:{'|'.join(map('(?<={})(?={})'.format, heads, tails))})"


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log to reconstruct its final messages: ``conv_id, part, turn, message_id, role, text``.

    Duplicate events are applied once. Distinct events with the same ``seq`` are ordered with deltas last, then by
    kind, role and text; a null ``seq`` sorts first. Null text is treated as empty, a message with no role gets an
    empty role, and events with a null or unknown kind are ignored. Null is a valid conversation id, turn or message
    id. Other columns are ignored, and an empty log yields no rows.
    """
    part = coalesce(floor(col("turn") / TURNS_PER_PART), lit(_LAST_PART))
    message_key = ["conv_id", "part", "turn", "message_id"]
    valid_events = events.filter(col("kind").isin([kind.value for kind in EventType]))
    log = valid_events.withColumn("part", part).select(
        *message_key, "seq", "kind", "role", sanitise_text().alias("text")
    )
    log = log.repartition("conv_id", "part").distinct()

    is_delta = col("kind") == EventType.DELTA.value
    message_window = Window.partitionBy(*message_key)
    log = log.withColumn(
        "step",
        row_number().over(
            message_window.orderBy("seq", is_delta, "kind", "role", "text")
        ),
    )
    log = log.withColumn(
        "restart", F.max(when(is_delta, 0).otherwise(col("step"))).over(message_window)
    )

    final_chunks = collect_list(
        when(col("step") >= col("restart"), struct("step", "text"))
    )
    messages = log.groupBy(*message_key).agg(
        sanitise_text(max_by("role", when(col("role").isNotNull(), col("step")))).alias(
            "role"
        ),
        array_join(sort_array(final_chunks)["text"], "").alias("text"),
        bool_or(
            (col("step") == col("restart")) & (col("kind") == EventType.DELETE.value)
        ).alias("withdrawn"),
    )
    return messages.filter(~col("withdrawn")).drop("withdrawn")


def render_transcripts(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render ``replay_events`` output as ``conv_id, part, transcript, loss_spans``, without an extra shuffle.

    A full conversation is its transcripts concatenated in ``part`` order; most have a single part. Messages are
    ordered by turn (nulls last), with ties broken by role and text, and are never truncated. ``loss_spans`` holds
    the ``start`` and ``end`` of each assistant text, as code point offsets into the transcript.
    """
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    turns = messages.withColumn("body", template.escape(col("text")))
    turns = turns.withColumn("written", concat(header, "body", lit(template.turn_end)))

    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "role", "text", "message_id"
    )
    turns = turns.withColumn(
        "end", F.sum(length("written")).over(part_window) - len(template.turn_end)
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    return turns.groupBy("conv_id", "part").agg(
        array_join(
            sort_array(collect_list(struct("end", "written")))["written"], ""
        ).alias("transcript"),
        sort_array(collect_list(when(col("role") == LOSS_ROLE, span))).alias(
            "loss_spans"
        ),
    )


def audit_transcripts(
    transcripts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered transcripts and compute counts and digests of each conversation's training content.

    A digest must be computed sequentially, so each multi-part conversation streams through a single task, which
    holds only one batch of parts at a time. Single-part conversations are hashed without a shuffle.

    Returns:
        ``conv_id``; ``n_turns``; ``turns_sha256``, over the role, newline, text and newline of each turn;
        ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and ``formatted_chars``.
    """
    long_ids = (
        transcripts.filter(col("part") != 0)
        .select(col("conv_id").alias("long_id"))
        .distinct()
    )
    long_ids = broadcast_if_small(materialise(long_ids))
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    long_convs = transcripts.join(long_ids, is_long, "left_semi").repartition("conv_id")
    ordered = transcripts.join(long_ids, is_long, "left_anti").union(
        long_convs.sortWithinPartitions("conv_id", "part")
    )

    turns = template.turns(col("transcript"))
    loss_texts = transform(
        "loss_spans",
        lambda span: template.unescape(
            substring("transcript", span["start"] + 1, span["end"] - span["start"])
        ),
    )
    parts = ordered.select(
        col("conv_id").cast("long"),
        transform(
            turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
        ).alias("turns"),
        array_join(loss_texts, "").alias("learned"),
        length("transcript").alias("length"),
    )
    prepare_workers(transcripts.sparkSession)
    return parts.mapInArrow(_digest_batches, _AUDIT_COLUMNS)


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        _digest_conversation(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(rows, 4096)):
        batch = pa.RecordBatch.from_pylist(chunk)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["learned"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["learned"])
        formatted_chars += part["length"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
