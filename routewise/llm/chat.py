"""Training text from chat logs: events folded into messages, messages rendered with a template.

A log holds events: parts of a message as they were streamed, edits, and restarts of an answer.
All events of a conversation meet in one partition, are put in order and give its final messages.
The template marks where turns begin and end.  A text that holds such a mark itself gets it
escaped, so that no text can pose as a turn, and reading a conversation back gives the very
texts that went in.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of events.  Any other kind, null too, counts as a part that follows what was there.
DELTA = "delta"
EDIT = "edit"  # the message becomes this text
REGENERATE = "regenerate"  # what the message said is dropped; it starts again with this text
_FRESH = (EDIT, REGENERATE)


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn's role and text, and other strings that texts may not hold as they are.

    No mark may begin inside another one.
    """

    start: str = "<|start|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)  # roles whose texts a model learns to write

    def _marks(self, slashes: str) -> str:
        """A pattern for the place right after the first character of a mark, and ``slashes`` there."""
        found = {}
        for mark in (self.start, self.text, self.end, *self.reserved):
            found.setdefault(mark[0], []).append(re.escape(mark[1:]))
        return "|".join(rf"(?<={re.escape(first)}){slashes}(?=\\*(?:{'|'.join(rest)}))" for first, rest in found.items())

    def escaped(self, text: Column) -> Column:
        """One backslash more after the first character of every mark."""
        return F.regexp_replace(text, self._marks(""), r"\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._marks(r"\\"), "")


TEMPLATE = ChatTemplate()


def fold_events(
    events: DataFrame,
    conversation: str = "conv_id",
    message: str = "message",
    sequence: str = "sequence",
    kind: str = "kind",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The final messages of every conversation: ``conversation``, ``message``, ``role`` and ``text``.

    ``message`` can have any type that sorts; messages keep its order.  Events apply in the order
    of ``sequence``, ties by kind and text.  A null text adds nothing, the last role that isn't
    null holds, and a message without events doesn't occur.  Other columns are not read.
    """
    event = F.struct(
        F.col(sequence).alias("sequence"), F.col(kind).alias("kind"), F.coalesce(text, F.lit("")).alias("text"), F.col(role).alias("role")
    )
    together = events.select(F.col(conversation).alias("conversation"), F.col(message).alias("message"), event.alias("event"))
    logs = (
        together.repartition("conversation")
        .groupBy("conversation", "message")
        .agg(F.array_sort(F.collect_list("event")).alias("events"))
    )
    fresh = F.reverse(F.transform("events", lambda e: F.coalesce(e["kind"].isin(*_FRESH), F.lit(False))))
    since = F.array_position(fresh, F.lit(True)).cast("int")  # counted from the end, 0 if there is none
    valid = F.when(since > 0, F.slice("events", -since, since)).otherwise(F.col("events"))
    roles = F.array_compact(F.transform("events", lambda e: e["role"]))
    return logs.select(
        F.col("conversation").alias(conversation),
        F.col("message").alias(message),
        F.try_element_at(roles, F.lit(-1)).alias(role),
        F.array_join(F.transform(valid, lambda e: e["text"]), "").alias(text),
    )


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = TEMPLATE,
    conversation: str = "conv_id",
    message: str = "message",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: ``formatted``, and ``pieces`` of it with their ``loss`` mask.

    The pieces in order make up ``formatted``; those with ``loss`` are the texts of learned roles.
    A null role or text counts as empty, and equal messages all stay.
    """
    name = F.coalesce(F.col(role), F.lit(""))
    turn = F.struct(
        F.col(message).alias("message"),
        template.escaped(name).alias("role"),
        template.escaped(F.coalesce(F.col(text), F.lit(""))).alias("text"),
        name.isin(*template.learned).alias("loss"),
    )
    turns = messages.select(F.col(conversation).alias("conversation"), turn.alias("turn"))
    whole = turns.groupBy("conversation").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def piece(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def rendered(t: Column) -> Column:
        head = F.concat(F.lit(template.start), t["role"], F.lit(template.text))
        return F.array(piece(head, F.lit(False)), piece(t["text"], t["loss"]), piece(F.lit(template.end), F.lit(False)))

    pieces = whole.select("conversation", F.flatten(F.transform("turns", rendered)).alias("pieces"))
    formatted = F.array_join(F.transform("pieces", lambda p: p["text"]), "")
    return pieces.select(F.col("conversation").alias(conversation), formatted.alias("formatted"), "pieces")


def read_turns(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The array of (role, text) that a formatted conversation was made from."""
    parts = F.split(formatted, re.escape(template.end))

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substring_index(part, template.text, 1), template.start, -1)
        text = F.substring_index(part, template.text, -1)
        return F.struct(template.unescaped(role).alias("role"), template.unescaped(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learned_text(pieces: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """All text under the loss mask, as it was before escaping."""
    learned = F.filter(pieces, lambda p: p["loss"])
    return F.array_join(F.transform(learned, lambda p: template.unescaped(p["text"])), "")
