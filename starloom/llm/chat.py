"""Training text from chat event logs, with built-in functions alone.

A log has one row per event: ``conv_id``, the ``turn`` whose message it concerns, a rising ``sequence`` number,
the ``event``, and a ``role`` and ``text``. Events are folded into final messages, and these are rendered.

A conversation is handled in *parts* of ``TURNS_PER_PART`` turn numbers. An endless one is thus spread
over tasks and never becomes one value, and the log is still shuffled only once.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    floor,
    isnull,
    lag,
    last,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from starloom.llm.expressions import prefix_scan, sanitize_text

# A delta is appended to its message. Each of the other events discards what the message held before.
MESSAGE, DELTA, EDIT, REGENERATE, DELETE = EVENTS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURNS_PER_PART = 512
_PART_KEY = ("conv_id", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``role_start``, the role, ``text_start``, the text and ``turn_end``.

    Within roles and texts, these and the ``reserved`` strings get a backslash after their first character,
    as does whatever already looks so escaped. All other text stays as it is.
    """

    role_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        openers = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or openers & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs a first character that is inside none, and no backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.role_start, self.text_start, self.turn_end, *self.reserved)

    @property
    def _opener(self) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, f"({self._opener})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._opener})\\", "$1")

    def turns(self, formatted: Column) -> Column:
        """The original ``role`` and ``text`` of each turn of a rendered string."""

        def parsed(fields: Column) -> Column:
            role = substr(fields[0], lit(len(self.role_start) + 1))
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        turns = array_remove(split(formatted, re.escape(self.turn_end)), "")
        return transform(
            transform(turns, lambda turn: split(turn, re.escape(self.text_start))),
            parsed,
        )

    def under_mask(self, formatted: Column, loss_mask: Column) -> Column:
        """The original text of each span of the loss mask."""
        return transform(
            loss_mask,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["end"] - span["start"])
            ),
        )


def compact_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """The final message of each turn: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Its text is that of the last event that is no delta, followed by the later deltas. Its role is the last
    that any event named. A message whose last such event deleted it is left out.

    Events may come in any order, and one that is delivered twice counts once. Null sequence numbers come
    first; equal ones are ordered with deltas last, and then by event, text and role. Null texts and roles
    are empty, a null ``conv_id`` or ``turn`` is one like any other, and unknown events and other columns
    are ignored.
    """
    log = events.where(col("event").isin(*EVENTS)).select(
        "conv_id",
        floor(col("turn").cast("decimal(20)") / turns_per_part)
        .cast("long")
        .alias("part"),
        "turn",
        struct(
            "sequence",
            (col("event") == DELTA).alias("appends"),
            "event",
            "text",
            "role",
        ).alias("step"),
    )
    step = col("step")
    message = Window.partitionBy(*_PART_KEY, "turn")
    in_order = message.orderBy("step")
    # This first window gathers and sorts whole parts, and every later step, rendering included, builds on that.
    entry = struct("turn", step)
    is_repeat = entry.eqNullSafe(
        lag(entry).over(Window.partitionBy(*_PART_KEY).orderBy("turn", "step"))
    )
    marked = log.withColumn("is_repeat", is_repeat).where("NOT is_repeat")
    marked = marked.withColumn("version", count_if(~step["appends"]).over(in_order))
    marked = marked.withColumn(
        "role", last(step["role"], ignorenulls=True).over(in_order)
    )
    latest = marked.withColumn("last_version", F.max("version").over(message))
    current = latest.where("version = last_version").groupBy(*_PART_KEY, "turn")
    folded = current.agg(
        sort_array(collect_list(struct("step", "role"))).alias("steps")
    )
    return folded.where(col("steps")[0]["step"]["event"] != DELETE).select(
        *_PART_KEY,
        "turn",
        sanitize_text(element_at("steps.role", -1)).alias("role"),
        sanitize_text(array_join("steps.step.text", "")).alias("text"),
    )


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """For each ``conv_id`` and ``part`` of folded messages, the ``formatted`` text and its ``loss_mask``.

    Turns are in order, a null turn last, and a conversation is its parts in order, a null part last. The
    mask lists the ``start`` and exclusive ``end``, in code points, of each text of the trained role.
    """
    header = concat(
        lit(template.role_start), template.escape(col("role")), lit(template.text_start)
    )
    turn = struct(
        isnull("turn"),
        "turn",
        (col("role") == template.trained_role).alias("trained"),
        length(header).alias("header_chars"),
        concat(header, template.escape(col("text")), lit(template.turn_end)).alias(
            "rendered"
        ),
    )

    def text_span(turn: Column, end: Column) -> Column:
        start = end - length(turn["rendered"]) + turn["header_chars"]
        return when(
            turn["trained"],
            struct(start.alias("start"), (end - len(template.turn_end)).alias("end")),
        )

    parts = messages.groupBy(*_PART_KEY).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    ends = prefix_scan(
        transform("turns.rendered", lambda rendered: length(rendered)),
        lambda a, b: a + b,
    )
    return parts.select(
        *_PART_KEY,
        array_join("turns.rendered", "").alias("formatted"),
        array_compact(zip_with("turns", ends, text_span)).alias("loss_mask"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Fold a log and render it. An empty log, or one in which all was deleted, gives no rows."""
    return render_messages(compact_events(events, turns_per_part), template)
