"""Chat formatting by prefix-target expansion: one training example for every assistant turn."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from flowsift.llm.expressions import offsets, null_to_empty
from flowsift.session import materialize_as_parquet

TURNS_PER_PART = 256
_CONTEXT_SALTS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    In roles and texts, ``&`` is escaped as ``&amp;`` and the n-th control string (markers, then ``reserved``) as
    ``&n;``. This prevents text from injecting a turn and keeps the formatting reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trainable_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^\w&;]([^&;]*[^\w&;])?", control)
            for control in self.controls
        ):
            raise ValueError(
                "control strings must start and end with a sign and hold neither '&' nor ';'"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        for plain, escaped in self._replacements():
            text = replace(text, lit(plain), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for plain, escaped in reversed(self._replacements()):
            text = replace(text, lit(escaped), lit(plain))
        return text

    def header(self, role: Column) -> Column:
        return concat(lit(self.turn_start), self.escape(role), lit(self.text_start))

    def render(self, role: Column, text: Column) -> Column:
        return concat(self.header(role), self.escape(text), lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of structs with each turn's original ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            body = left(rendered, length(rendered) - len(self.turn_end))
            role, text = (
                self.unescape(substring_index(body, self.text_start, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_start)), ""), parse_turn
        )

    def _replacements(self) -> list[tuple[str, str]]:
        return [
            ("&", "&amp;"),
            *((control, f"&{index};") for index, control in enumerate(self.controls)),
        ]


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per assistant turn.

    Each example contains all earlier turns followed by the reply. The result has ``conv_id``, ``example`` (a sort key
    within the conversation), ``part``, ``text``, and the loss mask ``loss_start`` and ``loss_end``: the zero-based,
    end-exclusive code point offsets of the reply text. ``keep_unanswered`` adds an example without a mask for each
    conversation that does not end in a reply, so that no turn is dropped.

    Conversations are split into parts of ``turns_per_part`` turn numbers, so no task collects a long one in full. An
    example that spans several parts has one row per part, to be read in ``part`` order; only the last has a mask.

    Null roles and texts are treated as empty, and an empty reply has an empty mask. Null turn numbers sort first, ties
    are broken by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Texts are never truncated, other columns are ignored, and empty input produces no examples.
    """
    rows = turns.select(
        "conv_id",
        greatest(floor(col("turn") / turns_per_part), lit(0)).alias("part"),
        struct(
            "turn",
            null_to_empty("role").alias("role"),
            null_to_empty("text").alias("text"),
        ).alias("said"),
    )
    rendered = transform("said", lambda turn: template.render(turn.role, turn.text))
    parts = (
        _collect_sorted_parts(rows, "said")
        .withColumn("written", rendered)
        .withColumns(
            {
                "text": array_join("written", ""),
                "offsets": offsets(transform("written", length)),
            }
        )
    )

    # Only conversations with more than one part appear in these two tables.
    later_parts = _collect_sorted_parts(
        rows.filter("part > 0"), struct("said.turn", "said.role")
    )
    later_parts = materialize_as_parquet(later_parts, "later-chat-parts")
    last_parts = later_parts.groupBy(col("conv_id").alias("long_id")).agg(
        F.max("part").alias("last_part")
    )
    same_conversation = col("conv_id").eqNullSafe(col("long_id"))
    parts, later_parts = (
        df.join(last_parts, same_conversation, "left") for df in (parts, later_parts)
    )

    def explode_examples(df: DataFrame) -> DataFrame:
        keep_last = lit(keep_unanswered) & (
            col("part") == coalesce("last_part", lit(0))
        )
        positions = transform(
            "said",
            lambda turn, i: when(
                (turn.role == template.trainable_role)
                | keep_last & (i == size("said") - 1),
                i,
            ),
        )
        exploded = df.withColumn(
            "position", explode_outer(array_compact(positions))
        ).filter("position is not null")
        return exploded.withColumn("example", struct("part", "position"))

    position = col("position")
    start = col("offsets")[position]
    end = col("offsets")[position + 1]
    is_reply = col("said")[position].role == template.trainable_role
    replies = explode_examples(parts).select(
        "conv_id",
        "example",
        "part",
        left("text", end.cast("int")).alias("text"),
        when(
            is_reply, start + length(template.header(lit(template.trainable_role)))
        ).alias("loss_start"),
        when(is_reply, end - len(template.turn_end)).alias("loss_end"),
    )
    non_final_parts = parts.filter("part < last_part").select("conv_id", "part", "text")
    context = _join_preceding_parts(
        non_final_parts, explode_examples(later_parts).select("long_id", "example")
    )
    return replies.unionByName(context, allowMissingColumns=True)


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by the loss mask of an ``expand_replies`` row, or null if it has no mask."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return template.unescape(substring("text", start + 1, end - start))


def _join_preceding_parts(parts: DataFrame, examples: DataFrame) -> DataFrame:
    """Join each example to all preceding parts. Salting the join key spreads a long conversation across tasks."""
    end_part = col("example.part")
    salted = examples.withColumn(
        "salt", explode(sequence(lit(0), least(end_part, lit(_CONTEXT_SALTS)) - 1))
    )
    same_key = col("conv_id").eqNullSafe(col("long_id")) & (
        col("part") % _CONTEXT_SALTS == col("salt")
    )
    return parts.join(salted, same_key & (col("part") < end_part)).select(
        "conv_id", "example", "part", "text"
    )


def _collect_sorted_parts(df: DataFrame, turn_col: Column | str) -> DataFrame:
    return df.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn_col)).alias("said")
    )
