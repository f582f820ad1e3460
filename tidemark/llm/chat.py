"""Format conversations for training: turn order, control strings and the loss mask.

A declarative template says how a turn opens and closes, which roles may follow which, and
whose text is learned from.  Control strings start with ``<|``; where a text holds these two
characters, one more bar follows them in the output, so no text can imitate a control string
and reading back restores it exactly.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ESCAPES = (("<|", "<||"), ("\n", "<|n|>"))


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which turn may follow which, and which roles carry the loss."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    ends: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = dataclasses.field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _escape(text: Column) -> Column:
    return _replace(text, *_ESCAPES[0])


def _unescape(text: Column) -> Column:
    return _replace(text, *_ESCAPES[0][::-1])


def _in_order(turns: Column, template: ChatTemplate) -> Column:
    """Run the roles through the template's state machine; false at the first wrong turn."""
    moves = [part for state, roles in template.follows.items() for role in roles
             for part in (F.lit(f"{state}>{role}"), F.lit(role))]
    step = F.create_map(*moves)
    last = F.aggregate(turns, F.lit("start"), lambda state, turn: F.coalesce(
        F.element_at(step, F.concat(state, F.lit(">"), turn["role"])), F.lit("wrong")))
    return last.isin(*template.ends)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id`` with its ``segments`` (text, loss) and whether its turns are ``in_order``.

    Turns are taken by ``turn``, ties by role and text; repeated rows are repeated turns.  Null
    roles and texts are empty.  Conversations out of order are formatted all the same, for the
    caller to drop or mend.  Other columns are not used.
    """
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("t"))

    def segments(turn: Column) -> Column:
        role = _replace(_escape(turn["role"]), *_ESCAPES[1])
        parts = [(F.concat(F.lit(template.opening), role, F.lit(template.after_role)), F.lit(False)),
                 (_escape(turn["text"]), turn["role"].isin(*template.learned)),
                 (F.lit(template.closing), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return listed.select("conv_id", F.flatten(F.transform("t", segments)).alias("segments"),
                         _in_order(F.col("t"), template).alias("in_order"))


def formatted_text(segments: Column) -> Column:
    """The whole text that a model is given."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    written = F.split(text, rf"\Q{template.opening}\E")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.after_role, 1)
        start = F.char_length(role) + len(template.after_role) + 1
        body = F.substring(part, start, F.char_length(part) - start + 1 - len(template.closing))
        return F.struct(_unescape(_replace(role, *_ESCAPES[1][::-1])).alias("role"), _unescape(body).alias("text"))

    return F.transform(F.slice(written, 2, F.size(written)), turn)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the output and return digests to compare."""
    formatted = format_conversations(turns).select(
        "conv_id", "in_order", formatted_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments")).alias("learned"))
    back = formatted.withColumn("turns", read_turns(F.col("formatted")))
    listing = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.encode(listing, "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "in_order")
