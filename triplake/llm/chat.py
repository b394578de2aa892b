"""Chat formatting: conversations to one marked-up text with a loss mask.

A declarative template names the markers, the roles that are learnt, and which role
may follow which. A conversation becomes a list of segments, each with a loss flag;
joined, they are its formatted text. The template's markers inside a role or text are
escaped by one backslash after ``<`` and can be restored exactly.

Defined results: turns are ordered by ``turn``, then role and text, so ties and repeated
rows keep a fixed order and each stays a turn; a null role or text is empty; rows whose
``conv_id`` is null form one conversation; an empty table gives none; columns besides the
four named are ignored. A conversation whose roles break the order is formatted like
any other and marked invalid.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learnt: tuple[str, ...] = ("assistant",)
    # The states of the turn order: each role may be followed by those listed.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    final: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """``<|`` no longer occurs: every ``<``, any backslashes, ``|`` gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) to (conv_id, segments, formatted,
    valid). Every turn has three segments: its opening with the role, its text, and its end."""
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))).alias("said"),
    )
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(said: Column) -> Column:
        opening = F.concat(F.lit(template.start), escape(said["role"]), F.lit("\n"))
        learnt = said["role"].isin(*template.learnt)
        return F.array(
            segment(opening, F.lit(False)),
            segment(escape(said["text"]), learnt),
            segment(F.lit(template.end + "\n"), F.lit(False)),
        )

    moves = F.array(*(F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after))
    last = F.aggregate(
        "turns",
        F.lit(""),
        lambda state, said: F.when(F.array_contains(moves, F.concat(state, F.lit(">"), said["role"])), said["role"]).otherwise("invalid"),
    )
    made = turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), last.isin(*template.final).alias("valid"))
    return made.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def conversation_digests(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """What the formatted conversations hold, read back from their segments."""
    made = format_conversations(conversations, template)
    opening, text = F.lit(len(template.start) + 1), F.col("segments.text")
    step = F.sequence(F.lit(1), F.size("segments"), F.lit(3))

    def said(i: Column) -> Column:
        first, second = F.element_at(text, i), F.element_at(text, i + 1)
        role = F.substring(first, opening, F.length(first) - opening)
        return F.concat(unescape(role), F.lit("\n"), unescape(second), F.lit("\n"))

    turns = F.array_join(F.transform(step, said), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = made.select("conv_id", F.size(step).cast("long").alias("n_turns"), turns.alias("turns"), learnt.alias("learnt"), "formatted", "valid")
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
