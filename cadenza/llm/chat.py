"""Chat formatting: conversations as training text with a loss mask.

A template declares how turns look, which roles are learned from and which role
may follow which. A state machine over the roles checks the order of turns.
Texts are escaped, so a control string inside a text never reads as one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """`opens` stands before the role, `closes` after the text; both begin with `<|`."""

    opens: str = "<|im_start|>"
    closes: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each role; "" is the start of a conversation.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    #: Roles with which a conversation may end.
    ends: tuple[str, ...] = ("assistant",)


_LINE_END = "<|n|>"


def escaped(text: Column) -> Column:
    """Widen each `<|`, so that no control string is left; `unescaped` undoes it."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _valid(turns: Column, template: ChatTemplate) -> Column:
    """Run the state machine: the state is the last role, or NULL after a wrong turn."""
    steps = F.create_map(*(F.lit(x) for a, after in template.follows.items() for b in after for x in (f"{a}>{b}", b)))
    last = F.aggregate(turns, F.lit(""), lambda state, turn: F.try_element_at(steps, F.concat(state, F.lit(">"), turn["role"])))
    return F.coalesce(last.isin(*template.ends), F.lit(False))


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, valid and segments (text, loss).

    `rows` has conv_id, turn, role and text. Turns come in order of `turn`, NULL
    first; rows of one turn are ordered by role and text, and all are kept.
    NULL roles and texts count as empty. Conversations with turns in a wrong
    order are formatted too, with valid false. The segments joined together are
    the formatted conversation; those with loss are learned from.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    role = lambda t: F.replace(escaped(t["role"]), F.lit("\n"), F.lit(_LINE_END))
    parts = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.opens), role(t), F.lit("\n")), F.lit(False)),
                segment(escaped(t["text"]), t["role"].isin(*template.learned)),
                segment(F.lit(template.closes), F.lit(False)),
            ),
        )
    )
    return talks.select("conv_id", _valid(F.col("turns"), template).alias("valid"), parts.alias("segments"))


def formatted_text(segments: str | Column = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Read the turns (role, text) back from a formatted conversation."""
    pieces = F.split(text, "\\Q" + template.opens + "\\E")
    pieces = F.slice(pieces, F.lit(2), F.size(pieces))
    head = lambda p: F.instr(p, "\n")
    body = lambda p: F.substring(p, head(p) + 1, F.length(p) - head(p) - len(template.closes))
    name = lambda p: F.replace(F.substring(p, F.lit(1), head(p) - 1), F.lit(_LINE_END), F.lit("\n"))
    return F.transform(pieces, lambda p: F.struct(unescaped(name(p)).alias("role"), unescaped(body(p)).alias("text")))


def conversation_digests(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from them."""
    talks = format_conversations(rows, template).withColumn("formatted", formatted_text())
    talks = talks.withColumn("turns", read_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return talks.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
