"""Formatting conversations for training, by a declarative template and a role automaton.

A template names the marks around a turn, the roles whose texts count in the loss, and which role may
follow which. Every conversation becomes a list of text segments, each with its own loss flag. Strings
that look like marks inside a role or text get a backslash after their ``<``, which reading removes
again, so no text can end its turn or open another.

Rules for odd rows: a null role or text is an empty one; a turn without a number comes last; turns of
the same number follow by role and text, repeated rows included; a conversation whose roles break the
order is formatted like any other and marked as not valid.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    #: Roles that may come first (under ""), and after each role.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })


CHAT = Template()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _valid(roles: Column, template: Template) -> Column:
    """Run the role automaton: its state is the last role, or null once a turn was out of order."""
    steps = F.create_map(*(
        F.lit(x) for state, roles in template.follows.items() for role in roles for x in (f"{state}>{role}", role)
    ))
    return F.aggregate(roles, F.lit(""), lambda state, role: steps[F.concat(state, F.lit(">"), role)]).isNotNull()


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """(conv_id, n_turns, valid, segments): segments are (text, loss), to be joined without a gap."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn"), role.alias("role"), text.alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.start), escape(t["role"]), F.lit(template.separator))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.trained).alias("loss")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
        )

    return grouped.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _valid(F.col("turns.role"), template).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    return F.concat_ws("", segments["text"])


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.split(formatted, rf"\Q{template.end}\E")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescape(F.substring_index(F.substr(part, F.lit(len(template.start) + 1)), template.separator, 1)).alias("role"),
        unescape(F.substring_index(part, template.separator, -1)).alias("text"),
    ))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])))


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format conversations and read them back: conv_id, n_turns, digests and lengths of the turns and
    of the text under the loss mask, and whether the roles are in order."""
    formatted = format_conversations(turns, template).select(
        "conv_id", "valid", loss_text(F.col("segments")).alias("loss"),
        formatted_text(F.col("segments")).alias("formatted"),
    )
    read = read_turns(F.col("formatted"), template)
    said = F.concat_ws("", F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return formatted.withColumn("read", read).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid",
    )
