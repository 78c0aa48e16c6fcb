"""Chat conversations as training text, from a declarative template.

A finite-state machine over the roles says whether the turns come in a valid order.  Each
turn becomes three segments, its opening mark, its text and its closing mark, and each
segment says whether a model is trained on it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around the turns of each role, trained roles, and valid successions of roles.

    Every mark, and ``other_open``, begins with a sign that does not occur in it again.
    Turns of other roles are opened by ``other_open``, the role and ``other_close``.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("[OUT]", "</s>")})
    other_open: str = "[TURN:"
    other_close: str = "]"
    other_end: str = "[/TURN]"
    trained: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def _backslashes(template: ChatTemplate, at_least: str) -> str:
    """A pattern for the place after a control string's first sign, up to the rest of it."""
    controls = sorted({m for pair in template.marks.values() for m in pair} | {template.other_open, template.other_end})
    firsts = "".join(sorted({re.escape(c[0]) for c in controls}))
    rests = "|".join(re.escape(c[1:]) for c in controls)
    return f"([{firsts}])({at_least})(?=\\\\*(?:{rests}))"


def escape(text: Column, template: ChatTemplate) -> Column:
    """Put a backslash after the first sign of every control string in a text, and one more
    where there are some already, so that no text holds a control string."""
    return F.regexp_replace(text, _backslashes(template, ""), r"$1\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _backslashes(template, r"\\"), "$1")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``, ``segments`` (array of ``text, loss``), ``formatted`` (their texts
    joined) and ``valid_order``.  Turns are ordered by ``turn``, equal ones by role and text;
    repeated rows are repeated turns.  NULL roles and texts count as empty, NULL turns come
    first, and conversations in an invalid order are formatted as they are.  A conversation
    is one row, as large as its text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    steps = F.create_map(*[F.lit(x) for state, roles in template.next_roles.items() for role in roles for x in (f"{state}>{role}", role)])
    final = F.aggregate("turns", F.lit("start"), lambda state, t: F.coalesce(
        F.try_element_at(steps, F.concat(state, F.lit(">"), t["role"])), F.lit("invalid")))

    def marks(t: Column, at: int) -> Column:
        other = F.concat(F.lit(template.other_open), escape(t["role"], template), F.lit(template.other_close)) if at == 0 else F.lit(template.other_end)
        known = F.create_map(*[F.lit(x) for role, pair in template.marks.items() for x in (role, pair[at])])
        return F.coalesce(F.try_element_at(known, t["role"]), other)

    def segments(t: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(segment(marks(t, 0), F.lit(False)),
                       segment(escape(t["text"], template), t["role"].isin(*template.trained)),
                       segment(marks(t, 1), F.lit(False)))

    written = chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), (final != "invalid").alias("valid_order"))
    return written.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "valid_order")


def read_turns(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add the ``turns`` (array of ``role, text, loss``) that formatted segments stand for."""
    roles = F.create_map(*[F.lit(x) for role, pair in template.marks.items() for x in (pair[0], role)])

    def turn(n: Column) -> Column:
        opening, text = F.get("segments", 3 * n), F.get("segments", 3 * n + 1)
        other = F.substring(opening["text"], F.lit(len(template.other_open) + 1),
                            F.length(opening["text"]) - len(template.other_open) - len(template.other_close))
        return F.struct(F.coalesce(F.try_element_at(roles, opening["text"]), unescape(other, template)).alias("role"),
                        unescape(text["text"], template).alias("text"), text["loss"].alias("loss"))

    count = (F.size("segments") / 3).cast("int")
    return formatted.withColumn("turns", F.transform(F.sequence(F.lit(0), count - 1), turn))


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read the turns back and digest them and the trained text."""
    read = read_turns(format_chats(turns, template), template)
    everything = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(everything, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
