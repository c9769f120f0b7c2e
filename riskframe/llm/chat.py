"""Chat records of any known layout, formatted for training.

Data sets hold conversations as prompts and completions, instructions with
inputs, or lists of messages. The nested field paths that a record fills are
hashed to a fingerprint, which selects the mapping to canonical turns; a
mapping is one line in ``LAYOUTS``. Turns are written with marks around role
and text. Control strings inside a text are escaped, so that they cannot be
taken for marks and the turns can be read back.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that have a meaning of their own in chat templates and vocabularies. Only their first character may be ``<`` or ``[``.
CONTROL_STRINGS = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
LEARNED_ROLES = ("assistant",)


class Layout(NamedTuple):
    """The field paths of a record, and SQL that turns it into ``TURNS``."""

    paths: tuple[str, ...]
    turns: str


def _texts(**texts: str) -> str:
    """SQL for one turn per role."""
    return f"array({', '.join(f"named_struct('role', '{role}', 'text', {text})" for role, text in texts.items())})"


LAYOUTS = (
    Layout(("messages.role", "messages.text"), "transform(messages, m -> struct(m.role, m.text))"),
    Layout(("messages.role", "messages.content"), "transform(messages, m -> struct(m.role, m.content))"),
    Layout(("conversations.from", "conversations.value"), """transform(conversations, m -> struct(
        CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, m.value))"""),
    Layout(("prompt", "completion"), _texts(user="prompt", assistant="completion")),
    Layout(("prompt", "response"), _texts(user="prompt", assistant="response")),
    Layout(("system", "prompt", "response"), _texts(system="system", user="prompt", assistant="response")),
    Layout(("instruction", "output"), _texts(user="instruction", assistant="output")),
    Layout(("instruction", "input", "output"),
           _texts(user="concat(instruction, '\\n\\n', input)", assistant="output")),
)


def field_paths(kind: T.DataType, name: str) -> list[str]:
    """The paths of all fields inside a column that have no fields themselves."""
    while isinstance(kind, T.ArrayType):
        kind = kind.elementType
    if not isinstance(kind, T.StructType):
        return [name]
    return [path for field in kind for path in field_paths(field.dataType, f"{name}.{field.name}")]


def _hashed(paths: list[str]) -> Column:
    return F.xxhash64(F.lit("\n".join(sorted(paths))))


def with_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``fingerprint`` and ``turns``, an array of role and text.

    A record's fingerprint is the hash of the field paths of all its columns
    that are not NULL, among those that ``layouts`` name; so one table may hold
    several layouts. Records of a layout that is not listed have turns NULL.
    """
    known = {path.split(".")[0] for layout in layouts for path in layout.paths}
    paths = {field.name: field_paths(field.dataType, field.name) for field in records.schema if field.name in known}
    filled = [F.when(F.col(c).isNotNull(), F.lit("\n".join(sorted(paths[c])))) for c in sorted(paths)]
    marked = records.withColumn("fingerprint", F.xxhash64(F.concat_ws("\n", *filled)))
    present = {path for own in paths.values() for path in own}
    turns = [F.when(F.col("fingerprint") == _hashed(list(layout.paths)), F.expr(layout.turns).cast(TURNS))
             for layout in layouts if present.issuperset(layout.paths)]
    return marked.withColumn("turns", F.coalesce(*turns, F.lit(None).cast(TURNS)))


def group_messages(rows: DataFrame) -> DataFrame:
    """``conv_id, messages`` from a table with one row per turn (conv_id, turn, role, text).

    Rows of equal turn are ordered by role and text. A conversation is one
    record, however long it is. Rows without conv_id are conversations of one
    turn each.
    """
    message = F.struct("turn", "role", "text")
    named = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("sorted"))
    alone = rows.where(F.col("conv_id").isNull()).select("conv_id", F.array(message).alias("sorted"))
    return named.unionByName(alone).select("conv_id", F.transform("sorted", lambda m: F.struct(
        m["role"].alias("role"), m["text"].alias("text"))).alias("messages"))


#: A control string's first character, the escapes after it, and, not taken up, the rest.
_CONTROL = "([<\\[])(\\\\*)(?=" + "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS) + ")"
_ESCAPED = _CONTROL.replace("(\\\\*)", "\\\\(\\\\*)")


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets one backslash more after its first character."""
    return F.regexp_replace(text, _CONTROL, "$1$2\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def format_turns(turns: Column) -> Column:
    """The formatted conversation as an array of ``text`` and ``learned``, to be read one after the other.

    The learned texts are those of ``LEARNED_ROLES``, without their marks: the
    loss mask. A NULL role or text counts as empty.
    """
    def parts(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        start = F.concat(F.lit(START), escape(role), F.lit(MIDDLE))
        return F.array(*[F.struct(text.alias("text"), learned.alias("learned")) for text, learned in (
            (start, F.lit(False)), (escape(F.coalesce(turn["text"], F.lit(""))), role.isin(*LEARNED_ROLES)),
            (F.lit(END), F.lit(False)))])

    return F.flatten(F.transform(turns, parts))


def formatted_text(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def format_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with their ``fingerprint``, ``turns``, formatted ``parts`` and these as one ``text``.

    Records of an unknown layout have NULL in all but the first.
    """
    return (with_turns(records, layouts).withColumn("parts", format_turns(F.col("turns")))
            .withColumn("text", formatted_text(F.col("parts"))))


def learned_texts(parts: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(F.filter(parts, lambda p: p["learned"]), lambda p: unescape(p["text"]))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation."""
    written = F.split(text, re.escape(END))
    return F.transform(F.slice(written, 1, F.size(written) - 1), lambda turn: F.struct(
        unescape(F.substring_index(turn, MIDDLE, 1).substr(F.lit(len(START) + 1), F.length(turn))).alias("role"),
        unescape(F.substring_index(turn, MIDDLE, -1)).alias("text")))
