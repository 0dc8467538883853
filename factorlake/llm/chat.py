"""Chat formatting: heterogeneous conversation layouts to one template, with a loss mask.

A layout is recognised by its schema's fingerprint, a hash of its nested field
paths, which selects a declarative mapping to canonical turns (``role`` and
``text``).  Columns that no layout names are ignored, so extra columns do no harm.

The template writes each turn as ``<s>role`` + line feed + text + ``</s>`` +
line feed.  Control strings inside a text get a backslash after their first
character, which :func:`unescaped` takes out again, so no text can end a turn
or start one.  ``loss_spans`` marks the assistants' texts by code points.

Null texts and roles are empty.  Turns come in order of ``turn``, nulls first;
repeated turns are kept, in order of role and text.  Everything is built-in SQL
functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Control strings that texts may not contain: <s> </s> [INST] [/INST] <<SYS>> <</SYS>> and <|
_CONTROL = r"(?=/?s>|/?INST\]|</?SYS>>|\|)"
BEGIN, END = "<s>", "</s>\n"
_TURNS = "array<struct<role:string,text:string>>"


def field_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """Every leaf of a schema as a path, such as ``messages[].role``."""
    if isinstance(kind, T.StructType):
        return set().union(*(field_paths(f.dataType, f"{prefix}.{f.name}".lstrip(".")) for f in kind.fields))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"),
                    F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _listed(column: str, role: str, text: str, names: dict[str, str] | None = None) -> Column:
    def one(m):
        own = m[role]
        for old, new in (names or {}).items():
            own = F.when(m[role] == old, new).otherwise(own)
        return _turn(own, m[text])
    return F.coalesce(F.transform(F.col(column), one), F.array().cast(_TURNS))


def _instruction() -> Column:
    extra = F.coalesce(F.col("input").cast("string"), F.lit(""))
    asked = F.concat(F.coalesce(F.col("instruction").cast("string"), F.lit("")),
                     F.when(extra == "", "").otherwise(F.concat(F.lit("\n\n"), extra)))
    return F.array(_turn("user", asked), _turn("assistant", F.col("output")))


@dataclass(frozen=True)
class Layout:
    """Field paths that identify a layout and the canonical turns made from them.

    ``grouped`` layouts hold one turn a row; their turns are gathered by id.
    """
    paths: frozenset[str]
    turns: Callable[[], Column]
    grouped: bool = False


_LAYOUTS = (
    Layout(frozenset({"messages[].role", "messages[].content"}), lambda: _listed("messages", "role", "content")),
    Layout(frozenset({"conversations[].from", "conversations[].value"}),
           lambda: _listed("conversations", "from", "value", {"human": "user", "gpt": "assistant"})),
    Layout(frozenset({"instruction", "input", "output"}), _instruction),
    Layout(frozenset({"prompt", "completion"}),
           lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("completion")))),
    Layout(frozenset({"turn", "role", "text"}), lambda: _turn(F.col("role"), F.col("text")), grouped=True),
)
LAYOUTS = {fingerprint(set(layout.paths)): layout for layout in _LAYOUTS}


def layout_of(schema: T.StructType) -> Layout:
    """The layout whose fingerprint equals that of the same fields of ``schema``."""
    present = field_paths(schema)
    for known in _LAYOUTS:
        found = LAYOUTS.get(fingerprint(present & known.paths))
        if found:
            return found
    raise ValueError(f"no known conversation layout has the fields {sorted(present)}")


def canonical_turns(table: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``turns``, an array of role and text, from any known layout."""
    layout = layout_of(table.schema)
    if not layout.grouped:
        return table.select(key, layout.turns().alias("turns"))
    rows = table.select(F.col(key), F.struct(F.col("turn"), layout.turns().alias("said")).alias("at"))
    return rows.groupBy(key).agg(F.sort_array(F.collect_list("at")).alias("all")).select(
        key, F.transform("all", lambda x: x["said"]).alias("turns"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def _role_line(role: Column) -> Column:
    """A role as one line: per cent signs and line feeds are percent-encoded."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescaped(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def formatted(table: DataFrame, key: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """``key``, the ``formatted`` conversation and ``loss_spans``: begin and end code points of trained texts."""
    parts = canonical_turns(table, key).select(key, F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(BEGIN), _role_line(t["role"]), F.lit("\n")).alias("head"),
        escaped(t["text"]).alias("body"), (t["role"] == trained_role).alias("trained"))).alias("parts"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))

    def step(done, part):
        begin = done["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        span = F.struct(begin.alias("begin"), end.alias("end"))
        return F.struct((end + len(END)).alias("at"),
                        F.when(part["trained"], F.array_append(done["spans"], span)).otherwise(done["spans"])
                        .alias("spans"))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return parts.select(key, text.alias("formatted"),
                        F.aggregate("parts", zero, step)["spans"].alias("loss_spans"))


def turns_of(text: Column) -> Column:
    """The canonical turns that a formatted conversation holds."""
    parts = F.filter(F.split(text, END), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        _role_of(F.substring_index(F.substr(p, F.lit(len(BEGIN) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(p, F.instr(p, "\n") + 1)).alias("text")))


def trained_text(text: Column, spans: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substr(text, s["begin"] + 1, s["end"] - s["begin"]))), "")


def read_back(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and digests of what formatted conversations hold, parsed from the formatted text alone."""
    read = conversations.select(key, F.length("formatted").cast("long").alias("formatted_chars"),
                                turns_of(F.col("formatted")).alias("turns"),
                                trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(key, F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
