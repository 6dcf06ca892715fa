"""Chat formatting: records of any known layout become canonical turns and one marked string.

A record is a VARIANT value. The nested field paths it has, out of those that any layout
names, are hashed to a fingerprint, and the fingerprint selects the declarative mapping from
its fields to turns of role and text; fields of no layout don't matter. A system text or a
prompt may stand beside a list of messages: it goes before them, unless the list has that turn.
Records that no layout can read are not formatted; ``unread_records`` returns them.

The template is ``<|start|>role<|message|>text<|end|>`` for each turn. Control strings inside
roles and texts (this template's and other common ones) get a backslash behind their first
character, and those already written with backslashes get one more, so that reading is exact.
``loss_spans`` has the places of assistant texts, in characters from 0.

NULL roles and texts count as empty. Turn rows are ordered by turn, ties by role and text,
NULL turns first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
CONTROL = r"(?=\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How to read turns from a record: single fields first, then a list of messages."""

    turns: tuple[tuple[str, str], ...] = ()  # role, path
    messages: tuple[str, str, str] | None = None  # list, role field, text field

    @property
    def paths(self) -> tuple[str, ...]:
        """Field paths that mark the layout."""
        listed = [f"{self.messages[0]}[0].{field}" for field in self.messages[1:]] if self.messages else []
        return tuple(sorted([*(path for _, path in self.turns), *listed]))


SYSTEM, PROMPT, INSTRUCTION = ("system", "$.system"), ("user", "$.prompt"), ("user", "$.instruction")
LISTS = (("$.messages", "role", "content"), ("$.messages", "role", "text"), ("$.conversations", "from", "value"))
SINGLE = ((INSTRUCTION, ("assistant", "$.output")), (INSTRUCTION, ("user", "$.input"), ("assistant", "$.output")),
          (PROMPT, ("assistant", "$.completion")), (PROMPT, ("assistant", "$.response")))
LAYOUTS = (*(Layout(before, messages) for before in ((), (SYSTEM,), (PROMPT,), (SYSTEM, PROMPT)) for messages in LISTS),
           *(Layout((*before, *turns)) for before in ((), (SYSTEM,)) for turns in SINGLE))
#: Role names of some data sets and their canonical form.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
PATHS = sorted({p for layout in LAYOUTS for p in layout.paths})


def fingerprint(record: Column) -> Column:
    """Hash of the known field paths that a record has."""
    present = (F.when(F.try_variant_get(record, p, "variant").isNotNull(), F.lit(p)) for p in PATHS)
    return F.xxhash64(F.array_compact(F.array(*present)))


def canonical_turns(record: Column) -> Column:
    """Turns of a record by the layout that its fingerprint selects."""
    mark, chosen = fingerprint(record), F.lit(None).cast(TURNS)
    for layout in reversed(LAYOUTS):  # the first ones are tried first
        turns = F.array(*(_turn(F.lit(role), F.try_variant_get(record, path, "string")) for role, path in layout.turns))
        if layout.messages:
            path, role, text = layout.messages
            listed = F.transform(F.try_variant_get(record, path, f"array<struct<`{role}`:string,`{text}`:string>>"),
                                 lambda m: _turn(_role(m[role]), m[text]))
            turns = F.concat(F.filter(turns, lambda t: ~F.array_contains(listed, t)), listed) if layout.turns else listed
        expected = F.xxhash64(F.array(*(F.lit(p) for p in layout.paths)))
        chosen = F.when(mark == expected, turns).otherwise(chosen)
    return chosen


def unread_records(records: DataFrame, record: str = "record") -> DataFrame:
    """The rows of ``records`` that ``format_records`` leaves out, as no layout can read them."""
    return records.where(canonical_turns(F.col(record)).isNull())


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _role(name: Column) -> Column:
    out = name
    for old, new in ROLES.items():
        out = F.when(name == old, new).otherwise(out)
    return out


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def format_records(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``formatted`` and ``loss_spans`` (array of ``start, length``), without
    those that ``unread_records`` returns."""
    turns = F.transform(canonical_turns(F.col(record)),
                        lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    records = records.withColumn("_turns", turns).where("_turns is not null")
    opening = lambda t: F.concat(F.lit(START), t["role"], F.lit(MESSAGE))
    walk = F.aggregate(
        "_turns", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")),
        lambda state, t: F.struct(
            (state["at"] + F.length(opening(t)) + F.length(t["text"]) + len(END)).alias("at"),
            F.when(t["role"] == "assistant", F.array_append(state["spans"], F.struct(
                (state["at"] + F.length(opening(t))).alias("start"), F.length(t["text"]).alias("length"))))
            .otherwise(state["spans"]).alias("spans")),
        lambda state: state["spans"])
    text = F.array_join(F.transform("_turns", lambda t: F.concat(opening(t), t["text"], F.lit(END))), "")
    return records.withColumns({"formatted": text, "loss_spans": walk}).drop("_turns")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string, unescaped."""
    parts = F.split(formatted, r"<\|start\|>", -1)
    parts = F.slice(parts, F.lit(2), F.size(parts))  # nothing stands before the first turn
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, MESSAGE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, MESSAGE, -1), END, 1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def turn_records(rows: DataFrame) -> DataFrame:
    """One ``record`` in the messages layout for each conversation of turn rows
    (conv_id, turn, role, text)."""
    turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    messages = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def format_turn_rows(rows: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for conversations given as turn rows."""
    return format_records(turn_records(rows)).drop("record")


def formatted_digest(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests."""
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
