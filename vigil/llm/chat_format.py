"""Chat formatting: records of many layouts become canonical turns, then one training text.

A record's layout is recognised by its fingerprint, a hash of its nested field paths.
Each known layout declares how its fields map to turns.  The formatted text can be read
back exactly, whatever the turns contain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TURNS_TYPE = "array<struct<role:string,text:string>>"
LOSS_ROLES = ("assistant",)


def turn(role: Column | str, text: Column) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else role).cast("string").alias("role"),
                    F.coalesce(text.cast("string"), F.lit("")).alias("text"))


@dataclass(frozen=True)
class Layout:
    """``schema`` lists the fields; ``turns`` maps them, given a function from name to column."""

    name: str
    schema: str
    turns: Callable[[Callable[[str], Column]], Column]


def speaker(name: Column) -> Column:
    return F.when(name == "human", "user").when(name == "gpt", "assistant").otherwise(name)


LAYOUTS = (
    Layout("messages", "messages array<struct<role string, content string>>",
           lambda field: F.transform(field("messages"), lambda m: turn(m["role"], m["content"]))),
    Layout("speakers", "conversations array<struct<from string, value string>>",
           lambda field: F.transform(field("conversations"), lambda m: turn(speaker(m["from"]), m["value"]))),
    Layout("prompt", "prompt string, completion string",
           lambda field: F.array(turn("user", field("prompt")), turn("assistant", field("completion")))),
    Layout("prompt with system text", "system string, prompt string, completion string",
           lambda field: F.array(turn("system", field("system")), turn("user", field("prompt")),
                                 turn("assistant", field("completion")))),
    Layout("instruction", "instruction string, output string",
           lambda field: F.array(turn("user", field("instruction")), turn("assistant", field("output")))),
    Layout("instruction with input", "instruction string, input string, output string",
           lambda field: F.array(
               turn("user", F.concat_ws("\n\n", field("instruction"), F.when(field("input") != "", field("input")))),
               turn("assistant", field("output")))),
)


def field_paths(data_type: T.DataType) -> str:
    """The nested field names of a type, sorted, written as ``schema_of_variant`` does but without value types."""
    if isinstance(data_type, T.StructType):
        fields = sorted((f.name, field_paths(f.dataType)) for f in data_type.fields)
        return "OBJECT<" + ", ".join(f"{name}: {inner}" if inner else name for name, inner in fields) + ">"
    if isinstance(data_type, T.ArrayType):
        return f"ARRAY<{field_paths(data_type.elementType)}>"
    return ""


def schema_fingerprint(schema: T.StructType) -> str:
    return hashlib.sha256(field_paths(schema).encode()).hexdigest()


def record_fingerprint(record: Column) -> Column:
    """Fingerprint of each JSON record; equal to that of a table with the same fields."""
    described = F.schema_of_variant(F.try_parse_json(record))
    scalar = r"(VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|STRING|BINARY|DATE|TIMESTAMP_NTZ|TIMESTAMP|DECIMAL\(\d+,\d+\))"
    return F.sha2(F.regexp_replace(F.regexp_replace(described, f": {scalar}(?=[,>])", ""), f"<{scalar}>", "<>"), 256)


def table_turns(records: DataFrame) -> Column:
    """Canonical turns of a table whose columns, apart from others, are those of a known layout.

    The layout with the most fields among the table's columns is taken.
    """
    found = []
    for layout in LAYOUTS:
        schema = T.StructType.fromDDL(layout.schema)
        own = T.StructType([f for f in records.schema.fields if f.name in schema.names])
        if schema_fingerprint(own) == schema_fingerprint(schema):
            found.append((len(schema), layout))
    if not found:
        raise ValueError(f"no known layout has the fields {records.columns}")
    return max(found, key=lambda f: f[0])[1].turns(F.col)


def record_turns(record: Column) -> Column:
    """Canonical turns of a column of JSON records of mixed layouts.

    Records that are null, malformed or of an unknown layout have null turns.
    """
    turns = F.lit(None).cast(TURNS_TYPE)
    for layout in LAYOUTS:
        parsed = F.from_json(record, layout.schema)
        known = schema_fingerprint(T.StructType.fromDDL(layout.schema))
        turns = F.when(record_fingerprint(record) == known, layout.turns(parsed.getField)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """Break up every control string in a text with backslashes, so that none is left."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("##"), F.lit("#\\#")), F.lit("</"), F.lit("<\\/"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: Column, loss_roles: tuple[str, ...] = LOSS_ROLES) -> Column:
    """Struct of ``formatted`` and ``loss_spans``.

    A turn is written as ``### role: text</turn>`` and a line feed.  The spans (``start``,
    counted from 0, and ``length``, in code points) cover the escaped texts of the roles to
    learn from.  A null role is written as an empty one.
    """
    def written(t: Column) -> Column:
        role = F.replace(escape(F.coalesce(t["role"], F.lit(""))), F.lit(ROLE_END), F.lit(":\\ "))
        return F.struct(F.concat(F.lit(TURN_START), role, F.lit(ROLE_END)).alias("head"), escape(t["text"]).alias("text"),
                        F.coalesce(t["role"].isin(*loss_roles), F.lit(False)).alias("learned"))

    def advance(done: Column, t: Column) -> Column:
        start = done["end"] + F.length(t["head"])
        length = F.length(t["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length + len(TURN_END)).alias("end"), F.when(
            t["learned"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    parts = F.transform(turns, written)
    return F.struct(
        F.array_join(F.transform(parts, lambda t: F.concat(t["head"], t["text"], F.lit(TURN_END))), "").alias("formatted"),
        F.aggregate(parts, nothing, advance, lambda done: done["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made from."""
    pieces = F.filter(F.split(formatted, TURN_END), lambda piece: piece != "")

    def parsed(piece: Column) -> Column:
        head = F.substring_index(piece, ROLE_END, 1)
        text = F.substr(piece, F.length(head) + len(ROLE_END) + 1)
        return F.struct(unescape(F.substr(head, F.lit(len(TURN_START) + 1))).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, parsed)


def read_learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["length"]))), "")


def gather_messages(rows: DataFrame) -> DataFrame:
    """One record with ``messages`` for each ``conv_id`` of a table with a row for each turn.

    Turns are ordered by number, ties by role and text; repeated rows are repeated turns.
    """
    message = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("content"))
    ordered = F.sort_array(F.collect_list(message))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda m: F.struct(
        m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))


def format_records(records: DataFrame) -> DataFrame:
    """All rows of a table in a known layout, with ``formatted`` and ``loss_spans``.

    Columns of these names are replaced.
    """
    made = records.withColumn("_chat", format_turns(table_turns(records)))
    return made.withColumns({"formatted": F.col("_chat.formatted"), "loss_spans": F.col("_chat.loss_spans")}).drop("_chat")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the result.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn.
    """
    made = format_records(gather_messages(rows)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
