"""Chat records of several layouts, rendered with one template.

A record is JSON text. The hash of its nested field paths, its schema fingerprint, selects a
declared mapping that turns it into canonical turns. The template then marks each turn and escapes
control strings inside texts, so that the turns can be read back from the output.
"""

from __future__ import annotations

import re
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates. Each starts with < or [.
CONTROL_STRINGS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_TURNS = "array<struct<role:string,text:string>>"


def _pair(user: str, assistant: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {assistant}))"


def _listed(role: str, text: str) -> str:
    return f"transform(r.turns, t -> named_struct('role', {role}, 'text', t.{text}))"


_SPEAKER = "case t.from when 'human' then 'user' when 'gpt' then 'assistant' else t.from end"
#: Per layout: the field paths, the fields to read as `r`, and the canonical turns as SQL.
LAYOUTS = {
    "messages": (
        "messages[].content,messages[].role",
        "messages array<struct<role string, content string>>",
        _listed("t.role", "content").replace("r.turns", "r.messages"),
    ),
    "speakers": (
        "conversations[].from,conversations[].value",
        "conversations array<struct<from string, value string>>",
        _listed(_SPEAKER, "value").replace("r.turns", "r.conversations"),
    ),
    "prompt_completion": ("completion,prompt", "prompt string, completion string", _pair("r.prompt", "r.completion")),
    "prompt_response": ("prompt,response", "prompt string, response string", _pair("r.prompt", "r.response")),
    "instruction": ("instruction,output", "instruction string, output string", _pair("r.instruction", "r.output")),
    "instruction_input": (
        "input,instruction,output",
        "instruction string, input string, output string",
        _pair("concat_ws('\\n\\n', r.instruction, nullif(r.input, ''))", "r.output"),
    ),
}


def field_paths(record: Column) -> Column:
    """Nested field paths of JSON text, sorted and comma-joined, such as `messages[].role`.

    Null for text that isn't JSON. Only the two outer levels are named, which tells chat layouts apart.
    """
    schema = F.schema_of_variant(F.try_parse_json(record))
    inner = F.regexp_replace(schema, r"^OBJECT<|>$", "")
    # `name: ARRAY<OBJECT<a: T, b: T>>` becomes `name[].a,name[].b`.
    listed = F.regexp_extract(inner, r"^(\w+): ARRAY<OBJECT<", 1)
    names = F.regexp_extract_all(F.regexp_replace(inner, r"^\w+: ARRAY<", ""), F.lit(r"(\w+): "), 1)
    return F.array_join(F.transform(names, lambda n: F.when(listed != "", F.concat(listed, F.lit("[]."), n)).otherwise(n)), ",")


def escape(text: Column) -> Column:
    """Text in which no control string is left: a backslash follows the first character of each.

    A control string that already holds backslashes there gets one more, so `unescape` is exact.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_REST})", "$1$2")


def canonical_turns(records: DataFrame, id_column: str = "conv_id", record_column: str = "record") -> DataFrame:
    """Per record: its id, `layout` and `turns`, an array of role and text.

    Null roles and texts become empty. A record whose fingerprint has no mapping, or which is no
    JSON, keeps its row with null layout and turns.
    """
    prints = records.select(
        F.col(id_column), F.col(record_column).alias("record"), F.xxhash64(field_paths(F.col(record_column))).alias("fingerprint")
    )
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for name, (paths, fields, mapping) in LAYOUTS.items():
        fits = F.col("fingerprint") == F.xxhash64(F.lit(paths))
        layout = F.when(fits, F.lit(name)).otherwise(layout)
        read = F.expr(f"transform(array(from_json(record, '{fields}')), r -> {mapping})[0]").cast(_TURNS)
        turns = F.when(fits, read).otherwise(turns)
    filled = F.transform(
        turns,
        lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
        ),
    )
    return prints.select(id_column, layout.alias("layout"), filled.alias("turns"))


def render(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Per row of canonical turns: `formatted` and its `segments`, each with its loss flag.

    The segments joined are the formatted text. The loss falls on assistant texts only, not on
    the marks around them.
    """
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
                F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return turns.select(id_column, segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.col("segments.text"), "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text."""
    pieces = F.filter(F.split(formatted, re.escape(END) + "\n"), lambda piece: piece != "")
    head = len(START) + 1
    return F.transform(
        pieces,
        lambda piece: F.struct(
            F.url_decode(F.substring(F.substring_index(piece, "\n", 1), head, 2**30)).alias("role"),
            unescape(F.substr(piece, F.locate("\n", piece) + 1)).alias("text"),
        ),
    )


def masked_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


#: Layouts of tables: the columns that make up a row, and its turns as SQL.
ROW_LAYOUTS = {
    "role_text": (("role", "text"), "array(named_struct('role', role, 'text', text))"),
    "role_content": (("content", "role"), "array(named_struct('role', role, 'text', content))"),
    "from_value": (("from", "value"), f"array(named_struct('role', {_SPEAKER.replace('t.from', '`from`')}, 'text', value))"),
    "prompt_completion": (("completion", "prompt"), _pair("prompt", "completion")),
    "prompt_response": (("prompt", "response"), _pair("prompt", "response")),
    "instruction": (("instruction", "output"), _pair("instruction", "output")),
}


def turns_of_rows(rows: DataFrame) -> DataFrame:
    """Per conv_id of `rows`: `layouts`, those that its rows have, and `turns`, an array of role and text.

    A row's fingerprint is the hash of the names of its filled columns, and selects the mapping into turns. As a
    column may be null, a mapping also answers to parts of its columns. Rows of different layouts may stand in one
    table. A row with none of these columns filled is a turn without role and text; one that fills columns of
    several layouts has no mapping, and its turns are left out. Columns of no layout are ignored.

    Rows come by `turn`, null first, then by role and text; repeated rows are turns of their own. Null roles and
    texts become empty. The turns of one conversation stand in one row, so they have to stay below 2 GB.
    """
    known = sorted({name for columns, _ in ROW_LAYOUTS.values() for name in columns}.intersection(rows.columns))
    filled = F.concat_ws(",", *(F.when(F.col(f"`{name}`").isNotNull(), F.lit(name)) for name in known))
    nothing = F.expr("array(named_struct('role', '', 'text', ''))").cast(_TURNS)
    fingerprint = F.col("fingerprint")
    layout, turns = F.lit(None).cast("string"), F.when(fingerprint == F.xxhash64(F.lit("")), nothing)
    for name, (columns, mapping) in ROW_LAYOUTS.items():
        if set(columns) <= set(known):
            fits = fingerprint.isin([F.xxhash64(F.lit(",".join(part))) for n in (1, 2) for part in combinations(columns, n)])
            layout, turns = F.coalesce(layout, F.when(fits, F.lit(name))), F.coalesce(turns, F.when(fits, F.expr(mapping).cast(_TURNS)))
    said = F.transform(turns, lambda t: F.struct(*(F.coalesce(t[part], F.lit("")).alias(part) for part in ("role", "text"))))
    mapped = rows.withColumn("fingerprint", F.xxhash64(filled)).select("conv_id", "turn", layout.alias("layout"), said.alias("turns"))
    grouped = mapped.groupBy("conv_id").agg(
        F.array_sort(F.collect_set("layout")).alias("layouts"),
        F.array_sort(F.collect_list(F.when(F.col("turns").isNotNull(), F.struct("turn", "turns")))).alias("rows"),
    )
    return grouped.select("conv_id", "layouts", F.flatten("rows.turns").alias("turns"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation and describe what reads back from the output, per conv_id."""
    out = render(turns_of_rows(rows)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), masked_text(F.col("segments")).alias("loss")
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
