"""Bring chats of different layouts into one training format.

Records come with their own nested fields: a prompt with its completion, an
instruction with input and output, or a list of messages. Which of the known
fields a record fills is hashed into a fingerprint, and the fingerprint selects
a declarative mapping to canonical turns. The turns are then written with turn
markers, and control strings inside texts are escaped so that reading back
restores every text exactly. Only DataFrame functions run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """A record layout: the fields it fills, and its turns as an SQL expression."""

    name: str
    fields: tuple[str, ...]
    turns: str


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', '{role}', 'text', {text})"


_WITH_INPUT = "concat(instruction, '\\n\\n', input)"

LAYOUTS = (
    Layout("messages", ("messages.content", "messages.role"),
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout("shares", ("conversations.from", "conversations.value"),
           "transform(conversations, m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))"),
    Layout("prompt", ("completion", "prompt"), f"array({_turn('user', 'prompt')}, {_turn('assistant', 'completion')})"),
    Layout("prompt only", ("prompt",), f"array({_turn('user', 'prompt')})"),
    Layout("instruction", ("instruction", "output"), f"array({_turn('user', 'instruction')}, {_turn('assistant', 'output')})"),
    Layout("instruction with input", ("input", "instruction", "output"),
           f"array({_turn('user', _WITH_INPUT)}, {_turn('assistant', 'output')})"),
)


def _paths(kind: DataType, at: str = "") -> list[str]:
    """Paths of all leaves below a type; list items add no level."""
    if isinstance(kind, ArrayType):
        return _paths(kind.elementType, at)
    if isinstance(kind, StructType):
        return [p for f in kind for p in _paths(f.dataType, f"{at}.{f.name}".lstrip("."))]
    return [at]


def fingerprint(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the known field paths that a record fills; other columns don't count."""
    known = {f for x in layouts for f in x.fields}
    filled = [F.when(F.col(f"`{p.split('.')[0]}`").isNotNull(), F.lit(p)) for p in sorted(_paths(records.schema)) if p in known]
    return F.xxhash64(F.array_join(F.array(*filled) if filled else F.array().cast("array<string>"), ","))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` (its name) and ``turns`` (role, text) to each record.

    A record whose fields fit no layout gets a null layout and no turns. Null
    roles and texts become empty.
    """
    there = set(_paths(records.schema))
    print_ = fingerprint(records, layouts)
    name, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for x in layouts:
        if there.issuperset(x.fields):
            fits = print_ == F.xxhash64(F.lit(",".join(sorted(x.fields))))
            name, turns = F.when(fits, x.name).otherwise(name), F.when(fits, F.expr(x.turns).cast(TURNS)).otherwise(turns)
    empty = F.lit("")
    clean = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], empty).alias("role"), F.coalesce(t["text"], empty).alias("text")))
    return records.withColumns({"layout": name, "turns": clean})


def escape(text: Column) -> Column:
    """Put one more '!' into every '<|', '<!|', '<!!|' ..., so that no marker is left."""
    return F.regexp_replace(text, r"<(!*)\|", r"<$1!|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(!*)!\|", r"<$1|")


def format_turns(turns: Column) -> Column:
    """Pieces of the formatted chat in order: ``text``, and ``loss`` where training counts it.

    Loss covers the assistant's texts, without their markers. A line feed in a
    role is written as a marker of its own.
    """
    def pieces(t: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit("<|nl|>")), F.lit("\n"))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
                       F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))

    return F.flatten(F.transform(turns, pieces))


def render(pieces: Column) -> Column:
    """The formatted chat as one string."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Turns read back from a formatted chat."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - len(END) - 2
        return F.struct(unescape(F.replace(role, F.lit("<|nl|>"), F.lit("\n"))).alias("role"),
                        unescape(F.substring(part, F.length(role) + 2, size)).alias("text"))

    parts = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def loss_texts(pieces: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"]))


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record with ``messages`` per ``conv_id`` of a table with a row for each turn.

    Turns stand by number, then role and text, so repeated rows and ties have a
    fixed order; rows without a number come first.
    """
    return (rows.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("sorted"))
            .select("conv_id", F.transform("sorted", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content"))).alias("messages")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format a table of turns: ``conv_id``, ``layout`` and ``pieces`` (see format_turns)."""
    return canonical_turns(gather_turns(rows)).select("conv_id", "layout", format_turns(F.col("turns")).alias("pieces"))


def summarise(chats: DataFrame) -> DataFrame:
    """Sizes and digests of formatted chats, taken from what is read back."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats
            .withColumn("formatted", render(F.col("pieces")))
            .withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", F.array_join(loss_texts(F.col("pieces")), ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
