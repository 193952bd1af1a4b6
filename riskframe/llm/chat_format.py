"""Format conversations of differing layouts for chat training.

Chat corpora name and nest their turns differently: lists of messages, lists of speeches,
prompts with responses, instructions with inputs and outputs.  A table that holds several
layouts (as Spark infers it from mixed JSON files) has the fields of all of them, null where a
record lacks them.  The nested paths of the fields that a record fills are hashed, and the hash
selects the mapping that turns the record into turns, each a role and a text.  ``LAYOUTS``
declares the mappings; a new layout needs no code.

The turns are then written with control strings around them.  Control strings that occur in
roles or texts are escaped: a backslash goes in after their first character, besides those that
stand there already, so reading takes away exactly what writing put in.  The result is a list
of segments, of which those to be learnt (the whole texts of the learnt roles) are marked.

A null role or text counts as empty.  Turns with the same number follow each other by role,
then text; those without a number come first.  Repeated rows are turns of their own.  Rows
without a ``conv_id`` make up one conversation.  A record that fits no mapping keeps its row,
with a null ``layout`` and no segments.  Columns outside the layouts are ignored.  A
conversation becomes one value, which Spark limits to 2 GB.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings to which chat templates and tokenizers give a meaning.
CONTROL_STRINGS = (TURN_START, TEXT_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

TURNS = "array<struct<role:string,text:string>>"
SEGMENTS = "array<struct<text:string,learn:boolean>>"


@dataclass(frozen=True)
class Layout:
    """How one layout spells a conversation.

    Either ``turns`` names an array of structs with the fields ``role`` and ``text``, or
    ``parts`` lists each turn's role and the fields that make up its text, joined by an empty
    line.  ``optional`` paths may be null throughout a record.  ``names`` translates roles.
    """

    name: str
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    parts: Sequence[tuple[str, Sequence[str]]] = ()
    optional: Sequence[str] = ()
    names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        if self.turns is None:
            return [name for _, names in self.parts for name in names]
        return [self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"]

    def path_sets(self) -> list[list[str]]:
        """Every sorted set of paths that a record of this layout may fill."""
        fixed = [p for p in self.paths() if p not in self.optional]
        return [sorted([*fixed, *some]) for n in range(len(self.optional) + 1) for some in combinations(self.optional, n)]

    def read(self) -> Column:
        """The record's turns."""
        if self.turns is None:
            made = [F.when(F.coalesce(*map(quoted, names)).isNotNull(),
                           F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *map(quoted, names)).alias("text")))
                    for role, names in self.parts]
            return F.array_compact(F.array(*made))

        def turn(t: Column) -> Column:
            role = t[self.role]
            for theirs, ours in self.names.items():
                role = F.when(t[self.role] == theirs, ours).otherwise(role)
            return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(t[self.text], F.lit("")).alias("text"))

        return F.transform(quoted(self.turns), turn)


LAYOUTS = (
    Layout("messages", turns="messages", optional=("messages[].role", "messages[].content")),
    Layout("speeches", turns="conversations", role="from", text="value", names={"human": "user", "gpt": "assistant"},
           optional=("conversations[].from", "conversations[].value")),
    Layout("prompt", parts=(("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])), optional=("system", "response")),
    Layout("instruction", parts=(("user", ["instruction", "input"]), ("assistant", ["output"])), optional=("input", "output")),
)


def quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def schema_paths(schema: T.StructType) -> dict[str, Column]:
    """Every text field, array of structs and text field in such an array, with a condition
    that tells whether a record fills it."""
    found = {}
    for top in schema.fields:
        if isinstance(top.dataType, T.StringType):
            found[top.name] = quoted(top.name).isNotNull()
        elif isinstance(top.dataType, T.ArrayType) and isinstance(top.dataType.elementType, T.StructType):
            found[top.name] = quoted(top.name).isNotNull()
            for inner in top.dataType.elementType.fields:
                if isinstance(inner.dataType, T.StringType):
                    inside = F.transform(quoted(top.name), itemgetter(inner.name))
                    found[f"{top.name}[].{inner.name}"] = F.size(F.array_compact(inside)) > 0
    return found


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def canonical_turns(records: DataFrame, keys: Sequence[str], layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """The columns ``keys``, ``layout`` (the name of the mapping that fits, else null) and ``turns``."""
    there = schema_paths(records.schema)
    usable = [x for x in layouts if set(x.paths()) <= set(there)]
    known = sorted({p for x in usable for p in x.paths()})
    filled = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(there[p], p) for p in known]))
    name, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for layout in reversed(usable):
        fits = reduce(Column.__or__, [F.col("filled") == fingerprint(F.array(*map(F.lit, paths))) for paths in layout.path_sets()])
        name, turns = F.when(fits, layout.name).otherwise(name), F.when(fits, layout.read()).otherwise(turns)
    fields = dict.fromkeys(p.split("[")[0] for p in known)
    printed = records.select(F.struct(*map(quoted, keys)).alias("keys"), *map(quoted, fields), fingerprint(filled).alias("filled"))
    return printed.select("keys.*", name.alias("layout"), turns.alias("turns"))


def inside_control_strings(taken: str) -> str:
    """Matches ``taken`` after the first character of a control string that may hold backslashes there."""
    rests = {s[0]: "|".join(rf"\Q{c[1:]}\E" for c in CONTROL_STRINGS if c[0] == s[0]) for s in CONTROL_STRINGS}
    return "|".join(rf"(?<=\Q{first}\E){taken}(?=\\*+(?:{rest}))" for first, rest in rests.items())


def escape(text: Column) -> Column:
    return F.regexp_replace(text, inside_control_strings(""), r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, inside_control_strings(r"\\"), "")


def write_turns(turns: Column, learnt: Sequence[str]) -> Column:
    """The formatted conversation as segments; joined, their texts are the training text."""
    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(F.concat(F.lit(TURN_START), escape(t["role"]), F.lit(TEXT_START)), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*learnt)),
        segment(F.lit(TURN_END), F.lit(False))))).cast(SEGMENTS)


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column) -> Column:
    """All text to be learnt, unescaped, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a training text, as they were before it was written."""
    written = F.split(text, rf"\Q{TURN_END}\E")

    def turn(piece: Column) -> Column:
        halves = F.split(piece, rf"\Q{TEXT_START}\E")
        return F.struct(unescape(F.substring(halves[0], F.lit(len(TURN_START) + 1), F.char_length(halves[0]))).alias("role"),
                        unescape(halves[1]).alias("text"))

    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), turn)


def format_chats(records: DataFrame, keys: Sequence[str] = ("conv_id",), layouts: Sequence[Layout] = LAYOUTS,
                 learnt: Sequence[str] = ("assistant",)) -> DataFrame:
    """The columns ``keys``, ``layout`` and ``segments`` (``text`` and ``learn``) of every record."""
    return canonical_turns(records, keys, layouts).select(
        *map(quoted, keys), "layout", write_turns(F.col("turns"), learnt).alias("segments"))


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``messages`` from a table with one row for each turn."""
    message = F.struct("turn", "role", F.col("text").alias("content"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
