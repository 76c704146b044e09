"""Chat records of any known layout as training text with a loss mask.

Data sets store conversations in different ways: a prompt with its completion,
an instruction with its input and output, or a list of messages under various
field names.  A record's fingerprint is the hash of the nested field paths it
has, out of those that some layout uses.  The fingerprint selects the layout,
a declaration of where turns, roles and texts lie, and all layouts lead to the
same turns.

Turns are written with a marker before and after each.  A control string inside
a text gets a backslash after its first character, so it can neither open nor
close a turn, and reading the text back removes exactly that backslash.

Everything is a Spark expression on a record's own columns: no shuffle and no
Python in the tasks.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings with a meaning in common chat templates.
CONTROL_STRINGS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
#: Other names of the roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}
LEARNT_ROLE = "assistant"


@dataclass(frozen=True)
class Exchange:
    """Fields at the top of a record, in turn order.

    ``turns`` pairs a role with the fields that make up its text, joined by an
    empty line.  Fields in ``optional`` may be absent; a turn that has none of
    its fields is left out.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    optional: frozenset[str] = frozenset()

    def paths(self) -> tuple[list[str], list[str]]:
        """Field paths that a record must have and those that it may have."""
        fields = [f for _, names in self.turns for f in names]
        return [f for f in fields if f not in self.optional], [f for f in fields if f in self.optional]

    def read(self, record: Column) -> Column:
        def turn(role: str, names: tuple[str, ...]) -> Column:
            texts = [F.when(_has(record, f), F.coalesce(_text(record, f), F.lit(""))) for f in names]
            found = reduce(lambda a, b: a | b, [t.isNotNull() for t in texts])
            return F.when(found, _turn(F.lit(role), F.concat_ws("\n\n", *texts)))

        return F.array_compact(F.array(*[turn(role, names) for role, names in self.turns]))


@dataclass(frozen=True)
class Messages:
    """A list of messages, each with a role and a text."""

    name: str
    messages: str
    role: str
    text: str
    role_names: dict[str, str] = field(default_factory=dict)

    def paths(self) -> tuple[list[str], list[str]]:
        inside = [f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"]
        return [self.messages], inside

    def read(self, record: Column) -> Column:
        def turn(message: Column) -> Column:
            role = _text(message, self.role)
            for other, name in self.role_names.items():
                role = F.when(role == other, name).otherwise(role)
            return _turn(role, _text(message, self.text))

        return F.transform(_items(record, self.messages), turn)


LAYOUTS = (
    Exchange("completion", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Exchange("instruction", (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
             frozenset({"system", "input"})),
    Messages("messages", "messages", "role", "content"),
    Messages("dialogue", "conversations", "from", "value", ROLE_NAMES),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _has(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "variant").isNotNull()


def _text(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "string")


def _items(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "array<variant>")


def _has_path(record: Column, path: str) -> Column:
    outer, inside, name = path.partition("[].")
    if not inside:
        return _has(record, outer)
    return F.exists(_items(record, outer), lambda item: _has(item, name))


def fingerprint(record: Column, layouts: tuple[Exchange | Messages, ...] = LAYOUTS) -> Column:
    """Hash of the field paths that ``record`` (a variant) has, of those that ``layouts`` name."""
    known = sorted({path for layout in layouts for path in chain(*layout.paths())})
    return F.md5(F.concat_ws("\n", *[F.when(_has_path(record, path), path) for path in known]))


def _fingerprints(layout: Exchange | Messages) -> list[str]:
    """Fingerprints of a layout's records: all its required paths and any of its optional ones."""
    required, optional = layout.paths()
    some = chain.from_iterable(combinations(optional, n) for n in range(len(optional) + 1))
    return [hashlib.md5("\n".join(sorted([*required, *paths])).encode()).hexdigest() for paths in some]


def canonical_turns(records: DataFrame, layouts: tuple[Exchange | Messages, ...] = LAYOUTS) -> DataFrame:
    """``conv_id``, ``layout`` and ``turns`` (role, text) of ``records`` (``conv_id``, ``record`` as JSON text).

    Other columns are ignored, as are fields of a record that no layout names.
    A null role or text counts as empty.  Records that are null, no JSON
    object, or of no single known layout keep their row, with ``layout`` and
    ``turns`` null.
    """
    parsed = records.select("conv_id", F.try_parse_json("record").alias("record"))
    known = parsed.withColumn("fingerprint", fingerprint(F.col("record"), layouts))
    name = F.coalesce(*[F.when(F.col("fingerprint").isin(_fingerprints(layout)), layout.name) for layout in layouts])
    turns = F.coalesce(*[F.when(F.col("layout") == layout.name, layout.read(F.col("record"))) for layout in layouts])
    return known.withColumn("layout", name).select("conv_id", "layout", turns.alias("turns"))


def _controls(between: str) -> str:
    """Alternatives that match after the first character of a control string, with ``between`` before the rest."""
    first = sorted({c[0] for c in CONTROL_STRINGS})
    rests = {c: "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS if s[0] == c) for c in first}
    return "|".join(rf"(?<={re.escape(c)}){between}(?=\\*(?:{rest}))" for c, rest in rests.items())


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, F.lit(_controls("")), F.lit(r"\\"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, F.lit(_controls(r"\\")), F.lit(""))


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Training text of ``conversations`` (``conv_id``, ``layout``, ``turns``) in ``segments``.

    The segments' texts, joined, are the text to train on; ``learn`` marks
    those that count for the loss, the answers alone.  Conversations without
    turns have no segments; null turns stay null.
    """
    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def written(turn: Column) -> Column:
        return F.array(segment(F.concat(F.lit(START), _role_line(turn["role"]), F.lit("\n")), F.lit(False)),
                       segment(escape(turn["text"]), turn["role"] == LEARNT_ROLE), segment(F.lit(END), F.lit(False)))

    return conversations.select("conv_id", "layout", F.flatten(F.transform("turns", written)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    def turn(part: Column) -> Column:
        lines = F.split(part, "\n", 2)
        return F.struct(_role_of(F.substr(lines[0], F.lit(len(START) + 1))).alias("role"), unescape(lines[1]).alias("text"))

    return F.transform(F.filter(F.split(text, re.escape(END)), lambda part: part != ""), turn)


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask as its authors wrote it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and hashes of what ``format_chats`` wrote, read back from its segments.

    One row per conversation: ``n_turns``, ``turns_sha256`` (role, line feed,
    text, line feed per turn), ``loss_chars`` and ``loss_sha256`` (text under
    the loss mask), ``formatted_chars``, ``layout``.
    """
    read = formatted.select("conv_id", "layout", formatted_text(F.col("segments")).alias("text"),
                            learnt_text(F.col("segments")).alias("learnt"))
    turns = read.withColumn("turns", read_turns(F.col("text")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id", F.when(F.col("turns").isNotNull(), F.size("turns")).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"), "layout")


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` from a table with one row per turn (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow ``turn``, then role and text; repeated rows are repeated turns.
    """
    row = F.struct("turn", "role", "text")
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        "conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns"))
