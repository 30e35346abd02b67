"""Chat formatting: differing layouts to canonical turns, turns to marked-up training text.

Sources keep conversations as prompt and completion, as instruction and output, as
lists of messages or as one row per turn. The nested field paths of a table are
its layout's fingerprint, which selects a declarative mapping to
``(conv_id, turn, role, text)``. Formatting then marks each turn, and escapes
what looks like a mark inside a text so that it can be read back exactly.

Formatted text is kept as one row per turn; a conversation of any length is the
concatenation of its rows and never needs to fit into one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

_pair = lambda role, text: f"named_struct('role', '{role}', 'text', {text})"
_messages = lambda column, role, text: f"transform({column}, m -> named_struct('role', m.{role}, 'text', m.{text}))"

#: For each layout, its field paths and the expression of its turns; none if it has a row per turn.
#: A table that has the fields of several is read by the first of them.
LAYOUTS = [
    (("conv_id", "turn", "role", "text"), None),
    (("conv_id", "prompt", "completion"), f"array({_pair('user', 'prompt')}, {_pair('assistant', 'completion')})"),
    (("conv_id", "prompt", "response"), f"array({_pair('user', 'prompt')}, {_pair('assistant', 'response')})"),
    (
        ("conv_id", "instruction", "input", "output"),
        f"array({_pair('user', "concat_ws('\\n\\n', instruction, nullif(input, ''))")}, {_pair('assistant', 'output')})",
    ),
    (("conv_id", "messages", "messages[].role", "messages[].content"), _messages("messages", "role", "content")),
    (
        ("conv_id", "conversations", "conversations[].from", "conversations[].value"),
        "transform(conversations, m -> named_struct('role', "
        "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))",
    ),
]


def field_paths(kind: T.DataType, path: str = "") -> set[str]:
    """Every field below a type: ``a.b`` inside structs, ``a[]`` for what an array holds."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    if not isinstance(kind, T.StructType):
        return set()
    found = set()
    for field in kind.fields:
        own = f"{path}.{field.name}".lstrip(".")
        found |= {own} | field_paths(field.dataType, own)
    return found


def fingerprint(paths: set[str]) -> str:
    """A hash of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_MAPPINGS = {fingerprint(set(paths)): turns for paths, turns in LAYOUTS}
_KNOWN = {path for paths, _ in LAYOUTS for path in paths}


def canonical_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` of a table in any known layout.

    Further fields are ignored, whatever their names: if no layout has exactly the known
    fields of the table, the first of ``LAYOUTS`` whose fields are all there is taken.
    Null roles and texts become empty; a table in an unknown layout is an error.
    """
    present = field_paths(conversations.schema)
    own = fingerprint(present & _KNOWN)
    if own not in _MAPPINGS:
        own = next((fingerprint(set(paths)) for paths, _ in LAYOUTS if present.issuperset(paths)), None)
    if own is None:
        raise ValueError(f"no mapping for a table with the fields {sorted(present)}")
    if _MAPPINGS[own]:
        turns = conversations.select("conv_id", F.posexplode(F.expr(_MAPPINGS[own])).alias("turn", "said"))
        conversations = turns.select("conv_id", "turn", "said.role", "said.text")
    filled = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    return conversations.select("conv_id", "turn", filled("role"), filled("text"))


def escape(text: Column) -> Column:
    """Put a backslash into everything that could be, or once was, the start of a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, formatted, loss_from, loss_chars)``: marked-up text and its part under the loss mask.

    Line breaks in a role become spaces. The loss covers the text of assistant turns;
    ``loss_from`` is its first code point in ``formatted``, from 0.
    """
    head = F.concat(F.lit(TURN_START), escape(F.translate("role", "\n", " ")), F.lit("\n"))
    body = escape(F.col("text"))
    return turns.select(
        "conv_id",
        "turn",
        F.concat(head, body, F.lit(TURN_END + "\n")).alias("formatted"),
        F.length(head).alias("loss_from"),
        F.when(F.col("role") == "assistant", F.length(body)).otherwise(0).alias("loss_chars"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, loss_text, formatted_chars)`` read back from formatted turns."""
    inner = F.expr(f"substring(formatted, {len(TURN_START) + 1}, length(formatted) - {len(TURN_START + TURN_END) + 1})")
    role = F.substring_index("inner", "\n", 1)
    return formatted.withColumn("inner", inner).select(
        "conv_id",
        "turn",
        unescape(role).alias("role"),
        unescape(F.expr("substring(inner, length(substring_index(inner, '\\n', 1)) + 2)")).alias("text"),
        unescape(F.expr("substring(formatted, loss_from + 1, loss_chars)")).alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back and digest its turns and the text under its loss mask.

    Turns count in the order of ``turn`` (nulls first), then role and text; repeated
    rows count each time. The rows of a conversation stream through one task, which
    keeps only running digests, so their number is not bounded by memory.
    """
    turns = read_turns(formatted_turns(canonical_turns(conversations)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def finished() -> dict:
            n, said, loss_chars, loss, chars = state
            return {
                "conv_id": current[0], "n_turns": n, "turns_sha256": said.hexdigest(),
                "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars,
            }

        for batch in batches:
            for row in batch.to_pylist():
                if current != (row["conv_id"],):
                    if current:
                        done.append(finished())
                    current, state = (row["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{row['role']}\n{row['text']}\n".encode())
                state[2] += len(row["loss_text"])
                state[3].update(row["loss_text"].encode())
                state[4] += row["formatted_chars"]
            yield pa.RecordBatch.from_pylist(done, schema=out)
            done = []
        if current:
            yield pa.RecordBatch.from_pylist([finished()], schema=out)

    kind = conversations.schema["conv_id"].dataType
    schema = f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    out = pa.schema([
        ("conv_id", pa.string() if isinstance(kind, T.StringType) else pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(digest, schema)
