"""Format conversations of typed parts as one training text each, and read them back.

A turn is a role and a list of parts: text, image, audio or document. Each kind of
part has its own visit rule. Media become placeholders in the text, in order, with
a reference and the number of tokens that a model expands the placeholder to.

Control strings begin with `<|`. Where a text holds `<|`, or the same with
backslashes between, it gets one backslash more, so no text can look like a marker
and removing one backslash restores it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,units:int>"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Tokens that one unit of a medium expands to: an image tile, a second, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
_MEDIA = re.compile(r"<\|(?:%s)\|>" % "|".join(UNIT_TOKENS))


def escape(text: Column) -> Column:
    """Text in which no control string can occur; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """What `escape` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def _visit(part: Column) -> Column:
    """A part as it stands in the text, and its attachment if it is a medium."""
    none = F.lit(None).cast("struct<kind:string,ref:string,n_tokens:int>")
    seen = F.struct(escape(part["text"]).alias("out"), none.alias("attachment"))
    for kind, tokens in UNIT_TOKENS.items():
        attachment = F.struct(
            F.lit(kind).alias("kind"), part["ref"].alias("ref"), (F.coalesce(part["units"], F.lit(1)) * tokens).alias("n_tokens")
        )
        seen = F.when(part["kind"] == kind, F.struct(F.lit(f"<|{kind}|>").alias("out"), attachment.alias("attachment"))).otherwise(seen)
    return seen


def text_parts(text: Column) -> Column:
    """A plain text as a list of parts."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text"), text, nothing, nothing).cast(PART))


def format_turns(turns: DataFrame, role_column: str = "role", parts_column: str = "parts") -> DataFrame:
    """Add `formatted`, `attachments` (in the order of their placeholders) and `n_media_tokens`.

    The texts of a conversation's turns, joined in order, are its training text. Parts
    of an unknown or no kind count as text; NULL parts, texts and roles are empty. Columns
    of `turns` that are called like the new ones are replaced.
    """
    visited = F.transform(F.coalesce(parts_column, F.array().cast(f"array<{PART}>")), _visit)
    seen = turns.select(F.struct("*").alias("given"), visited.alias("visited"))
    kept = [c for c in turns.columns if c.lower() not in ("formatted", "attachments", "n_media_tokens")]
    return seen.select(
        *(F.col("given")[c].alias(c) for c in kept),
        F.concat(F.lit(TURN), escape(F.col("given")[role_column]), F.lit(TEXT), F.array_join("visited.out", ""), F.lit(END)).alias("formatted"),
        F.array_compact("visited.attachment").alias("attachments"),
        F.reduce("visited.attachment", F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["n_tokens"], F.lit(0))).alias("n_media_tokens"),
    )


def read_turn(formatted: str) -> tuple[str, str, list[tuple[int, int]]]:
    """Role, text and loss mask of a formatted turn.

    The mask holds the spans of `formatted` that a model learns to write: what an
    assistant says, without markers and placeholders.
    """
    found = _TURN.fullmatch(formatted)
    spans, at = [], found.start(2)
    for medium in _MEDIA.finditer(formatted, found.start(2), found.end(2)):
        spans.append((at, medium.start()))
        at = medium.end()
    spans.append((at, found.end(2)))
    role = unescape(found[1])
    text = "".join(unescape(formatted[a:b]) for a, b in spans)
    return role, text, spans if role == "assistant" else []


def audit_conversations(formatted: DataFrame, id_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """One row per conversation, read back from its formatted turns.

    n_turns, digests of all turns and of the text under the loss mask, that text's
    length, and the length of the whole. Turns with equal numbers are ordered by
    their formatted text, those without a number come first, and rows without an id form one
    conversation. A digest needs its bytes in order, so a conversation is read by one
    task; it streams through in constant memory, however long it is.
    """
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        done: list[tuple] = []

        def finish() -> None:
            if state:
                n, turns, chars, loss, total = state
                done.append((current, n, turns.hexdigest(), chars, loss.hexdigest(), total))

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*done), types)] if done else [pa.array([], t) for t in types]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        names = [id_column, *(f.split()[0] for f in fields.split(", "))]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            types[0] = batch.column(0).type
            for conversation, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if state is None or conversation != current:
                    finish()
                    current, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                formatted_text = text.as_py()
                role, said, spans = read_turn(formatted_text)
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
                for a, b in spans:
                    learned = unescape(formatted_text[a:b])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(formatted_text)
            yield flush()
        finish()
        yield flush()

    ordered = (
        formatted.select(id_column, "formatted", turn_column)
        .repartition(id_column)
        .sortWithinPartitions(id_column, turn_column, "formatted")
        .select(id_column, "formatted")
    )
    schema = ordered.select(id_column).schema
    for field in fields.split(", "):
        schema = schema.add(*field.split())
    return ordered.mapInArrow(read, schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format a table of plain turns (conv_id, turn, role, text) and audit the result."""
    typed = turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    return audit_conversations(format_turns(typed))
