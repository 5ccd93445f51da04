"""Write conversations as single training texts with a loss mask.

The bytes of many conversations are assembled at once: numpy works out the length
of every segment (turn markers, roles and texts), its place in the output and the
source position of every output byte, and one copy fills the output buffer.

Marker strings inside roles and texts are escaped with a backslash after their first
character, so a text can neither end its turn nor start another, and unescaping
gives back exactly what was written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Bytes of text that are assembled in one buffer, unless one conversation is longer.
BUFFER_BYTES = 4 << 20

#: Beginnings of this template's markers, and the markers of other common templates.
_CONTROL = r"(\||/?s>|/?INST\])"
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
_ESCAPED = re.compile(r"([<\[])(\\*)\\" + _CONTROL)


def escape(text: Column) -> Column:
    """Add a backslash inside every control string; NULL becomes an empty text."""
    return F.coalesce(F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3"), F.lit(""))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offset of every value in them."""
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), at


def _assemble(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    """Format the conversations that begin at the rows `starts`."""
    markers = "".join((TURN_START, ROLE_END, TURN_END)).encode()
    roles, role_at = _offsets(rows.column("role"))
    texts, text_at = _offsets(rows.column("text"))
    source = np.concatenate([np.frombuffer(markers, np.uint8), roles, texts])
    first, second = len(TURN_START), len(TURN_START) + len(ROLE_END)

    # Five segments per turn: marker, role, marker, text, marker.
    count = rows.num_rows
    begin, length = np.empty((count, 5), np.int64), np.empty((count, 5), np.int64)
    begin[:, 0], begin[:, 2], begin[:, 4] = 0, first, second
    length[:, 0], length[:, 2], length[:, 4] = first, len(ROLE_END), len(TURN_END)
    begin[:, 1], length[:, 1] = len(markers) + role_at[:-1], np.diff(role_at)
    begin[:, 3], length[:, 3] = len(markers) + roles.size + text_at[:-1], np.diff(text_at)
    ends = np.cumsum(length.ravel())
    places = ends - length.ravel()
    output = source[np.repeat(begin.ravel() - places, length.ravel()) + np.arange(ends[-1])]

    turn_begins = places.reshape(count, 5)[:, 0]
    offsets = np.append(turn_begins[starts], output.size)
    # Positions count characters, not bytes: continuation bytes start none.
    characters = np.concatenate([[0], np.cumsum((output & 0xC0) != 0x80)])
    conversation = np.repeat(np.arange(starts.size), np.diff(np.append(starts, count)))
    learned = np.flatnonzero(rows.column("learned").to_numpy(zero_copy_only=False))
    text_begins = places.reshape(count, 5)[learned, 3]
    origin = characters[offsets[conversation[learned]]]
    spans = pa.StructArray.from_arrays(
        [pa.array(characters[text_begins] - origin), pa.array(characters[text_begins + length[learned, 3]] - origin)],
        ["start", "end"])
    per_conversation = np.concatenate([[0], np.cumsum(np.bincount(conversation[learned], minlength=starts.size))])
    return pa.RecordBatch.from_arrays(
        [rows.column("conv_id").take(pa.array(starts)),
         pa.StringArray.from_buffers(starts.size, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(output)),
         pa.ListArray.from_arrays(pa.array(per_conversation.astype(np.int32)), spans)],
        ["conv_id", "formatted", "loss_spans"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns; turns of a conversation that goes on in the next batch wait for it."""
    def assembled(rows: pa.RecordBatch, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sizes = np.concatenate([[0], np.cumsum(_offsets(rows.column("text"))[1][1:] - _offsets(rows.column("text"))[1][:-1])])
        buffer = sizes[starts] // BUFFER_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(buffer)) + 1).tolist(), starts.size]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            end = starts[b] if b < starts.size else rows.num_rows
            yield _assemble(rows.slice(starts[a], end - starts[a]), starts[a:b] - starts[a])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column("first").to_numpy(zero_copy_only=False))
        if starts.size:
            waiting.append(batch.slice(0, starts[0]))
            held = pa.Table.from_batches(waiting).combine_chunks().to_batches()
            if held:
                yield from assembled(held[0], np.zeros(1, np.int64))
            if starts.size > 1:
                yield from assembled(batch.slice(starts[0], starts[-1] - starts[0]), starts[:-1] - starts[0])
            waiting = [batch.slice(starts[-1])]
        elif batch.num_rows:
            waiting.append(batch)
    if waiting and (held := pa.Table.from_batches(waiting).combine_chunks().to_batches()):
        yield from assembled(held[0], np.zeros(1, np.int64))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: `conv_id`, `formatted` and `loss_spans`.

    `turns` has the columns `conv_id`, `turn`, `role` and `text`; others are ignored.
    Turns are written in the order of `turn`, then of role and text, and repeated rows
    are repeated. `loss_spans` holds the start and end, in characters, of every text
    of the role `assistant`, without markers. NULL roles and texts are written as
    empty, and turns without a `conv_id` form one conversation.
    """
    escaped = turns.select("conv_id", "turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"),
                           F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    marked = escaped.withColumn("first", F.row_number().over(order) == 1)
    schema = (f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, formatted string, "
              "loss_spans array<struct<start:long,end:long>>")
    return marked.mapInArrow(_format, schema)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def summarise_formatted(conversations: DataFrame) -> DataFrame:
    """Per formatted conversation, checksums of what a reader gets back from it:
    `n_turns`, `turns_sha256` of all roles and texts, `loss_chars` and `loss_sha256` of
    the text under the loss mask, and `formatted_chars`."""
    fields = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
              ("loss_sha256", pa.string())]

    @F.arrow_udf("struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string>")
    def read_back(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, loss in zip(formatted.to_pylist(), spans.to_pylist(), strict=True):
            turns = read_turns(text)
            learned = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
            written = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), hashlib.sha256(written.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest()))
        columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)],
                                          [name for name, _ in fields])

    return (conversations.withColumn("_read", read_back("formatted", "loss_spans"))
            .select("conv_id", "_read.*", F.length("formatted").cast("long").alias("formatted_chars")))
