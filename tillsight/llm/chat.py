"""Conversations as training text, with the parts to learn from marked.

Each turn becomes ``### role: text</turn>`` and a line feed.  Backslashes and
the template's own control strings are escaped inside roles and texts, so the
output always reads back to exactly the turns that went in (``read_turns``).
The loss mask covers the text of assistant turns, as code point ranges of the
formatted text.

Turns are sorted by conversation and turn on the executors and then streamed:
headers, texts and footers of a whole batch are copied into one preallocated
buffer by computed positions.  A conversation that spans batches continues in
further parts (``part`` 0, 1, ...), so no conversation has to fit in memory.

Null roles and texts count as empty.  Turns with equal numbers are ordered by
role and text; null turn numbers come first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import ship_package

HEADER, COLON, FOOTER = "### ", ": ", "</turn>\n"
# Control strings are broken by a backslash.  In longer runs of # the first pass leaves threes, which the second one breaks.
ESCAPES = (("\\", "\\\\"), ("###", "##\\#"), ("###", "##\\#"), ("</turn>", "<\\/turn>"))
LEARNED_ROLE = "assistant"


def escape(texts: pa.Array) -> pa.Array:
    for plain, safe in ESCAPES:
        texts = pc.replace_substring(texts, plain, safe)
    return texts


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a string array, and where each string starts and how long it is."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data, offsets[:-1], np.diff(offsets)


def assemble(columns: list[pa.Array], groups: np.ndarray) -> pa.Array:
    """Join the columns of each row and the rows of each group into one string per group.

    ``groups`` has the first row of every group.  All strings are copied at once:
    their lengths give each byte its place in the one output buffer.
    """
    data, starts, sizes = zip(*map(_pieces, columns))
    shift = np.cumsum([0, *map(len, data[:-1])])
    source = np.concatenate(data)
    start = np.stack([s + by for s, by in zip(starts, shift)], 1).ravel()
    size = np.stack(sizes, 1).ravel()
    upto = np.cumsum(size)
    total = int(upto[-1]) if len(upto) else 0
    out = np.empty(total, np.uint8)
    np.take(source, np.arange(total) + np.repeat(start - upto + size, size), out=out)
    row_ends = upto[len(columns) - 1::len(columns)]
    ends = np.concatenate([[0], row_ends[np.append(groups[1:], len(row_ends)) - 1]]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(groups), pa.py_buffer(ends), pa.py_buffer(out))


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, part = (), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        conversation, role, text = batch.columns
        safe_role = pc.replace_substring(escape(role), ":", "\\:")
        columns = [pa.array([HEADER] * len(role)), safe_role, pa.array([COLON] * len(role)), escape(text),
                   pa.array([FOOTER] * len(role))]
        ids = conversation.to_pylist()
        groups = np.array([i for i, x in enumerate(ids) if i == 0 or x != ids[i - 1]])
        chars = np.stack([pc.utf8_length(c).to_numpy(zero_copy_only=False) for c in columns], 1).astype(np.int64)
        row_end = np.cumsum(chars.sum(1))
        group_of = np.searchsorted(groups, np.arange(len(ids)), "right") - 1
        begin = np.concatenate([[0], row_end])[groups]
        text_end = row_end - len(FOOTER) - begin[group_of]
        learned = np.flatnonzero(pc.equal(role, LEARNED_ROLE).to_numpy(zero_copy_only=False))
        spans: list[list[dict]] = [[] for _ in groups]
        for row, end, size in zip(learned.tolist(), text_end[learned].tolist(), chars[learned, 3].tolist()):
            spans[group_of[row]].append({"start": end - size, "end": end})
        parts = []
        for i in groups.tolist():
            part = part + 1 if last == (ids[i],) else 0
            last = (ids[i],)
            parts.append(part)
        yield pa.RecordBatch.from_arrays(
            [conversation.take(pa.array(groups)), pa.array(parts, pa.int32()), assemble(columns, groups).cast(pa.string()),
             pa.array(np.diff(np.append(groups, len(ids))), pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["conv_id", "part", "formatted", "n_turns", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted text and loss ranges of every conversation.

    Takes conv_id, turn, role and text; returns conv_id, part, formatted,
    n_turns and loss_spans (code points within the part, ends exclusive).
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "turn")
    ordered = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_format, f"conv_id {kind}, part int, formatted string, n_turns long, "
                                       "loss_spans array<struct<start:bigint,end:bigint>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    turns = []
    for turn in formatted.split(FOOTER)[:-1]:
        role, text = re.match(r"### ((?:[^\\:]|\\.)*): (.*)", turn, re.DOTALL).groups()
        turns.append((unescape(role), unescape(text)))
    return turns


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read formatted conversations back, one part at a time, and digest what they say."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["part"] == 0:
                done += [now] if now else []
                now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(row["formatted"]):
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
            for span in row["loss_spans"]:
                text = unescape(row["formatted"][span["start"]:span["end"]])
                now[3] += len(text)
                now[4].update(text.encode())
            now[5] += len(row["formatted"])
        yield _rows(done, batch.schema.field("conv_id").type, names)
    if now:
        yield _rows([now], batch.schema.field("conv_id").type, names)


def _rows(done: list[list], id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([x[i].hexdigest() if i in (2, 4) else x[i] for x in done], kind)
                                       for i, kind in enumerate(kinds)], names)


def conversation_report(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, their digest, and the text under the loss mask."""
    formatted = format_conversations(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (formatted.select("conv_id", "part", "formatted", "loss_spans")
            .mapInArrow(_digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))
