"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut so that only their first piece is
shorter than a full sequence.  Which lengths share a sequence depends only on
how many pieces have each length, at most ``capacity`` numbers.  ``plan_sequences``
works on these counts: for the longest length left it looks up the gap it
leaves in the index of single lengths, of pair sums and of triple sums, and uses
an exact filling as often as the counts allow.  Lengths without an exact
filling take the longest that still fits, again and again.

Pieces are then numbered within their length on the executors and matched to
the plan's slots, so nothing that grows with the table passes through one task.

Null and empty texts are one piece holding only the end-of-document token.
Pieces of repeated ids are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm import bpe
from tillsight.llm.common import save_stage, whole_text
from tillsight.session import ship_package

CAPACITY = 1024
END_OF_TEXT = 2
# Where byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def tokenizer(content: bytes) -> tiktoken.Encoding:
    """An encoder for the content of a vocabulary file, without special tokens."""
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.vocabulary(content).ranks, special_tokens={})


def cut(total: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``total`` tokens."""
    first = total % capacity or capacity
    return [(0, min(first, total)), *((start, capacity) for start in range(first, total, capacity))]


def token_pieces(df: DataFrame, vocabulary_file: str, capacity: int = CAPACITY, end_token: int = END_OF_TEXT,
                 id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with ``end_token`` and cut them into pieces.

    Returns the id, piece, start, length, ids_crc32 (of little-endian unsigned
    32-bit ids) and, with ``with_ids``, the ids themselves.
    """
    ship_package(df.sparkSession)
    content = bpe.read_file(vocabulary_file)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(content)
        for batch in batches:
            for first, group in bpe.chunks(batch.column(1).to_pylist()):
                rows, of, ids = [], [], []
                for i, text in enumerate(group):
                    tokens = np.array([*words.encode_ordinary(text), end_token], "<u4")
                    for number, (start, length) in enumerate(cut(len(tokens), capacity)):
                        piece = tokens[start:start + length]
                        rows.append((number, start, length, zlib.crc32(piece)))
                        of.append(first + i)
                        ids += [piece.astype(np.int32)] if with_ids else []
                number, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of)), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                     *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else [])],
                    [id_column, "piece", "start", "length", "ids_crc32", *(["token_ids"] if with_ids else [])])
    source = df.select(id_column, whole_text(text_column).alias("_text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(pieces, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long"
                             + (", token_ids array<int>" if with_ids else ""))


@dataclass(frozen=True)
class Plan:
    """Slots for pieces: those of one length, from rank ``rank`` on, go to sequences from ``sequence`` on at ``offset``."""
    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _exact_filling(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, those with the longest member first."""
    if left[gap]:
        return (gap,)
    for a in range(gap - 1, 0, -1):
        if not left[a]:
            continue
        rest = gap - a
        if rest <= a and left[rest] > (rest == a):
            return (a, rest)
        if rest >= 2 and 3 * a >= gap:  # a is the longest of three
            b = np.arange(-(-rest // 2), min(a, rest - 1) + 1)
            need = left[b] > (b == a)
            also = left[rest - b] > (b == rest - b).astype(int) + (rest - b == a)
            if (found := np.flatnonzero(need & also)).size:
                return (a, int(b[found[-1]]), int(rest - b[found[-1]]))
    return None


def _best_fit(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """The longest length that fits into the gap, then the longest that fits into what remains."""
    chosen: list[int] = []
    while gap:
        fitting = [x for x in np.flatnonzero(left[:gap + 1])[::-1][:len(chosen) + 1] if left[x] > chosen.count(int(x))]
        if not fitting:
            break
        chosen.append(int(fitting[0]))
        gap -= chosen[-1]
    return tuple(chosen)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Assign all pieces, given how many there are of each length, to sequences.

    Each step uses one combination of lengths as often as the counts allow,
    so the number of steps depends on ``capacity``, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used = np.zeros(capacity + 1, np.int64)
    slots, sequences = [], 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1  # the one that opens the sequence
            gap = capacity - longest
            rest = (_exact_filling(left, gap) or _best_fit(left, gap)) if gap else ()
            left[longest] += 1
            together = (longest, *rest)
            times = min(int(left[x]) // together.count(x) for x in set(together))
            offset = 0
            for length in together:
                slots.append((length, used[length], sequences, offset))
                used[length] += times
                left[length] -= times
                offset += length
            sequences += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    return Plan(*table.T, sequences)


def pack(pieces: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (id, piece, length, ...); sequences have no gaps."""
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranks within a length are counted per bucket, so a very common length is spread over tasks.
    bucket = F.pmod(F.xxhash64(id_column, "piece"), F.lit(buckets)).cast("int")
    dealt = pieces.withColumn("_bucket", bucket)
    sizes = dealt.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    sizes = save_stage(sizes, "piece-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    before = sizes.select("length", "_bucket", (F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket"))
                                                - F.col("_n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(id_column, "piece")) - 1
    ranked = (dealt.withColumn("_rank", rank).join(before, ["length", "_bucket"])
              .withColumn("_rank", (F.col("_rank") + F.col("_before")).cast("long")).drop("_before", "_bucket"))
    key = plan.length << 44 | plan.rank
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, order = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            slot = np.searchsorted(key, length << 44 | order, "right") - 1
            added = {"sequence_id": plan.sequence[slot] + order - plan.rank[slot], "offset": plan.offset[slot]}
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *map(pa.array, added.values())],
                                             [*columns, *added])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(df: DataFrame, vocabulary_file: str, capacity: int = CAPACITY, id_column: str = "doc_id",
                   text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack whole documents: one row per piece with its place."""
    pieces = save_stage(token_pieces(df, vocabulary_file, capacity, END_OF_TEXT, id_column, text_column, with_ids), "pieces")
    return pack(pieces, capacity, id_column)
