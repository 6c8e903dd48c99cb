"""Aligning the tokens of two tokenizers over the same texts.

Every text is encoded by a byte-level vocabulary (A) and by a piece vocabulary
(B).  Both split the same bytes, a space followed by the text, so each token is
an interval of byte offsets.  Groups are found by interval coalescing: all tokens
are sorted by their start, and a new group begins where a start reaches the
largest end so far.  Tokens of A and B whose intervals overlap are linked.

How often two ids are linked in the whole corpus tells which tokens translate
into each other.  ``add_link_counts`` gives every text the counts of its links.
Frequent pairs, of which ``COMMON_PAIRS`` bounds the number, are looked up in
a table sent to all tasks; the others are joined.

Null and empty texts, and texts that B does not keep byte for byte, have no
tokens.  Special tokens are plain text.  Rows that repeat an id are aligned separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm import bpe, packing
from tillsight.llm.common import save_stage, whole_text
from tillsight.session import ship_package

# Pairs that make up at least one link in so many are looked up without a join.
COMMON_PAIRS = 2_000_000
# Bits of a pair (a, b) that hold b; no vocabulary has a million ids.
B_BITS = 20
B_MASK = (1 << B_BITS) - 1
ALIGNED = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(),
           "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int32())}


class Pieces:
    """A piece vocabulary with the bytes that each id stands for."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.bytes = [bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode()
                      for i, name in enumerate(names)]
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)


@lru_cache(2)
def piece_vocabulary(model: bytes) -> Pieces:
    return Pieces(model)


@lru_cache(2)
def _byte_sizes(content: bytes) -> np.ndarray:
    """How many bytes each id of a byte-level vocabulary stands for."""
    ranks = bpe.vocabulary(content).ranks
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return sizes


def coalesce(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each interval of A and of B: a group ends where no interval reaches further."""
    start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.zeros(len(start), np.int64)
    group[order[1:]] = np.cumsum(start[order[1:]] >= reach[:-1])
    return group[:len(start_a)], group[len(start_a):]


def overlaps(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair (index in A, index in B) of overlapping intervals; within each side they ascend without overlap."""
    first = np.searchsorted(end_b, start_a, "right")
    many = np.searchsorted(start_b, end_a, "left") - first
    a = np.repeat(np.arange(len(start_a)), many)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)


def _group_texts(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray,
                 texts: int) -> pa.Array:
    """Groups of each text as ``a1,a2|b1;a3|b2``."""
    ids, group, text = np.concatenate([ids_a, ids_b]), np.concatenate([group_a, group_b]), np.concatenate([of_a, of_b])
    side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
    order = np.lexsort((side, group))
    ids, group, side, text = ids[order], group[order], side[order], text[order]
    before = np.zeros(len(ids), np.int8)
    before[1:] = np.where(text[1:] != text[:-1], 0, np.where(group[1:] != group[:-1], 1, np.where(side[1:] != side[:-1], 2, 3)))
    parts = pc.binary_join_element_wise(pa.array(["", ";", "|", ","]).take(pa.array(before)), pa.array(ids).cast(pa.string()), "")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), parts), "")


def align_batch(texts: list[str], byte_words, byte_sizes: np.ndarray, pieces: Pieces) -> pa.StructArray:
    """The columns ``ALIGNED`` of a list of texts."""
    ids_a = byte_words.encode_ordinary_batch([" " + text for text in texts], num_threads=1)
    ids_b = pieces.processor.encode(texts, num_threads=1)
    for i, text in enumerate(texts):
        whole = (" " + text).encode()
        if not text or b"".join(map(pieces.bytes.__getitem__, ids_b[i])) != whole or byte_words.decode_bytes(ids_a[i]) != whole:
            ids_a[i] = ids_b[i] = []
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (ids_a, ids_b))
    of_a, of_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
    a, b = (np.fromiter((i for ids in side for i in ids), np.int64, int(n.sum())) for side, n in ((ids_a, n_a), (ids_b, n_b)))
    # The texts lie end to end, so all of them are aligned at once.
    end_a, end_b = np.cumsum(byte_sizes[a]), np.cumsum(pieces.sizes[b])
    start_a, start_b = end_a - byte_sizes[a], end_b - pieces.sizes[b]
    group_a, group_b = coalesce(start_a, end_a, start_b, end_b)
    # every group holds tokens of both sides
    n_groups = np.bincount(of_a[np.append(True, group_a[1:] != group_a[:-1])[:len(a)]], minlength=len(texts))
    left, right = overlaps(start_a, end_a, start_b, end_b)
    pair, owner = a[left] << B_BITS | b[right], of_a[left]
    order = np.lexsort((pair, owner))
    pair, owner = pair[order], owner[order]
    first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1]))[:len(pair)])
    offsets = pa.array(np.searchsorted(owner[first], np.arange(len(texts) + 1)), pa.int32())
    columns = [n_a, n_b, n_groups, np.bincount(owner, minlength=len(texts)), _group_texts(a, b, group_a, group_b, of_a, of_b, len(texts)),
               pa.ListArray.from_arrays(offsets, pa.array(pair[first])),
               pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.append(first, len(pair))), pa.int32()))]
    return pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], list(ALIGNED))


def align_tokens(df: DataFrame, byte_vocabulary: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align both tokenizers over every text.

    Columns: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (ids as ``a1,a2|b1;a3|b2``),
    and the distinct id pairs linked (``pairs``, a in the upper bits and b in the lower ``B_BITS``) with their ``times``.
    """
    ship_package(df.sparkSession)
    content, model = bpe.read_file(byte_vocabulary), bpe.read_file(piece_model)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in bpe.chunks(batch.column(1).to_pylist()):
                done = align_batch(texts, packing.tokenizer(content), _byte_sizes(content), piece_vocabulary(model))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *done.flatten()], [id_column, *ALIGNED])
    source = df.select(id_column, whole_text(text_column).alias("_text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(align, f"`{id_column}` {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                    "pairs array<long>, times array<int>")


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy()


def _sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair, place = np.unique(_flat(batch.column(0)), return_inverse=True)
        n = np.bincount(place, _flat(batch.column(1)), len(pair)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus join each id pair (``n``), and whether no other id is linked more often with its b (``best``)."""
    counts = save_stage(aligned.select("pairs", "times").mapInArrow(_sum_pairs, "pair long, n long")
                        .groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    b = F.col("pair").bitwiseAND(F.lit(B_MASK))
    # one row for each id of B's vocabulary at most
    most = F.broadcast(counts.groupBy(b.alias("b")).agg(F.max("n").alias("most")))
    return counts.withColumn("b", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def add_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose id pair is the most frequent one of its b, and
    ``count_sum`` adds up the corpus-wide counts of all links.
    """
    ship_package(aligned.sparkSession)
    texts = save_stage(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = save_stage(count_pairs(texts), "pairs")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counts.where(F.col("n") * COMMON_PAIRS >= total).orderBy("pair").toArrow()
    keys, n, best = (common.column(i).to_numpy() for i in range(3))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, many, first = np.append(keys, -1), np.append(n, 0), np.append(best, False)
        for batch in batches:
            pair, times = _flat(batch.column(1)), _flat(batch.column(2)).astype(np.int64)
            upto = np.cumsum(pc.list_value_length(batch.column(1)).to_numpy())
            at = np.searchsorted(keys, pair)
            at[known[at] != pair] = len(keys)

            def per_text(values: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(values))[upto], prepend=0)
            missing = at == len(keys)
            offsets = pa.array(np.append(0, np.cumsum(per_text(missing))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(per_text(times * first[at])), pa.array(per_text(times * many[at])),
                 *(pa.ListArray.from_arrays(offsets, pa.array(values[missing])) for values in (pair, times))],
                ["_row", "n_best", "count_sum", "pairs", "times"])
    found = save_stage(texts.select("_row", "pairs", "times").mapInArrow(
        look_up, "_row long, n_best long, count_sum long, pairs array<long>, times array<long>"), "common-links")
    rare = (found.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("_row", "link.pairs", "link.times")
            .join(counts, F.col("pairs") == F.col("pair"))
            .select("_row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")))
    sums = (found.select("_row", "n_best", "count_sum").unionAll(rare)
            .groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return texts.drop("pairs", "times").join(sums, "_row").drop("_row")
