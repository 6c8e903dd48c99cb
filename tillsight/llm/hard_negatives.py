"""Hard negatives: rows of another label that score almost as high as a positive.

For each anchor row the best rows of its own label are its positives.  Each
positive's score sets a window (a share of that score, by default 30 to 90 %),
and the best rows of other labels within the window are its hard negatives.
Scores are inner products of vectors in fixed point, so they are whole numbers
that do not depend on the order of summation (exact below 2**53).

Both searches are threshold joins on an inverted index.  The dimensions are sorted
by their weight and indexed in blocks.  A row is left out of the index from the
block on where the norm of its remaining dimensions can no longer lift a score
over the threshold.  Partial scores from the index plus the product of the
remaining norms bound a score from above; only pairs whose bound reaches the
threshold are scored in full.  The threshold starts high and is lowered until
the windows of an anchor are full.

Rows are dealt to parts that fit in a task, and every anchor visits all parts.
A few parts are searched first: what they find lifts the lower ends of the
windows for the others, so those return little.

Rows with a null label, a null vector or a component that is null or not finite
take no part.  Shorter vectors count as padded with zeros.  Rows that repeat an id are
separate rows, but none of them is a positive of an anchor with that id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import save_stage
from tillsight.session import ship_package

POSITIVES, NEGATIVES = 5, 10
# Percent of the positive's score.
LOWEST, HIGHEST = 30, 90
# Components are rounded down to 1/SCALE.
SCALE = 256
PART_ROWS = 1 << 17
# Small tables are searched by several tasks, too.
LEAST_PARTS = 32
BLOCK = 8
# Thresholds as shares of the highest score that the norms allow.
LEVELS = (0.7, 0.5, 0.35, 0.25, 0.15, 0.0, -math.inf)
PAIRS_AT_ONCE = 1 << 21
ROUNDING = 1 + 1e-9


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), -(-width // BLOCK) * BLOCK))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _left_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of what follows each number of blocks of dimensions, from all to none."""
    blocks = (vectors ** 2).reshape(len(vectors), -1, BLOCK).sum(2)
    return np.sqrt(np.append(np.cumsum(blocks[:, ::-1], 1)[:, ::-1], np.zeros((len(vectors), 1)), 1))


def _ranks(groups: np.ndarray) -> np.ndarray:
    """Place of each element within its run of equal values."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


class RowIndex:
    """The rows of one part, in the order of their ids, with inverted indexes for falling thresholds."""

    def __init__(self, rows: pa.Table, width: int):
        vectors = _matrix(rows["vector"], width)
        self.ids, self.labels = (rows[c].to_numpy() for c in ("id", "label"))
        self.id_column = rows["id"].combine_chunks()
        self.width = width
        self.dimensions = np.argsort(-(vectors ** 2).sum(0), kind="stable")
        self.vectors = vectors[:, self.dimensions]
        self.left = _left_norms(self.vectors)
        self.longest = self.left[:, 0].max(initial=0)
        self.postings = {}

    def index(self, level: float) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """For scores of at least ``level`` per unit of query norm: rows by falling number of indexed blocks, that number, and the blocks."""
        if level not in self.postings:
            blocks = np.minimum((self.left >= level).sum(1), self.left.shape[1] - 1)
            order = np.argsort(-blocks, kind="stable")
            self.postings[level] = order, blocks[order], [
                np.ascontiguousarray(self.vectors[order[:np.count_nonzero(blocks > b)], b * BLOCK:(b + 1) * BLOCK].T)
                for b in range(blocks.max(initial=0))]
        return self.postings[level]

    def above(self, level: float, queries: np.ndarray, labels: np.ndarray, ids: np.ndarray, least: np.ndarray,
              same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of all rows of the same or other labels that score at least ``least``."""
        order, indexed, blocks = self.index(level)
        norms, found = _left_norms(queries), []
        step = max(1, PAIRS_AT_ONCE // max(1, len(order)))
        for first in range(0, len(queries), step):
            part = queries[first:first + step]
            score = np.zeros((len(part), len(order)))
            for b, block in enumerate(blocks):
                score[:, :block.shape[1]] += part[:, b * BLOCK:(b + 1) * BLOCK] @ block
            bound = score + norms[first:first + step][:, indexed] * (self.left[order, indexed] * ROUNDING)
            query, place = np.nonzero(bound >= least[first:first + step, None])
            row = order[place]
            wanted = (self.labels[row] == labels[first + query]) == same
            if same:
                wanted &= self.ids[row] != ids[first + query]
            query, place, row = query[wanted], place[wanted], row[wanted]
            exact = score[query, place]
            for b in range(len(self.left[0]) - 1):  # add what the index leaves out
                some = np.flatnonzero(indexed[place] == b)
                exact[some] += np.einsum("ij,ij->i", part[query[some], b * BLOCK:], self.vectors[row[some], b * BLOCK:])
            enough = exact >= least[first + query]
            found.append((first + query[enough], row[enough], exact[enough]))
        return tuple(map(np.concatenate, zip(*found)))

    def search(self, anchors: pa.Table, most: int, same: bool) -> Iterator[pa.RecordBatch]:
        """The first ``most`` rows within each window of each anchor."""
        queries = _matrix(anchors["vector"], self.width)[:, self.dimensions]
        names, labels, ids = (anchors[c].to_numpy() for c in ("anchor", "label", "id"))
        windows = anchors["windows"].combine_chunks()
        sizes = np.diff(windows.offsets.to_numpy())
        low, high = np.full((2, len(queries), sizes.max(initial=0)), math.inf)
        places = np.arange(low.shape[1]) < sizes[:, None]
        low[places], high[places] = (windows.flatten().field(i).to_numpy() for i in (0, 1))
        none = low > high
        low[none], high[none] = math.inf, -math.inf
        least, norm = low.min(1, initial=math.inf), np.sqrt((queries ** 2).sum(1))
        lowest_top = np.where(none, math.inf, high).min(1, initial=math.inf)
        waiting = np.flatnonzero(least < math.inf)
        for level in LEVELS:
            threshold = np.maximum(least, level * self.longest * norm if level > 0 else level)
            # while the threshold is above a window, that window cannot fill
            now = waiting[threshold[waiting] <= lowest_top[waiting]]
            if not len(now):
                continue
            query, row, score = self.above(level * self.longest if level > 0 else level, queries[now], labels[now], ids[now], threshold[now], same)
            query = now[query]
            full, chosen = np.ones(len(queries), bool), []
            for window in range(low.shape[1]):
                inside = np.flatnonzero((score >= low[query, window]) & (score <= high[query, window]))
                inside = inside[np.lexsort((row[inside], -score[inside], query[inside]))]
                inside = inside[_ranks(query[inside]) < most]
                full &= none[:, window] | (np.bincount(query[inside], minlength=len(queries)) >= most)
                chosen.append((inside, np.full(len(inside), window)))
            done = np.zeros(len(queries), bool)
            done[now] = full[now] | (threshold[now] <= least[now])
            inside, window = map(np.concatenate, zip(*chosen))
            of_done = done[query[inside]]
            inside, window = inside[of_done], window[of_done]
            yield pa.RecordBatch.from_arrays([pa.array(names[query[inside]]), pa.array(window, pa.int32()),
                                              self.id_column.take(pa.array(row[inside])), pa.array(score[inside].astype(np.int64))],
                                             ["anchor", "window", "found_id", "score"])
            waiting = waiting[~done[waiting]]


def _join_parts(width: int, most: int, same: bool):
    """Search parts that come sorted by part, each with its rows before its anchors."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, index = None, [], None
        for batch in batches:
            key = batch.column("part").to_numpy().astype(np.int64) * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
            for start, end in zip(edges, np.append(edges[1:], len(key))):
                if key[start] >> 1 != part:
                    part, rows, index = key[start] >> 1, [], None
                piece = pa.Table.from_batches([batch.slice(start, end - start)])
                if key[start] % 2 == 0:
                    rows.append(piece)
                elif rows:
                    index = index or RowIndex(pa.concat_tables(rows), width)
                    yield from index.search(piece, most, same)
    return search


def _first_in_windows(rows: DataFrame, anchors: DataFrame, parts: int, width: int, most: int, same: bool) -> DataFrame:
    """The first ``most`` rows (``found_id``, ``score``, ``place``) within each window of each anchor."""
    kind = rows.schema["id"].dataType.simpleString()
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found_id")

    def search(anchors: DataFrame, first: int, end: int) -> DataFrame:
        visits = anchors.select(F.explode(F.sequence(F.lit(first), F.lit(end - 1))).alias("part"), F.lit(True).alias("is_anchor"),
                                "id", "label", "vector", "anchor", "windows")
        here = rows.where((F.col("part") >= first) & (F.col("part") < end)).select(
            "part", F.lit(False).alias("is_anchor"), "id", "label", "vector", F.lit(None).cast("long").alias("anchor"),
            F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
        found = (here.unionAll(visits).repartition(end - first, "part").sortWithinPartitions("part", "is_anchor", "id")
                 .mapInArrow(_join_parts(width, most, same), f"anchor long, window int, found_id {kind}, score long"))
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    few = math.isqrt(parts)
    best = save_stage(search(anchors, 0, few), "first-found")
    lifted = (best.where(F.col("place") == most).groupBy("anchor")
              .agg(F.map_from_entries(F.collect_list(F.struct("window", F.col("score").cast("double")))).alias("lifted")))
    raised = F.transform("windows", lambda w, i: F.struct(
        F.greatest(w["low"], F.coalesce(F.get(F.map_values(F.map_filter("lifted", lambda k, _: k == i)), F.lit(0)), w["low"])).alias("low"),
        w["high"].alias("high")))
    rest = search(anchors.join(lifted, "anchor", "left").withColumn("windows", raised), few, parts)
    return save_stage(best.unionAll(rest).withColumn("place", F.row_number().over(order)).where(F.col("place") <= most), "found")


def hard_negatives(df: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` is true.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    ship_package(df.sparkSession)
    usable = F.col(label_column).isNotNull() & F.forall(
        F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fixed = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    vectors = save_stage(df.where(usable).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), fixed.alias("vector"),
                                                 F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
                         .withColumn("anchor", F.monotonically_increasing_id()), "vectors")
    count, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width, parts = max(width, 1), max(LEAST_PARTS, -(-count // PART_ROWS))
    rows = vectors.select(F.pmod(F.xxhash64("anchor"), F.lit(parts)).cast("int").alias("part"), "id", "label", "vector")
    everything = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    chosen = vectors.where("is_anchor").drop("is_anchor")
    near = _first_in_windows(rows, chosen.withColumn("windows", everything), parts, width, positives, True)
    pairs = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "found_id", "score"))).alias("positives"))
    window = F.transform("positives", lambda p: F.struct(F.ceil(p["score"] * lowest / 100).cast("double").alias("low"),
                                                         F.floor(p["score"] * highest / 100).cast("double").alias("high")))
    paired = save_stage(chosen.join(pairs, "anchor").withColumn("windows", window), "positives")
    far = _first_in_windows(rows, paired.drop("positives"), parts, width, negatives, False)
    named = paired.select("anchor", F.col("id").alias("anchor_id"), F.posexplode("positives").alias("window", "positive"))
    return far.join(named, ["anchor", "window"]).select(
        "anchor_id", F.col("positive.found_id").alias("positive_id"), F.col("place").alias("rank"), F.col("found_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
