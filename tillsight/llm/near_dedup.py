"""Near-duplicate documents: classes of texts that share most of their five-word shingles.

Each document gets a ProbMinHash signature.  Every shingle sends exponential
arrivals, in some bands at a rate equal to how often it occurs and in the others at rate 1; each arrival falls on a random
register, and a register keeps the shingle that arrives first.  A shingle stops
as soon as its next arrival would come after all registers are taken.  Two
signatures agree in a register with the probability Jaccard similarity of
the documents, which is the usual Jaccard similarity where no shingle repeats.

Signatures are cut into bands.  Documents that agree in a band are candidates,
and a candidate pair is linked if the Jaccard similarity of its distinct
shingles is at least ``THRESHOLD``.  Classes are the connected components of
the links.

Large groups are never paired up whole.  Documents with the same words are
represented by one of them.  Then the bands are worked through in steps: in
each bucket one member of every class found so far is compared with one
leader, so a group of near copies collapses within a step or two.  A last
step compares the remaining members of a shared bucket that lie in different
classes.  It leaves out only pairs that cannot be similar enough: a shingle that
just one or two candidates have counts as different in every other pair, which
bounds the similarity from above.

Words are separated by ASCII white space and compared with A-Z in lower case.
Null and empty texts are equal to each other.  Documents of fewer than five
words count as one shingle.  Rows that repeat an id are told apart by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm import words as w
from tillsight.llm.common import save_stage, whole_text
from tillsight.session import ship_package

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 5
# The last bands weigh shingles by how often they occur.
WEIGHTED_BANDS = 8
# The bands that each step adds; the first ones already join most classes.
STEPS = (2, 8, BANDS)


def prob_minhash(hashes: np.ndarray, owner: np.ndarray, texts: int, registers: int, weighted: bool = True) -> np.ndarray:
    """The shingle that each register of each text keeps, given all shingles with the text they belong to."""
    own = w.mix(hashes ^ w.mix(owner.astype(np.uint64)))
    _, first, times = np.unique(own, return_index=True, return_counts=True)
    value, text, rate = hashes[first], owner[first], times.astype(np.float64) if weighted else np.ones(len(times))
    arrival = np.full(texts * registers, np.inf)
    kept = np.zeros(texts * registers, np.uint64)
    clock = np.zeros(len(value))
    step = 0
    while len(value):
        step += 1
        random = w.mix(value + np.uint64(step * 0x9E3779B97F4A7C15 % 2 ** 64))
        clock = clock - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / rate
        place = text * registers + (w.mix(random) % np.uint64(registers)).astype(np.int64)
        sooner = np.flatnonzero(clock < arrival[place])
        np.minimum.at(arrival, place[sooner], clock[sooner])
        winner = sooner[clock[sooner] == arrival[place[sooner]]]
        kept[place[winner]] = value[winner]
        going = clock < arrival.reshape(texts, registers).max(1)[text]
        value, text, rate, clock = value[going], text[going], rate[going], clock[going]
    return kept.reshape(texts, registers)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in w.blocks(batch.column(1)):
            words = w.split(texts)
            hashes, owner = w.shingles(words, SHINGLE)
            kept = np.concatenate([prob_minhash(hashes, owner, len(texts), bands * ROWS, weighted).reshape(len(texts), bands, ROWS)
                                   for bands, weighted in ((BANDS - WEIGHTED_BANDS, False), (WEIGHTED_BANDS, True))], 1)
            bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                bands = w.mix(bands * np.uint64(31) + kept[:, :, row])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)),
                 *(pa.array(w.sequence_hash(words, seed).view(np.int64)) for seed in (1, 2)),
                 pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))],
                ["id", "same", "same2", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in w.blocks(batch.column(1)):
            hashes, owner = w.shingles(w.split(texts), SHINGLE)
            both = np.unique(owner.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32))
            ends = np.searchsorted(both >> np.uint64(32), np.arange(len(texts) + 1))
            values = (both & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                ["id", "shingles"])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): every endpoint with the smallest id it is connected to (``id``, ``root``).

    Each round takes over the smallest root among the neighbours and then that root's
    own root, so long chains shorten by half or more per round.
    """
    edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = save_stage(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
                       .select("id", F.least("id", "low").alias("root")), "roots")
    while True:
        lowest = (edges.join(roots, F.col("b") == F.col("id")).groupBy("a").agg(F.min("root").alias("near")))
        joined = roots.join(lowest, F.col("id") == F.col("a")).select("id", "root", F.least("root", "near").alias("next"))
        jump = roots.select(F.col("id").alias("next"), F.col("root").alias("far"))
        moved = save_stage(joined.join(jump, "next").select("id", F.least("next", "far").alias("root"),
                                                            (F.least("next", "far") < F.col("root")).alias("moved")), "roots")
        roots = moved.select("id", "root")
        if not moved.where("moved").limit(1).count():
            return roots


def _relabel(members: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the classes (``label``) of members that links between labels join."""
    links = save_stage(links, "links")
    if links.isEmpty():
        return members
    roots = components(links).select(F.col("id").alias("label"), "root")
    return save_stage(members.join(roots, "label", "left")
                      .select("id", F.coalesce("root", "label").alias("label")), "labels")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (x, y, a, b) whose shingle sets are similar enough, as links between their labels a and b."""
    left = sets.select(F.col("id").alias("x"), F.col("shingles").alias("_x"))
    right = sets.select(F.col("id").alias("y"), F.col("shingles").alias("_y"))
    common = F.size(F.array_intersect("_x", "_y"))
    return (pairs.join(left, "x").join(right, "y")
            .where(common >= THRESHOLD * (F.size("_x") + F.size("_y") - common)).select("a", "b").distinct())


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """The holders (``x`` <= ``y``) of every shingle that only one or two documents have."""
    return (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
            .agg(F.min("id").alias("x"), F.max("id").alias("y"), F.count(F.lit(1)).alias("n")).where("n <= 2").select("x", "y"))


def _may_link(shared: Column) -> Column:
    """Whether two documents can reach the threshold.

    They have at most ``shared`` rare shingles in common, and none of their other rare ones.
    """
    common = shared + F.least(F.col("size") - F.col("rare"), F.col("other_size") - F.col("other_rare"))
    return common >= THRESHOLD * (F.col("size") + F.col("other_size") - common)


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", text_hash: bool = False) -> DataFrame:
    """Per row: its class (the smallest id in it), the class's size in rows, and whether the row stays.

    Columns: the id, ``class_id``, ``class_size``, ``kept``, and on request a hash of the text (``text_hash``).
    One text of each class stays.
    """
    ship_package(df.sparkSession)
    text = whole_text(text_column)
    # a repeated id may stand for several texts
    source = df.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text")).alias("id"), text.alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    signed = save_stage(source.mapInArrow(_signatures, f"id {kind}, same long, same2 long, bands array<long>"), "signatures")
    copies = save_stage(signed.groupBy("same", "same2").agg(F.min("id").alias("label"), F.count(F.lit(1)).alias("n")), "copies")

    # One document stands for all with the same words.  Bands hold both its place and its value.
    distinct = signed.join(copies.select(F.col("label").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    buckets = distinct.select("id", F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    buckets = save_stage(buckets.join(shared, ["band", "key"]), "buckets")
    candidates = buckets.select("id").distinct()
    sets = save_stage(source.join(candidates, "id", "left_semi").dropDuplicates(["id"])
                      .mapInArrow(_shingle_sets, f"id {kind}, shingles array<int>"), "shingles")
    labels = save_stage(candidates.select("id", F.col("id").alias("label")), "labels")

    for bands in STEPS:
        placed = buckets.where(F.col("band") < bands).join(labels, "id")
        spokes = placed.groupBy("band", "key", "label").agg(F.min("id").alias("id"))
        leaders = (spokes.groupBy("band", "key").agg(F.min(F.struct("label", "id")).alias("lead"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1"))
        pairs = (spokes.join(leaders, ["band", "key"]).where("label <> lead.label")
                 .select(F.col("lead.id").alias("x"), F.col("id").alias("y"), F.col("lead.label").alias("a"), F.col("label").alias("b"))
                 .distinct())
        labels = _relabel(labels, _linked(pairs, sets))

    placed = buckets.join(labels, "id")
    still = placed.groupBy("band", "key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    rest = save_stage(placed.join(still.select("band", "key"), ["band", "key"], "left_semi"), "open-buckets")
    rivals = rest.select("id").distinct()
    # every document brings all its keys, so that a pair is made only in the first bucket it shares
    rival_sets = sets.join(rivals, "id", "left_semi")
    rare = save_stage(_rare_shingles(rival_sets), "rare-shingles")
    counts = rare.select(F.explode(F.array_distinct(F.array("x", "y"))).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("rare"))
    figures = save_stage(rival_sets.select("id", F.size("shingles").alias("size")).join(counts, "id", "left").fillna(0, ["rare"])
                         .join(labels, "id").join(distinct.select("id", "bands"), "id"), "figures")
    other = figures.withColumnsRenamed({"id": "y", "label": "b", "size": "other_size", "rare": "other_rare", "bands": "other_bands"})
    one = figures.withColumnsRenamed({"id": "x", "label": "a"})
    # documents that share a rare shingle are compared as such, all others by what their buckets allow
    kin = (rare.where("x < y").groupBy("x", "y").agg(F.count(F.lit(1)).alias("shared")).join(one, "x").join(other, "y")
           .where((F.col("a") != F.col("b")) & _may_link(F.col("shared"))).select("x", "y", "a", "b"))
    able = F.col("size") - F.col("rare") >= THRESHOLD * F.col("size")
    placed = rest.select("band", "key", "id").join(figures.where(able), "id")
    mates = placed.withColumnsRenamed({"id": "y", "label": "b", "size": "other_size", "rare": "other_rare", "bands": "other_bands"})
    first_shared = F.array_position(F.zip_with("bands", "other_bands", lambda k, l: k == l), True) == F.col("band") + 1
    pairs = (placed.withColumnsRenamed({"id": "x", "label": "a"}).join(mates, ["band", "key"])
             .where((F.col("a") < F.col("b")) & _may_link(F.lit(0)) & first_shared)
             .select("x", "y", "a", "b").unionAll(kin))
    labels = _relabel(labels, _linked(pairs, sets)).withColumnRenamed("label", "class_id")

    joined = copies.join(labels, F.col("label") == F.col("id"), "left").select(
        "same", "same2", "n", F.coalesce("class_id", "label").alias("class_id"))
    sizes = joined.groupBy("class_id").agg(F.sum("n").alias("class_size"))
    return (signed.select("id", "same", "same2").join(joined.drop("n").join(sizes, "class_id"), ["same", "same2"])
            .select(F.col("id.id").alias(id_column), F.col("class_id.id").alias("class_id"), "class_size",
                    (F.col("id") == F.col("class_id")).alias("kept"), *([F.col("id.text").alias("text_hash")] if text_hash else [])))


def drop_near_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``df`` that stay: one of each class of near duplicates."""
    kept = (near_duplicates(df, id_column, text_column, text_hash=True).where("kept")
            .select(F.col(id_column).alias("_id"), F.col("text_hash").alias("_text")).distinct())
    rows = df.select(F.struct("*").alias("_row"), F.col(id_column).alias("_id"), F.xxhash64(whole_text(text_column)).alias("_text"))
    return rows.join(kept, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select("_row.*")
