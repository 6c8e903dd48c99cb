"""Dropping lines that earlier documents already hold, batch after batch.

``LineRuns`` remembers the lines of all documents seen so far as sorted runs
of 16-byte line hashes.  A new batch is anti-joined with the runs, which tells
its known lines, and its new hashes become a run of level 0.  When a level
has ``fanout`` runs they are merged into one run of the next level, so n
batches leave about ``fanout * log(n)`` runs, and each hash is rewritten once
per level.  Runs are never changed in place: a lost executor or a failed
batch leaves the runs of earlier batches as they are.

A line's key is the line without ASCII white space at its ends and with A-Z in
lower case.  Keys under ``MIN_KEY`` code points always stay.  Within a batch
the smallest document id holding a key keeps all its lines with that key.
Null and empty texts are one empty line.  Rows that share an id count as one
document, which keeps its repeated lines in all of them.  Rows without an id stay as they are.

Everything is DataFrame operations.  Runs are bucketed and sorted by hash, so joining
them moves only the new batch.  A key is reduced to its smallest id before the
shuffle, and lines with very common keys are told by a broadcast list, whose length ``COMMON`` bounds.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import let, save_stage, whole_text
from tillsight.session import run_folder

MIN_KEY = 10
# A key is common if it makes up at least one line in so many.
COMMON = 10_000
SAMPLED_IDS = 10_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The part of a line that decides whether two lines are the same."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # lower() is much faster than translate() but also changes letters beyond A-Z.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def line_hashes(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row (``_id``, ``_text`` hash, ``_pos``, ``_hash``) per line whose key is long enough."""
    text = whole_text(text_column)
    lines = df.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_id"), F.xxhash64(text).alias("_text"), F.posexplode(F.split(text, "\n")).alias("_pos", "_line"))
    keyed = lines.select("_id", "_text", "_pos", line_key(F.col("_line")).alias("_key"))
    return keyed.where(F.length("_key") >= MIN_KEY).select("_id", "_text", "_pos", F.unhex(F.md5("_key")).alias("_hash"))


class LineRuns:
    """The levelled runs of line hashes that earlier batches have left."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _write_run(self, hashes: DataFrame) -> DataFrame:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"line_run_{uuid.uuid4().hex}"
        (hashes.repartition(buckets, "_hash").write.bucketBy(buckets, "_hash").sortBy("_hash")
         .option("path", run_folder(self.spark, "line-run")).saveAsTable(name))
        return self.spark.table(name)

    def _add(self, run: DataFrame) -> None:
        level = 0
        self.levels[0].append(run)
        while len(self.levels[level]) >= self.fanout:
            merged = self._write_run(reduce(DataFrame.unionAll, self.levels[level]))
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(merged)

    def add_batch(self, df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Take in a batch and return its lines to drop: ``_id``, ``_text`` and the sorted positions ``_drop``."""
        lines = save_stage(line_hashes(df, id_column, text_column), "line-hashes")
        holders = lines.groupBy("_hash").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"), F.count(F.lit(1)).alias("_n"))
        known = F.lit(False)
        for i, run in enumerate(self.runs()):
            holders = holders.join(run.withColumn(f"_run{i}", F.lit(True)), "_hash", "left")
            known = known | F.coalesce(f"_run{i}", F.lit(False))
        holders = save_stage(holders.select("_hash", "_first", "_last", "_n", known.alias("_known")), "line-holders")
        # few keys repeat, and only their lines can go
        repeated = holders.where("_known or _first < _last").select("_hash", "_n", F.when(~F.col("_known"), F.col("_first")).alias("_first"))
        is_common = F.col("_n") * COMMON >= lines.count()
        common, others = F.broadcast(repeated.where(is_common).drop("_n")), repeated.where(~is_common).drop("_n")
        found = (lines.join(common, "_hash").unionByName(lines.join(common, "_hash", "left_anti").join(others, "_hash")))
        drops = (found.where(F.col("_first").isNull() | (F.col("_id") != F.col("_first")))
                 .groupBy("_id", "_text").agg(F.sort_array(F.collect_set("_pos")).alias("_drop")))
        drops = save_stage(drops, "line-drops")
        self._add(self._write_run(holders.where(~F.col("_known")).select("_hash")))
        return drops


def _without(lines: Column, drop: Column) -> Column:
    """The lines but those at the sorted positions ``drop``, as slices between them."""
    ends = F.concat(drop, F.array(F.size(lines)))
    return F.flatten(F.transform(ends, lambda end, i: let(
        F.when(i > 0, F.get(drop, i - 1) + 1).otherwise(0), lambda start: F.slice(lines, start + 1, end - start))))


def remove_lines(df: DataFrame, drops: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 counts: bool = False) -> DataFrame:
    """``df`` with the lines in ``drops`` taken out of its texts.

    With ``counts``, adds ``n_lines`` (before dropping) and ``n_dropped``, in place of columns of these names.
    """
    text = F.col(f"_row.`{text_column}`")
    rows = df.select(F.struct("*").alias("_row"), F.col(id_column).alias("_id"), F.xxhash64(whole_text(text_column)).alias("_text"))
    # nothing bounds the number of positions, so they are never broadcast
    joined = rows.join(drops.hint("merge"), ["_id", "_text"], "left")
    lines = F.split(whole_text(text), "\n")
    dropped = F.coalesce(F.col("_drop"), F.array().cast("array<int>"))
    kept = F.when(F.col("_drop").isNull(), text).otherwise(
        let(lines, lambda all_lines: F.array_join(_without(all_lines, F.col("_drop")), "\n")))
    extra = {"n_lines": F.size(lines).cast("long"), "n_dropped": F.size(dropped).cast("long")} if counts else {}
    return joined.select(*((kept if c == text_column else F.col(f"_row.`{c}`")).alias(c) for c in df.columns if c not in extra),
                         *(value.alias(name) for name, value in extra.items()))


def _cuts(df: DataFrame, id_column: str, batches: int) -> list:
    """Ids that divide the table into batches of similar size, from a sample of bounded size."""
    drawn = df.where(F.col(id_column).isNotNull()).select(id_column).orderBy(F.xxhash64(id_column)).limit(SAMPLED_IDS)
    ids = sorted(r[0] for r in drawn.collect())
    return sorted({ids[len(ids) * i // batches] for i in range(1, batches)}) if ids else []


def dedup_lines(df: DataFrame, batches: int = 4, id_column: str = "doc_id", text_column: str = "text",
                counts: bool = False) -> DataFrame:
    """Drop repeated lines over a whole table, taken in as batches of ascending id.

    Of all documents with a key, the one with the smallest id keeps its lines.
    """
    runs = LineRuns(df.sparkSession, fanout=max(2, batches // 2))
    bounds = [None, *_cuts(df, id_column, batches), None]
    drops = []
    for low, high in zip(bounds, bounds[1:]):
        part = df if low is None else df.where(F.col(id_column) > low)
        part = part if high is None else part.where(F.col(id_column) <= high)
        drops.append(runs.add_batch(part, id_column, text_column))
    return remove_lines(df, reduce(DataFrame.unionAll, drops), id_column, text_column, counts)
