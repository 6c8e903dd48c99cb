"""Tables kept in parts, of which an update rewrites only those that it touches.

Each row belongs to one part, named by an expression such as a hash bucket of the
customer or the day.  A version of the table says for every part which writes hold
it.  Replacing parts, or adding rows to them, writes only these rows and then a new version, so readers of the version
before go on undisturbed, a failed update leaves no trace for readers, and parts
that did not change are neither read nor written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.sources.stages import latest_version, write_stage

PART = "_part"
TASK = "_task"
# Rows that a task gets when rows are dealt by part: the least (where the input allows it) and the most.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 500_000
VERSION_SCHEMA = "part string, commit string, table string"


def hash_bucket(key: str, buckets: int) -> Column:
    """One of ``buckets`` parts by the hash of a column."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def deal(rows: DataFrame, part: Column, within: str) -> DataFrame:
    """Shuffle rows by part, with the number of their task as ``TASK``.

    Small parts share a task.  A large part is dealt to several tasks by the hash of ``within``, so
    that one large account or day does not end in one task.  Rows alike in part and ``within`` meet, so grouping by ``TASK``
    and columns that fix both needs no other shuffle, and the result can be written as a table in parts as it lies.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(part.cast("string").alias(PART)).count().orderBy(PART).collect()
    wanted = -(-sum(r["count"] for r in counts) // (2 * spark.sparkContext.defaultParallelism))
    size = min(MAX_TASK_ROWS, max(MIN_TASK_ROWS, wanted))
    places, last, room = [], -1, 0
    for name, count in counts:
        if count > room:
            last, room = last + 1, size
        tasks = -(-count // size)
        places.append((name, last, tasks))
        last, room = last + tasks - 1, room - count if tasks == 1 else 0
    table = spark.createDataFrame(places, f"{PART} string, _first int, _tasks int")
    task = F.coalesce(F.col("_first") + F.pmod(F.xxhash64(within), F.col("_tasks")), F.lit(0)).cast("int")
    return (rows.withColumn(PART, part.cast("string")).join(F.broadcast(table), PART, "left")
            .select(*rows.columns, task.alias(TASK)).repartitionById(max(1, last + 1), TASK))


@dataclass(frozen=True)
class PartedTable:
    """One version of a table: the writes (``commits``, comma-separated) that hold each of its parts."""

    spark: SparkSession
    path: str
    schema: T.StructType
    commits: dict[str, str]

    @classmethod
    def create(cls, df: DataFrame, part: Column, path: str, dealt: bool = False) -> "PartedTable":
        """Write all rows as the newest version of the table in ``path``; ``dealt`` rows already lie by part."""
        return cls(df.sparkSession, path.rstrip("/"), df.schema, {})._with(df, part, (), dealt)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PartedTable":
        """The newest complete version; raises ``FileNotFoundError`` where there is none."""
        rows = spark.read.schema(VERSION_SCHEMA).parquet(latest_version(spark, f"{path.rstrip('/')}/versions")).collect()
        schema = T.StructType.fromJson(json.loads(rows[0]["table"]))
        return cls(spark, path.rstrip("/"), schema, {r["part"]: r["commit"] for r in rows if r["part"] is not None})

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of all parts, or only of those named."""
        chosen = sorted(self.commits if parts is None else set(parts) & set(self.commits))
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/data/commit={commit}/{PART}={p}" for p in chosen for commit in self.commits[p].split(",")]
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*folders).select(*self.schema.names)

    def replace(self, df: DataFrame, part: Column, parts: Iterable[str], dealt: bool = False) -> "PartedTable":
        """A new version in which the named parts hold the rows of ``df``, all of which belong to them."""
        return self._with(df, part, parts, dealt)

    def add(self, df: DataFrame, part: Column, dealt: bool = False) -> "PartedTable":
        """A new version that also holds the rows of ``df``; the rows before stay where they are."""
        return self._with(df, part, (), dealt)

    def _with(self, df: DataFrame, part: Column, parts: Iterable[str], dealt: bool) -> "PartedTable":
        commit = uuid.uuid4().hex
        folder = f"{self.path}/data/commit={commit}"
        named = df.withColumn(PART, part.cast("string"))
        # parts of any size: small ones share a task, large ones are split over several
        (named if dealt else named.hint("rebalance", PART)).write.partitionBy(PART).parquet(folder)
        kept = {p: c for p, c in self.commits.items() if p not in set(parts)}
        written = {p: f"{kept[p]},{commit}" if p in kept else commit for p in _written_parts(self.spark, folder)}
        table = PartedTable(self.spark, self.path, self.schema, {**kept, **written})
        # a row without a part keeps the schema where all parts are empty
        rows = [(None, None, self.schema.json()), *((p, c, None) for p, c in table.commits.items())]
        write_stage(self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).orderBy(F.col("part").asc_nulls_first()), f"{self.path}/versions")
        return table


def _written_parts(spark: SparkSession, folder: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    names = (f.getPath().getName() for f in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path))
    return [name.removeprefix(f"{PART}=") for name in names if name.startswith(f"{PART}=")]
