"""Global order statistics without funnelling a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window without ``partitionBy`` runs in one task.
Both break when a group is large.  The helpers here sort with a range
partitioner instead (Spark samples the sort key, so even a value shared by a
third of the rows is spread over many tasks thanks to a tie-breaking hash),
then derive each row's global position from per-partition counts: only one
small row per (partition, group) is aggregated centrally.

The sorted data is checkpointed to the cluster's checkpoint folder so that the
per-partition counts and the rows they describe are the same data even when
an executor is lost and tasks are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import checkpoint_root

# Rank error of the quantile sketches, as a share of the rows: one in this many.
SKETCH_ACCURACY = 10_000
# Sketches of at most this many groups (a few hundred bytes each) are sent to every task.
BROADCAST_GROUPS = 10_000


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def ordered_positions(df: DataFrame, order_by: Sequence, group_cols: Sequence[str] = (),
                      sum_cols: Sequence[str] = (), tiebreak: Sequence = (),
                      position_col: str = "position", with_group_size: bool = False,
                      partition_col: str | None = None) -> DataFrame:
    """Add a 1-based position within each group under a total order, and running sums.

    ``order_by`` are sort expressions (ascending columns or ``.desc()``);
    ``tiebreak`` should make the order total (for example a unique id).  For
    every column ``c`` in ``sum_cols`` a ``cum_c`` column holds the running sum
    up to and including the row.  ``group_size`` (rows in the group) is added on
    request, and so is the number of the sorted partition that holds the row.
    """
    group_cols = list(group_cols)
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*_cols(group_cols), *_cols(order_by), *_cols(tiebreak))
    tagged = (sorted_df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)

    aggs = [F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")]
    aggs += [F.sum(c).alias(f"_psum_{c}") for c in sum_cols]
    stats = tagged.groupBy("_pid", *group_cols).agg(*aggs)
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    for c in sum_cols:
        stats = stats.withColumn(f"_sbefore_{c}", F.coalesce(F.sum(f"_psum_{c}").over(before), F.lit(0)))
    if with_group_size:
        stats = stats.withColumn("group_size", F.sum("_cnt").over(whole))
    keep = ["_pid", *group_cols, "_before", "_first"] + [f"_sbefore_{c}" for c in sum_cols]
    if with_group_size:
        keep.append("group_size")
    joined = tagged.join(stats.select(*keep), ["_pid", *group_cols])
    out = joined.withColumn(position_col, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long"))
    if sum_cols:
        within = Window.partitionBy("_pid", *group_cols).orderBy("_mid").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        for c in sum_cols:
            out = out.withColumn(f"cum_{c}", F.col(f"_sbefore_{c}") + F.sum(c).over(within))
    if partition_col:
        out = out.withColumn(partition_col, F.col("_pid"))
    drop = ["_pid", "_mid", "_before", "_first"] + [f"_sbefore_{c}" for c in sum_cols]
    return out.drop(*drop)


def _brackets(base: DataFrame, group_cols: Sequence[str], probs: Sequence[float], accuracy: int) -> DataFrame:
    """Per group its size ``n`` and, for each quantile, values ``_lows`` and ``_highs`` that surely enclose it.

    A sketch is off by at most ``n / accuracy`` ranks.  Ten times that on either side leaves ample room for it, and
    for the two ranks between which a quantile is interpolated, provided that ``n`` exceeds ``accuracy``.
    """
    def at(shift: float) -> Column:
        return F.percentile_approx("_v", [min(1.0, max(0.0, p + shift / accuracy)) for p in probs], accuracy)
    checkpoint_root(base.sparkSession)
    found = (base.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), at(-10).alias("_lows"), at(10).alias("_highs"))
             .checkpoint(eager=True))
    return F.broadcast(found) if found.count() <= BROADCAST_GROUPS else found


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = (),
                    accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Linearly interpolated quantiles (position 1 + p(n - 1)), exact, per group.

    A sketch first brackets each quantile.  Values outside all brackets are then only counted, at the edge of
    the bracket before them, so the sort sees the distinct values within the brackets.  Groups of up to
    ``accuracy`` rows are sorted whole.  NULL and NaN values are skipped.  Returns ``group_cols..., p, value, n``.
    """
    probs = [float(p) for p in probs]
    keys = list(group_cols) or ["_all"]
    source = df if group_cols else df.withColumn("_all", F.lit(1))
    base = source.select(*keys, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    brackets = _brackets(base, keys, probs, accuracy)
    within = F.col("n") <= accuracy
    for i in range(len(probs)):
        within = within | F.col("_v").between(F.col("_lows")[i], F.col("_highs")[i])
    edge = F.coalesce(F.array_max(F.filter("_highs", lambda high: high < F.col("_v"))), F.array_min("_lows"))
    counts = (base.join(brackets, keys).groupBy(*keys, "n", F.when(within, F.col("_v")).otherwise(edge).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    placed = ordered_positions(counts, ["_v"], keys, sum_cols=["_c"])
    exact_pos = F.lit(1.0) + F.col("p") * (F.col("n") - 1)

    def holds(position: Column) -> Column:
        return (position > F.col("cum__c") - F.col("_c")) & (position <= F.col("cum__c"))
    low, high = holds(F.floor(exact_pos)), holds(F.ceil(exact_pos))
    hits = placed.select(*keys, "n", "_v", "_c", "cum__c", F.explode(F.array(*map(F.lit, probs))).alias("p")).where(low | high)
    res = hits.groupBy(*keys, "p", "n").agg(F.max(F.when(low, F.col("_v"))).alias("_lo"), F.max(F.when(high, F.col("_v"))).alias("_hi"))
    part = exact_pos - F.floor(exact_pos)
    return res.select(*group_cols, "p", F.when(part == 0, F.col("_lo")).otherwise(
        F.col("_lo") + part * (F.col("_hi") - F.col("_lo"))).alias("value"), F.col("n").cast("long").alias("n"))


def exact_quantile_values(df: DataFrame, value_col: str, probs: Sequence[float]) -> dict[float, float]:
    """Scalar quantiles of one column (a handful of numbers reach the driver)."""
    rows = exact_quantiles(df, value_col, probs).collect()
    return {round(r["p"], 12): r["value"] for r in rows}


def mid_ranks(df: DataFrame, value_col: str, group_cols: Sequence[str] = (),
              rank_col: str = "rank") -> DataFrame:
    """Ascending ranks, tied values sharing the mean of their ranks, per group.  Rows without a value are left out.

    Rows are sorted once, ties in the order of a hash, so a value with very many rows fills several
    partitions.  Each partition ranks its own rows; only values that lie across a border between partitions,
    fewer than there are partitions, take their first and last position from all of them.
    """
    keys = [*group_cols, value_col]
    known = df.where(F.col(value_col).isNotNull())
    order = F.xxhash64(*[F.col(c) for c in df.columns])
    placed = ordered_positions(known, [value_col], group_cols, tiebreak=[order], position_col="_at", partition_col="_part")
    tie = F.struct(*keys)
    ends = placed.groupBy("_part").agg(F.min(tie).alias("first"), F.max(tie).alias("last"))
    at_border = (ends.select(F.explode(F.array("first", "last")).alias("tie"), "_part").distinct()
                 .groupBy("tie").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1").select("tie.*"))
    across = (placed.join(F.broadcast(at_border), keys, "left_semi").groupBy(*keys)
              .agg(F.min("_at").alias("_from"), F.max("_at").alias("_to")))
    here = Window.partitionBy("_part", *keys)
    own = placed.withColumn("_first", F.min("_at").over(here)).withColumn("_last", F.max("_at").over(here))
    rank = (F.coalesce("_from", "_first") + F.coalesce("_to", "_last")) / 2.0
    return own.join(F.broadcast(across), keys, "left").select(*df.columns, rank.alias(rank_col))
