"""Batched Lloyd k-means: many runs advance together, one Spark job per iteration.

A *run* is one k-means fit: a data set, an optional bootstrap resample, a k
and a random start.  The elbow sweep, the gap statistic and the bootstrap
need thousands of runs over the same points, and MLlib fits one model per
job.  Here every active run's centroids (a model-sized array) are shipped to
the tasks; each task assigns its points for all runs with NumPy and emits
per-(run, cluster) partial sums, which Spark adds up.  Only those sums reach
the driver, which moves the centroids and drops runs that have converged.

Randomness is a hash of (point id, seed, stream), so starts, resamples and
reference data do not depend on partitioning or row order.  An empty cluster
keeps its centroid.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import ship_package

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLD = np.uint64(0x9E3779B97F4A7C15)
INCLUSION = 1.0 - np.exp(-1.0)   # chance that a point is drawn at least once in n draws
# Distances (points x runs x clusters) that a task computes at a time.
BLOCK_CELLS = 100_000


def mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        x = x.astype(np.uint64, copy=True)
        x ^= x >> np.uint64(30)
        x *= _M1
        x ^= x >> np.uint64(27)
        x *= _M2
        x ^= x >> np.uint64(31)
    return x


def hash_uniform(ids: np.ndarray, seed: int, stream: int) -> np.ndarray:
    """Uniform [0, 1) per id for a (seed, stream) pair, independent of row order."""
    with np.errstate(over="ignore"):
        salt = mix64(np.array([seed * 1_000_003 + stream], dtype=np.int64).astype(np.uint64))[0]
        h = mix64(ids.astype(np.int64).astype(np.uint64) * _GOLD + salt)
    return (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def in_resample(ids: np.ndarray, seed: int, resample: int) -> np.ndarray:
    """Bootstrap membership: each point independently with probability 1 - 1/e."""
    return hash_uniform(ids, seed, 1_000_000 + resample) < INCLUSION


@dataclass(frozen=True)
class Run:
    run_id: int
    dataset: int
    k: int
    start: int
    resample: int = -1      # -1: all points of the data set


@dataclass
class RunResult:
    run: Run
    centroids: np.ndarray
    wcss: float
    sizes: np.ndarray
    iterations: int
    converged: bool
    cluster_wcss: np.ndarray = field(default=None)


class _Group:
    """All runs with one k: ids, data sets, resamples and a (R, k, d) centroid array."""

    def __init__(self, k: int, runs: list[Run], cents: dict):
        self.k = k
        self.runs = runs
        self.run_ids = np.array([r.run_id for r in runs], dtype=np.int64)
        self.datasets = np.array([r.dataset for r in runs], dtype=np.int64)
        self.resamples = np.array([r.resample for r in runs], dtype=np.int64)
        self.c = np.stack([cents[r.run_id] for r in runs]).astype(np.float64)


def _add_batch(totals: list, x: np.ndarray, ids: np.ndarray, ds: int, groups: list, seed: int) -> None:
    """Add one batch of a data set to the counts, squared distances and coordinate sums per (run, cluster).

    Runs that share a resample are taken together, in blocks of points that fit the processor's cache.
    """
    members: dict = {-1: x}
    for (counts, sse, sums), g in zip(totals, groups):
        k = g["k"]
        chosen = np.nonzero(g["datasets"] == ds)[0]
        for b in np.unique(g["resamples"][chosen]):
            if b not in members:
                members[b] = x[in_resample(ids, seed, int(b))]
            sel = chosen[g["resamples"][chosen] == b]
            c = g["c"][sel].transpose(1, 0, 2)                             # (k, R, d)
            norms = np.einsum("krd,krd->kr", c, c)
            planes = np.concatenate([-2 * c, norms[:, :, None]], axis=2)
            size = np.zeros((k, len(sel)))
            moments = np.zeros((k, len(sel), x.shape[1] + 1))              # sums of the coordinates and of their squares
            step = max(1, BLOCK_CELLS // (len(sel) * k))
            for lo in range(0, len(members[b]), step):
                part = members[b][lo:lo + step]
                weights = np.column_stack([part, np.einsum("ij,ij->i", part, part), np.ones(len(part))])
                row = np.vstack([part.T, np.ones(len(part))])
                near = [plane @ row for plane in planes]                   # squared distance less the point's own square
                least = near[0].copy()
                for distance in near[1:]:
                    np.minimum(least, distance, out=least)
                free = np.ones(least.shape, bool)
                for j in range(k):
                    mine = free & (near[j] == least)                       # the first index wins ties
                    free ^= mine
                    np.copyto(near[j], mine)
                    total = near[j] @ weights
                    moments[j] += total[:, :-1]
                    size[j] += total[:, -1]
            counts[sel] += np.rint(size.T).astype(np.int64)
            sums[sel] += moments[:, :, :-1].transpose(1, 0, 2)
            spread = moments[:, :, -1] - 2 * np.einsum("krd,krd->kr", c, moments[:, :, :-1]) + size * norms
            sse[sel] += np.maximum(spread, 0.0).T


def partial_sums(points: DataFrame, cols: list[str], groups: list, seed: int) -> DataFrame:
    """One row per task, run and cluster that holds points, however many batches the task reads."""
    d = len(cols)
    payload = [{"k": g.k, "datasets": g.datasets, "resamples": g.resamples, "c": g.c} for g in groups]

    def step(batches):
        totals = [(np.zeros(g["c"].shape[:2], np.int64), np.zeros(g["c"].shape[:2]), np.zeros(g["c"].shape)) for g in payload]
        for pdf in batches:
            for ds, part in pdf.groupby("dataset"):
                _add_batch(totals, part[cols].to_numpy(dtype=np.float64), part["id"].to_numpy(dtype=np.int64), int(ds), payload, seed)
        for gi, (counts, sse, sums) in enumerate(totals):
            r, q = np.nonzero(counts)
            yield pd.DataFrame({"g": np.full(len(r), gi, np.int32), "ridx": r.astype(np.int32), "cluster": q.astype(np.int32),
                                "n": counts[r, q], "sse": sse[r, q], **{f"s{i}": sums[r, q, i] for i in range(d)}})

    schema = "g int, ridx int, cluster int, n long, sse double, " + ", ".join(f"s{i} double" for i in range(d))
    return points.select("id", "dataset", *cols).mapInPandas(step, schema)


def _pass(points: DataFrame, cols: list[str], groups: list, seed: int) -> list:
    """One assignment pass; returns per group (counts, sums, sse) arrays of shape (R, k[, d])."""
    d = len(cols)
    measures = ["n", "sse", *[f"s{i}" for i in range(d)]]
    pdf = (partial_sums(points, cols, groups, seed).groupBy("g", "ridx", "cluster")
           .agg(*[F.sum(m).alias(m) for m in measures]).toPandas())
    out = []
    for gi, g in enumerate(groups):
        R, k = len(g.runs), g.k
        counts, sse, sums = np.zeros((R, k)), np.zeros((R, k)), np.zeros((R, k, d))
        sub = pdf[pdf["g"] == gi]
        if len(sub):
            r = sub["ridx"].to_numpy()
            q = sub["cluster"].to_numpy()
            counts[r, q] = sub["n"].to_numpy()
            sse[r, q] = sub["sse"].to_numpy()
            sums[r, q, :] = sub[[f"s{i}" for i in range(d)]].to_numpy()
        out.append((counts, sums, sse))
    return out


def initial_centroids(points: DataFrame, cols: list[str], runs: list[Run], seed: int) -> dict:
    """k distinct random points per run: the k smallest (id, seed, start) hashes among its points.

    Runs that share a data set, resample and start share the hash order, so
    only one candidate list per such group is needed; candidates are reduced
    per task and then per group in Spark, and at most k_max points per group
    reach the driver.
    """
    ship_package(points.sparkSession)
    groups = defaultdict(list)
    for r in runs:
        groups[(r.dataset, r.resample, r.start)].append(r)
    keys = sorted(groups)
    kmax = {g: max(r.k for r in groups[g]) for g in keys}
    gid = {g: i for i, g in enumerate(keys)}
    d = len(cols)
    by_ds = defaultdict(list)
    for g in keys:
        by_ds[g[0]].append(g)

    def cand(batches):
        kept = {}  # the points with the smallest hashes so far, per group
        for pdf in batches:
            for ds, gs in by_ds.items():
                sel = pdf[pdf["dataset"] == ds]
                if len(sel) == 0:
                    continue
                ids = sel["id"].to_numpy(dtype=np.int64)
                x = sel[cols].to_numpy(dtype=np.float64)
                # one order of the points per start, and one set of members per resample, serve all their groups
                ranked, members = {}, {-1: np.ones(len(ids), bool)}
                for start in {g[2] for g in gs}:
                    h = hash_uniform(ids, seed, 7_919 * start + 17)
                    ranked[start] = h, np.lexsort((ids, h))
                for g in gs:
                    if g[1] not in members:
                        members[g[1]] = in_resample(ids, seed, g[1])
                    h, order = ranked[g[2]]
                    own = order[members[g[1]][order]][:kmax[g]]
                    rows = [h[own], ids[own], x[own]]
                    if g in kept:
                        rows = [np.concatenate(both) for both in zip(kept[g], rows)]
                        first = np.lexsort((rows[1], rows[0]))[:kmax[g]]
                        rows = [values[first] for values in rows]
                    kept[g] = rows
        if kept:
            h, ids, x = (np.concatenate(parts) for parts in zip(*kept.values()))
            of = np.repeat([gid[g] for g in kept], [len(rows[0]) for rows in kept.values()])
            yield pd.DataFrame({"g": of, "h": h, "id": ids, **{f"x{i}": column for i, column in enumerate(x.T)}})

    schema = "g long, h double, id long, " + ", ".join(f"x{i} double" for i in range(d))
    c = points.select("id", "dataset", *cols).mapInPandas(cand, schema)
    # each start needs only its k smallest hashes
    rank = F.row_number().over(Window.partitionBy("g").orderBy("h", "id"))
    best = c.withColumn("r", rank).where(F.col("r") <= max(kmax.values(), default=0)).orderBy("g", "r").toPandas()
    found, first = np.unique(best["g"], return_index=True)
    coordinates = np.split(best[[f"x{i}" for i in range(d)]].to_numpy(), first[1:])
    chosen = {keys[g]: x[:kmax[keys[g]]] for g, x in zip(found, coordinates)}
    out = {}
    for g, rs in groups.items():
        for r in rs:
            arr = chosen.get(g)
            if arr is None or len(arr) < r.k:
                continue
            out[r.run_id] = arr[: r.k].copy()
    return out


def lloyd(points: DataFrame, cols: list[str], runs: list[Run], seed: int = 1, max_iter: int = 100,
          tol: float = 1e-10, init: dict | None = None) -> dict[int, RunResult]:
    """Run all ``runs`` to convergence (or ``max_iter``) together.

    ``points`` has columns ``id`` (long), ``dataset`` (int) and ``cols``.
    Returns the final centroids, WCSS and cluster sizes of every run.
    """
    ship_package(points.sparkSession)
    # One even round of tasks per pass: there are many short passes, and each task has a cost of its own.
    # Of many data sets a task holds few, and so few partial sums; a few share every task.
    datasets = len({r.dataset for r in runs})
    parts = points.sparkSession.sparkContext.defaultParallelism * (1 if datasets < 4 else 4)
    pieces = parts if datasets < 4 else -(-parts // datasets)
    task = F.pmod(F.col("dataset") * pieces + F.pmod(F.xxhash64("id"), F.lit(pieces)), F.lit(parts)).cast("int")
    cached = points.select("id", "dataset", *cols).repartitionById(parts, task).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cents = dict(init) if init is not None else initial_centroids(cached, cols, runs, seed)
        by_k = defaultdict(list)
        for r in runs:
            if r.run_id in cents:
                by_k[r.k].append(r)
        groups = [_Group(k, rs, cents) for k, rs in sorted(by_k.items())]
        done: dict[int, RunResult] = {}
        it = 0
        while groups and it < max_iter:
            it += 1
            stats = _pass(cached, cols, groups, seed)
            nxt = []
            for g, (counts, sums, sse) in zip(groups, stats):
                old = g.c
                new = old.copy()
                nz = counts > 0
                new[nz] = sums[nz] / counts[nz][:, None]
                shift = np.max(np.abs(new - old), axis=(1, 2))
                scale = 1.0 + np.max(np.abs(old), axis=(1, 2))
                conv = shift <= tol * scale
                for j in np.nonzero(conv)[0]:
                    r = g.runs[j]
                    done[r.run_id] = RunResult(r, new[j], float(sse[j].sum()), counts[j].astype(np.int64), it, True,
                                               sse[j])
                left = np.nonzero(~conv)[0]
                if len(left):
                    g2 = _Group(g.k, [g.runs[j] for j in left], {g.runs[j].run_id: new[j] for j in left})
                    nxt.append(g2)
            groups = nxt
        if groups:
            # one more pass so that WCSS and sizes describe the final centroids
            stats = _pass(cached, cols, groups, seed)
            for g, (counts, _, sse) in zip(groups, stats):
                for j, r in enumerate(g.runs):
                    done[r.run_id] = RunResult(r, g.c[j], float(sse[j].sum()), counts[j].astype(np.int64),
                                               max_iter, False, sse[j])
        return done
    finally:
        cached.unpersist()


def best_runs(results: dict[int, RunResult]) -> dict[tuple, RunResult]:
    """Lowest-WCSS run per (data set, resample, k), preferring runs without empty clusters."""
    best: dict = {}
    for res in results.values():
        key = (res.run.dataset, res.run.resample, res.run.k)
        full = bool(np.all(res.sizes > 0))
        rank = (not full, res.wcss, res.run.start)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, res)
    return {k: v[1] for k, v in best.items()}


def make_runs(ks, starts: int, datasets=(0,), resamples=(-1,)) -> list[Run]:
    runs = []
    rid = 0
    for ds in datasets:
        for b in resamples:
            for k in ks:
                for s in range(starts):
                    runs.append(Run(rid, ds, int(k), s, b))
                    rid += 1
    return runs


def nearest_centroid(centroids: np.ndarray, cols: list[str]):
    """(raw_cluster 1-based, dist2) as built-in expressions; the lowest index wins ties."""
    dists = []
    for c in centroids:
        e = None
        for i, col in enumerate(cols):
            t = (F.col(col) - F.lit(float(c[i]))) * (F.col(col) - F.lit(float(c[i])))
            e = t if e is None else e + t
        dists.append(e)
    arr = F.array(*dists)
    raw = F.array_position(arr, F.array_min(arr)).cast("int")
    return raw, F.array_min(arr)


def assign(points: DataFrame, centroids: np.ndarray, cols: list[str]) -> DataFrame:
    raw, d2 = nearest_centroid(centroids, cols)
    return points.withColumn("raw_cluster", raw).withColumn("dist2", d2)
