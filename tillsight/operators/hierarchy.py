"""Agglomerative (Ward, complete, average) clustering in two phases.

Spark pools the points in at most ``m`` cells, each with its size, sum and sum of
squares.  These add up over tasks and over cells, so the cells form a tree: a pass
splits the cells of largest radius into halves along every axis, until ``m`` cells are used up
or all points of each cell are equal.  Cells are therefore small where points are
dense, however far outliers lie, and ``Cells.radius`` bounds how far points are from their cell's centre.

The merge tree is built on these weighted cells with the
nearest-neighbour chain algorithm and Lance-Williams updates (O(m^2) time and
memory, independent of the number of rows), cut into k groups, and the cut
is joined back to every point as a broadcast table of at most ``m`` rows.

With at most ``m`` distinct points the result is exact.  Beyond that, Ward merges of cells are exact given the
cells; complete and average linkage measure distances between cell centres,
which differ from those between points by twice the radius at most.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import ship_package

LINKAGES = ("ward", "complete", "average")
DEFAULT_M = 4096


class Cells:
    """Nested cells of points: each is a range of codes that interleave the bits of all coordinates."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.span = low, np.maximum(high - low, 1e-300)
        self.bits = 62 // len(low)
        self.starts, self.levels = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.radius = math.inf

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each point and the index of its cell."""
        steps = np.minimum((points - self.low) / self.span * 2.0 ** self.bits, 2.0 ** self.bits - 1).astype(np.int64)
        code = np.zeros(len(points), np.int64)
        for bit in reversed(range(self.bits)):
            for column in steps.T:
                code = code << 1 | column >> bit & 1
        return code, np.searchsorted(self.starts, code, "right") - 1

    def column(self, cols: Sequence[str], split: np.ndarray | None = None) -> Column:
        """The start of each point's cell; with ``split``, that of the half to be made of such a cell, and null for the others."""
        starts, levels, dims = self.starts, self.levels, len(cols)

        @F.pandas_udf("long")
        def cell(*values: pd.Series) -> pd.Series:
            code, index = self.locate(np.stack([v.to_numpy(float) for v in values], 1))
            if split is None:
                return pd.Series(starts[index])
            rest = dims * (self.bits - levels[index] - 1)
            return pd.Series(np.where(split[index], code >> rest << rest, -1)).where(split[index])
        return cell(*(F.col(c).cast("double") for c in cols))


def grid_cells(points: DataFrame, cols: Sequence[str], m: int = DEFAULT_M) -> Cells:
    """At most ``m`` cells of small radius over all points."""
    ship_package(points.sparkSession)
    ends = points.agg(*[f(c) for f in (F.min, F.max) for c in cols]).first()
    if ends[0] is None:
        return Cells(np.zeros(len(cols)), np.ones(len(cols)))
    cells = Cells(*np.array(ends, float).reshape(2, -1))
    radii = np.array([math.inf])
    while True:
        widest = radii.max()
        split = (radii >= widest / 2) & (cells.levels < cells.bits) & (radii > 0)
        if not split.any():
            break
        sums = [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)] + [F.sum(F.col(c) * F.col(c)).alias(f"q{i}") for i, c in enumerate(cols)]
        found = (points.withColumn("cell", cells.column(cols, split)).where("cell is not null")
                 .groupBy("cell").agg(F.count(F.lit(1)).alias("n"), *sums, *[F.max(c) - F.min(c) for c in cols]).toPandas())
        parts = found.to_numpy(float)
        dims = len(cols)
        n, total, squares, width = parts[:, 1:2], parts[:, 2:2 + dims], parts[:, 2 + dims:2 + 2 * dims], parts[:, 2 + 2 * dims:]
        spread = np.maximum((squares / n - (total / n) ** 2).sum(1), 0)
        # equal points have no radius, whatever rounding makes of their sums
        radius = np.where((width == 0).all(1), 0, np.maximum(np.sqrt(spread), 1e-150))
        starts = found["cell"].to_numpy(np.int64)
        parent = np.searchsorted(cells.starts, starts, "right") - 1
        # the widest cells are split first, as far as the limit allows
        order = np.flatnonzero(split)[np.argsort(-radii[split], kind="stable")]
        grown = np.cumsum(np.bincount(parent, minlength=len(radii))[order] - 1) + len(radii)
        done = np.zeros(len(radii), bool)
        done[order[:np.searchsorted(grown, m, "right")]] = True
        if not done.any():
            break
        new = done[parent]
        starts, levels = np.append(cells.starts[~done], starts[new]), np.append(cells.levels[~done], cells.levels[parent[new]] + 1)
        place = np.argsort(starts)
        cells.starts, cells.levels, radii = starts[place], levels[place], np.append(radii[~done], radius[new])[place]
        if len(radii) >= m or not done[split].all():
            break
    cells.radius = float(radii.max())
    return cells


def grid_cell(points: DataFrame, cols: Sequence[str], m: int = DEFAULT_M) -> Column:
    """The cell of a point, as an expression with at most ``m`` distinct values over ``points``."""
    return grid_cells(points, cols, m).column(cols)


def summarise(points: DataFrame, cols: Sequence[str], cell, *keys: str) -> DataFrame:
    """Size ``n`` and centroid ``c0..`` of every cell (per value of ``keys``)."""
    return points.withColumn("cell", cell).groupBy(*keys, "cell").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"c{i}") for i, c in enumerate(cols)])


def ward_refits(members: DataFrame, cols: Sequence[str], cell, k: int) -> DataFrame:
    """Points per (rs, orig, refit): labels ``orig`` against a Ward refit of each resample ``rs``.

    Each resample is one group of at most as many rows as there are cells and labels.
    """
    ship_package(members.sparkSession)
    centroid = [f"c{i}" for i in range(len(cols))]
    counts = summarise(members, cols, cell, "rs", "orig")

    def refit(pdf: pd.DataFrame) -> pd.DataFrame:
        weighted = pdf[centroid].mul(pdf["n"], axis=0).assign(n=pdf["n"], cell=pdf["cell"]).groupby("cell").sum()
        n = weighted["n"].to_numpy(float)
        groups = cut(nn_chain(weighted[centroid].to_numpy() / n[:, None], n, "ward"), len(n), k)
        labels = pd.Series(groups, index=weighted.index)
        return pdf.assign(refit=pdf["cell"].map(labels)).groupby(["rs", "orig", "refit"], as_index=False)["n"].sum()

    return counts.groupBy("rs").applyInPandas(refit, "rs int, orig int, refit int, n long")


def nn_chain(x: np.ndarray, w: np.ndarray, linkage: str) -> np.ndarray:
    """Merge table (a, b, height, size) of weighted points; cluster ids as in a dendrogram.

    Points are 0..n-1; the cluster made by merge i is n + i.  Heights follow
    the linkage: Ward uses sqrt(2 na nb / (na + nb)) x centroid distance.
    """
    n = len(x)
    if n == 1:
        return np.zeros((0, 4))
    d = np.zeros((n, n))
    for column in x.T:
        d += (column[:, None] - column[None, :]) ** 2
    d = np.sqrt(d)
    if linkage == "ward":
        d = d * np.sqrt(2.0 * np.outer(w, w) / (w[:, None] + w[None, :]))
        d = d * d                      # Lance-Williams on squared Ward distances
    size = w.astype(float).copy()
    active = np.ones(n, dtype=bool)
    label = np.arange(n)
    np.fill_diagonal(d, np.inf)
    merges = []
    chain: list[int] = []
    next_id = n
    while active.sum() > 1:
        if not chain:
            chain.append(int(np.nonzero(active)[0][0]))
        a = chain[-1]
        row = np.where(active, d[a], np.inf)
        row[a] = np.inf
        b = int(np.argmin(row))
        if len(chain) > 1 and row[chain[-2]] <= row[b]:
            b = chain[-2]
        if len(chain) > 1 and b == chain[-2]:
            chain.pop()
            chain.pop()
            dab = d[a, b]
            na, nb = size[a], size[b]
            others = active.copy()
            others[[a, b]] = False
            if linkage == "ward":
                nk = size[others]
                new = ((nk + na) * d[a, others] + (nk + nb) * d[b, others] - nk * dab) / (nk + na + nb)
                height = np.sqrt(max(dab, 0.0))
            elif linkage == "complete":
                new = np.maximum(d[a, others], d[b, others])
                height = dab
            else:
                new = (na * d[a, others] + nb * d[b, others]) / (na + nb)
                height = dab
            merges.append((label[a], label[b], height, na + nb))
            d[a, others] = new
            d[others, a] = new
            d[b, :] = np.inf
            d[:, b] = np.inf
            active[b] = False
            size[a] = na + nb
            label[a] = next_id
            next_id += 1
        else:
            chain.append(b)
    return np.array(merges, dtype=float)


def cut(merges: np.ndarray, n: int, k: int) -> np.ndarray:
    """Group index 0..k-1 per point after applying all but the k - 1 highest merges."""
    parent = np.arange(2 * n)

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    # for reducible linkages heights never decrease towards the root, so
    # dropping the k - 1 highest merges leaves exactly k groups
    order = np.argsort(merges[:, 2], kind="stable") if len(merges) else np.array([], dtype=int)
    keep = order[: max(len(merges) - (k - 1), 0)]
    keep_set = set(int(i) for i in keep)
    for i in range(len(merges)):
        a, b = int(merges[i, 0]), int(merges[i, 1])
        node = n + i
        if i in keep_set:
            parent[find(a)] = find(node)
            parent[find(b)] = find(node)
    roots = np.array([find(i) for i in range(n)])
    _, first = np.unique(roots, return_index=True)
    order_roots = roots[np.sort(first)]
    index = {r: j for j, r in enumerate(order_roots)}
    return np.array([index[r] for r in roots])


def cluster_points(points: DataFrame, cols: Sequence[str], k: int, linkages: Sequence[str] = LINKAGES,
                   m: int = DEFAULT_M) -> DataFrame:
    """(id, <linkage> label 1..k per linkage); groups numbered by first appearance in id order."""
    cols = list(cols)
    cell = grid_cell(points, cols, m)
    rows = summarise(points, cols, cell).orderBy("cell").collect()
    x = np.array([[r[f"c{i}"] for i in range(len(cols))] for r in rows], dtype=float)
    w = np.array([r["n"] for r in rows], dtype=float)
    cells = [r["cell"] for r in rows]
    spark = points.sparkSession
    table = {c: [] for c in cells}
    for lk in linkages:
        groups = cut(nn_chain(x, w, lk), len(cells), k)
        for c, gidx in zip(cells, groups):
            table[c].append(int(gidx))
    lab = spark.createDataFrame([(c, *v) for c, v in table.items()],
                                "cell long, " + ", ".join(f"_{lk} int" for lk in linkages))
    # at most m rows: broadcast back to every point
    joined = points.withColumn("cell", cell).join(F.broadcast(lab), "cell")
    # renumber groups by the smallest id they contain
    out = joined.select("id", *[F.col(f"_{lk}").alias(f"_{lk}") for lk in linkages])
    for lk in linkages:
        first = out.groupBy(f"_{lk}").agg(F.min("id").alias("_first"))
        ranks = first.withColumn(lk, F.row_number().over(Window.orderBy("_first")).cast("int")).drop("_first")
        out = out.join(F.broadcast(ranks), f"_{lk}").drop(f"_{lk}")
    return out.select("id", *linkages)
