"""Silhouettes, distance sums, resamples and the gap statistic against brute force."""

import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tillsight.operators import hierarchy, kmeans

COLS = ["PC1", "PC2"]


@pytest.fixture(scope="module")
def labelled(spark):
    """130 points in three clusters under one labelling, one of them with a single point; one cluster under the other."""
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(c, 1.0, (n, 2)) for c, n in (((0, 0), 80), ((5, 1), 49), ((9, 9), 1))])
    pdf = pd.DataFrame({"id": np.arange(130), "dataset": 0, "PC1": x[:, 0], "PC2": x[:, 1],
                        "a": np.repeat([0, 1, 2], [80, 49, 1]), "b": 0})
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    return pdf, d, spark.createDataFrame(pdf)


def brute_width(d, labels, i):
    own = labels == labels[i]
    if own.sum() == 1 or own.all():
        return 0.0
    a = d[i, own].sum() / (own.sum() - 1)
    b = min(d[i, labels == c].mean() for c in set(labels) - {labels[i]})
    return (b - a) / max(a, b)


def test_partial_sums_do_not_grow_with_batches(spark, labelled):
    pdf, _, df = labelled
    run = kmeans.make_runs([3], 4)
    group = kmeans._Group(3, run, {r.run_id: pdf[COLS].to_numpy()[[0, 90, 129]] for r in run})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = kmeans.partial_sums(df.repartition(2), COLS, [group], 1).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) <= 2 * 4 * 3 and rows["n"].sum() == 4 * 130


def test_cells_stay_below_their_limit(spark):
    df = spark.range(6000).selectExpr("id", "rand(1) as PC1", "randn(2) as PC2")
    assert df.select(hierarchy.grid_cell(df, COLS, 500)).distinct().count() <= 500


def test_cells_stay_small_beside_outliers(spark):
    # three groups within one unit, and a few points a million units away
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(c, 0.02, (900, 2)) for c in ((0, 0), (1, 0), (0, 1))] + [rng.uniform(-1e6, 1e6, (3, 2))])
    df = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(x)), "PC1": x[:, 0], "PC2": x[:, 1]}))
    cells = hierarchy.grid_cells(df, COLS, 200)
    assert len(cells.starts) <= 200 and cells.radius < 0.05
    _, index = cells.locate(x)
    centre = np.stack([np.bincount(index, column) for column in x.T], 1) / np.bincount(index)[:, None]
    spread = np.sqrt(np.bincount(index, ((x - centre[index]) ** 2).sum(1)) / np.bincount(index))
    assert spread.max() <= cells.radius * (1 + 1e-6) + 1e-6
    found = hierarchy.cluster_points(df, COLS, 6, m=200).orderBy("id").toPandas()
    for linkage in hierarchy.LINKAGES:  # exact linkage of all points, where single points merge last
        exact = hierarchy.cut(hierarchy.nn_chain(x, np.ones(len(x)), linkage), len(x), 6)
        assert (found[linkage] - 1 == exact).all()
