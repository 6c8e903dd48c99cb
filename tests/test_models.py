"""PCA, trend, scoring, gap rule and stability helpers on small built inputs."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillsight.operators import pca, trend


def test_keep_count_known_answer():
    sd = np.array([1.92382417, 1.08094105, 0.99141178, 0.73364861, 0.63206843, 0.45519906, 0.05111489])
    ev = sd ** 2
    cum = np.cumsum(ev) / ev.sum()
    assert np.round(cum[:3], 3).tolist() == [0.529, 0.696, 0.836]
    assert pca.keep_count(ev, 3, 0.80) == 3
    assert int((ev > 1).sum()) == 2


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(400, 3))
    x = np.column_stack([base[:, 0], base[:, 0] * 0.8 + base[:, 1] * 0.2, base[:, 2], base[:, 1] * 3 + 1])
    cols = ["a", "b", "c", "d"]
    pdf = pd.DataFrame(x, columns=cols).assign(CustomerID=np.arange(400))
    df = spark.createDataFrame(pdf)
    model = pca.fit_pca(df, cols, n_components=2, target=0.8)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    vals, vecs = np.linalg.eigh(np.corrcoef(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    assert np.allclose(model.eigenvalues, vals[order])
    ref = pca.orient(vecs[:, order])
    got = np.array(model.rotation).T
    assert np.allclose(got, ref, atol=1e-10)
    scores = pca.scores(df, model, attributes=()).toPandas().sort_values("CustomerID")
    want = z @ ref[:, :model.n_keep]
    assert np.allclose(scores[[f"PC{j + 1}" for j in range(model.n_keep)]].to_numpy(), want)


def test_constant_feature_fails(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 1.0, 3.0)], "CustomerID long, a double, b double")
    with pytest.raises(pca.ConstantFeatureError):
        pca.fit_standardizer(df, ["a", "b"])


def test_loess_reproduces_quadratic_and_finds_spike(spark):
    days = [d for d in range(120) if d % 7 != 3]             # some days missing
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=d), 100 + 2.0 * d - 0.01 * d * d, 1) for d in days]
    df = spark.createDataFrame(rows, "Date date, revenue double, invoices long")
    out = trend.daily_trend(df).toPandas()
    assert np.allclose(out.trend, out.revenue, atol=1e-6)
    spiked = [(d, r + (500.0 if d == start + dt.timedelta(days=60) else 0.0), n) for d, r, n in rows]
    top = trend.spike_days(trend.daily_trend(spark.createDataFrame(spiked, df.schema)), 6).collect()
    assert top[0]["Date"] == start + dt.timedelta(days=60) and len(top) == 6
