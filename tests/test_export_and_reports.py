"""Export parsing, idempotent appends and correlation reports on built rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tillsight.operators import explore
from tillsight.operators import export as exp
from tillsight.sources.schemas import INVOICE_EXPORT


def export_rows():
    t = dt.datetime(2024, 3, 2, 2, 0)
    # made-up export rows: typos in numbers, a decimal comma, an unknown customer
    return [
        ("1", "A", "Mug", " 2 ", "3/1/2024 9:05", "1.50", "10001.0", "X", "f1", t),
        ("1", "A", "Mug", "2", "3/1/2024 9:05", "1.5", "10001", "X", "f2", t + dt.timedelta(days=1)),
        ("2", "B", None, "1O", "3/1/2024 9:05", "1.0", "", "X", "f1", t),
        ("3", "B", None, "4", "3/1/2024 9:05", "1,0", "", "X", "f1", t),
        ("4", "B", None, "4", "13/45/2024 9:05", "1.0", "", "X", "f1", t),
        ("5", "B", None, "4", "3/1/2024 9:05", "1.0", "n/a", "X", "f1", t),
        ("6", "B", None, "-4", "3/1/2024 19:05", ".5", "", "X", "f1", t),
        ("7", "B", None, "4", "3/1/2024 9:05", "1.0", "12.5", "X", "f1", t),
    ]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(export_rows(), INVOICE_EXPORT)
    q = {r["InvoiceNo"]: r["reason"] for r in exp.quarantine(df).collect()}
    assert q == {"2": "Quantity", "3": "UnitPrice", "4": "InvoiceDate", "5": "CustomerId", "7": "CustomerId"}
    parsed = exp.parse_lines(df)
    assert parsed.count() + len(q) == df.count()


def test_first_export_kept_and_rerun_adds_nothing(spark, tmp_path):
    df = spark.createDataFrame(export_rows(), INVOICE_EXPORT)
    lines = {r["InvoiceNo"]: r for r in exp.parse_export(df).collect()}
    assert set(lines) == {"1", "6"}
    assert lines["1"]["source_file"] == "f1" and lines["1"]["CustomerID"] == 10001
    assert lines["6"]["Quantity"] == -4 and lines["6"]["UnitPrice"] == 0.5 and lines["6"]["CustomerID"] is None
    path = str(tmp_path / "lines")
    parsed = exp.parse_export(df)
    parsed.write.parquet(path)
    again = exp.new_lines(parsed, spark.read.parquet(path))
    assert again.count() == 0          # NULL descriptions compare equal


def test_correlations_pairwise_complete(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=200)
    b = a * 0.5 + rng.normal(size=200)
    c = np.where(rng.random(200) < 0.2, np.nan, b ** 3)
    pdf = pd.DataFrame({"CustomerID": np.arange(200), "a": a, "b": b, "c": c, "k": 1.0})
    df = spark.createDataFrame(pdf)
    feats = ["a", "b", "c", "k"]
    pear = {(r["feature_a"], r["feature_b"]): r for r in explore.pearson_matrix(df, feats).collect()}
    spear = {(r["feature_a"], r["feature_b"]): r for r in explore.spearman_matrix(df, feats).collect()}
    ref_p = pdf[feats].corr(method="pearson")
    ref_s = pdf[feats].corr(method="spearman")
    for x in feats:
        for y in feats:
            if "k" in (x, y):
                assert pear[(x, y)]["r"] is None and spear[(x, y)]["rho"] is None
                continue
            assert pear[(x, y)]["r"] == pytest.approx(ref_p.loc[x, y], abs=1e-10)
            assert spear[(x, y)]["rho"] == pytest.approx(ref_s.loc[x, y], abs=1e-10)
    assert pear[("a", "c")]["n"] == int((~np.isnan(c)).sum())


def test_histogram_bins_hold_every_value(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(11)] + [(99, None)], "CustomerID long, v double")
    h = explore.histograms(df, ["v"], bins=5).orderBy("bin").collect()
    assert [r["customers"] for r in h] == [2, 2, 2, 2, 3]
    assert h[-1]["upper"] == 10.0 and len(h) == 5


def test_approx_quantiles_rank_error_within_bound(spark):
    rng = np.random.default_rng(9)
    v = np.concatenate([rng.lognormal(3, 1.5, 4000), np.full(1000, 7.0)])
    pdf = pd.DataFrame({"CustomerID": np.arange(len(v)), "x": v})
    df = spark.createDataFrame(pdf).repartition(6)
    probs = (0.25, 0.5, 0.75, 0.9, 0.99)
    out = explore.approx_quantiles(df, ["x"], probs).collect()
    s = np.sort(v)
    n = len(v)
    for r in out:
        assert r["n"] == n
        assert r["value"] in set(v)                       # a value of the column, not interpolated
        lo = np.searchsorted(s, r["value"], side="left") + 1
        hi = np.searchsorted(s, r["value"], side="right")
        target = r["p"] * n
        err = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert err <= 0.001 * n
