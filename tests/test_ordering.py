"""Distributed order statistics against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from tillsight.operators import ordering


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    v = np.concatenate([rng.normal(size=300), np.full(200, 1.5), rng.integers(0, 5, 100).astype(float)])
    g = np.array(["a", "b"] * (len(v) // 2))
    pdf = pd.DataFrame({"id": np.arange(len(v)), "g": g, "v": v})
    df = spark.createDataFrame(pdf).repartition(7)
    extra = spark.createDataFrame([(10_000, "a", None), (10_001, "b", float("nan"))], "id long, g string, v double")
    return pdf, df.unionByName(extra)


def test_exact_quantiles_match_numpy(values):
    pdf, df = values
    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = ordering.exact_quantiles(df, "v", probs, ["g"]).collect()
    for r in got:
        ref = np.quantile(pdf[pdf.g == r["g"]].v, r["p"])
        assert r["value"] == pytest.approx(ref, rel=1e-12, abs=1e-12)
        assert r["n"] == (pdf.g == r["g"]).sum()


def test_positions_and_running_sums(values):
    pdf, df = values
    clean = df.where("v IS NOT NULL AND NOT isnan(v)")
    from pyspark.sql import functions as F
    got = ordering.ordered_positions(clean, [F.col("v").desc()], tiebreak=["id"], sum_cols=["v"]).toPandas()
    ref = pdf.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    ref["position"] = np.arange(1, len(ref) + 1)
    ref["cum_v"] = ref.v.cumsum()
    m = got.merge(ref, on="id", suffixes=("", "_ref"))
    assert len(m) == len(ref)
    assert (m.position == m.position_ref).all()
    assert np.allclose(m.cum_v, m.cum_v_ref)


def test_mid_ranks_match_pandas(values):
    pdf, df = values
    clean = df.where("v IS NOT NULL AND NOT isnan(v)")
    got = ordering.mid_ranks(clean, "v", ["g"]).toPandas()
    ref = pdf.assign(r=pdf.groupby("g").v.rank(method="average"))
    m = got.merge(ref, on="id")
    assert np.allclose(m["rank"], m["r"])


def test_quantiles_sort_only_what_a_sketch_brackets(spark, monkeypatch):
    rng = np.random.default_rng(3)
    v = np.concatenate([rng.normal(size=30_000), np.full(15_000, 0.25), [-np.inf, np.inf]])
    df = spark.createDataFrame(pd.DataFrame({"v": v})).repartition(9)
    sorted_rows, order = [], ordering.ordered_positions

    def counted(rows, *args, **kwargs):
        sorted_rows.append(rows.count())
        return order(rows, *args, **kwargs)
    monkeypatch.setattr(ordering, "ordered_positions", counted)
    probs = [0.001, 0.25, 0.5, 0.6, 0.9, 0.999]
    got = ordering.exact_quantile_values(df, "v", probs)
    whole = {r["p"]: r["value"] for r in ordering.exact_quantiles(df, "v", probs, accuracy=500).collect()}
    for p in probs:
        assert got[p] == whole[p] == pytest.approx(np.quantile(v, p), rel=1e-12)
    assert sorted_rows[0] < len(v) / 50


def test_mid_ranks_of_a_value_that_fills_several_partitions(spark):
    v = np.concatenate([np.full(6000, 2.0), np.arange(1500) % 40 / 10, np.full(1500, 3.9)])
    pdf = pd.DataFrame({"id": np.arange(len(v)), "g": np.where(np.arange(len(v)) % 9 == 0, "b", "a"), "v": v})
    df = spark.createDataFrame(pdf).repartition(5)
    # keeps Spark from joining small partitions
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = ordering.ordered_positions(df, ["v"], ["g"], tiebreak=["id"], partition_col="part")
        assert parts.where("g = 'a' and v = 2").select("part").distinct().count() > 2
        ranks = ordering.mid_ranks(df, "v", ["g"]).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = ranks.merge(pdf.assign(r=pdf.groupby("g").v.rank(method="average")), on="id")
    assert len(got) == len(pdf)
    assert (got["rank"] == got["r"]).all()
