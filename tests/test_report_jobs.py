"""Report and validation jobs against figures computed with NumPy and pandas from the stages they use."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillsight.operators import explore, kmeans, segments
from tillsight.plans import explore as reports
from tillsight.plans import segmentation
from tillsight.plans.workspace import Workspace


@pytest.fixture(scope="module")
def ws(spark, sf001):
    return Workspace.of(spark, sf001)


@pytest.fixture(scope="module")
def labelled(ws):
    return segmentation.labelled(ws).toPandas()


def test_sample_is_uniform_and_repeatable(spark, ws, sf001):
    first, again = (reports.sample_customers(spark, sf001).toPandas() for _ in range(2))
    customers = ws.features().toPandas()
    assert first.equals(again) and first.CustomerID.is_unique and len(first) == min(1000, len(customers))
    few = explore.sample_customers(ws.features(), 200, seed=5).toPandas()
    assert len(few) == 200 and set(few.CustomerID) <= set(customers.CustomerID)
    assert abs(few.log_Frequency.mean() - customers.log_Frequency.mean()) < 4 * customers.log_Frequency.std() / 200 ** 0.5


def test_approximate_cap_is_close_to_the_quantile(spark, ws, sf001):
    prices = np.sort(ws.features().toPandas().AvgUnitPrice)
    row = reports.approx_price_cap(spark, sf001).first()
    place = np.searchsorted(prices, row[0]) / len(prices)
    assert abs(place - 0.99) < 0.005 and row[1] == (prices > row[0]).sum()


def test_biplot_arrows_and_extremes(spark, ws, sf001):
    scores, pca = segmentation.scores(ws).toPandas(), segmentation.pca_model(ws)
    arrows = segmentation.biplot_vectors(spark, sf001).toPandas().set_index("feature")
    loadings = np.array(pca.rotation)[:2]
    scale = 0.7 * min(scores.PC1.abs().max() / abs(loadings[0]).max(), scores.PC2.abs().max() / abs(loadings[1]).max())
    assert np.allclose(arrows.loc[list(pca.features), ["x_end", "y_end"]], loadings.T * scale)
    top = segmentation.pc1_extremes(spark, sf001).orderBy("pc1_rank").toPandas()
    assert list(top.CustomerID) == list(scores.sort_values(["PC1", "CustomerID"], ascending=[False, True]).CustomerID[:10])


def _adjusted_rand(a, b):
    def pairs(x):
        return (x * (x - 1) / 2).sum()
    table = pd.crosstab(a, b).to_numpy()
    both, left, right, all_pairs = pairs(table), pairs(table.sum(0)), pairs(table.sum(1)), pairs(np.array([len(a)]))
    expected = left * right / all_pairs
    return (both - expected) / ((left + right) / 2 - expected)


def test_sales_by_segment_and_day(spark, ws, labelled, sf001):
    sales = ws.sales().toPandas().merge(labelled[["CustomerID", "cluster"]], on="CustomerID")
    assert segmentation.segment_sales_lines(spark, sf001).count() == len(sales) == ws.sales().count()
    daily = segmentation.segment_daily_revenue(spark, sf001).toPandas().set_index(["Date", "cluster"]).sort_index()
    own = sales.groupby(["Date", "cluster"]).agg(revenue=("Amount", "sum"), invoices=("InvoiceNo", "nunique"), customers=("CustomerID", "nunique"))
    assert np.allclose(daily.iloc[:, 0], own.revenue) and (daily.iloc[:, 1:3].to_numpy() == own[["invoices", "customers"]].to_numpy()).all()


def test_a_lost_row_is_noticed(spark):
    lines, letters = spark.range(5).withColumnRenamed("id", "CustomerID"), spark.createDataFrame([(i, "A") for i in range(4)], "CustomerID long, cluster string")
    with pytest.raises(ValueError):
        segments.check_attached(segments.attach(lines, letters), lines)


def test_small_countries_are_grouped(spark):
    # country c has 20 - c customers, and countries 5 and 6 tie for the sixth place
    sizes = [20 - c for c in range(6)] + [15, 3, 2]
    rows = [(f"c{c}", "AB"[i % 2]) for c, size in enumerate(sizes) for i in range(size)]
    mix = segments.segment_country_mix(spark.createDataFrame(rows, "Country string, cluster string")).toPandas()
    expected = pd.DataFrame(rows, columns=["Country", "cluster"]).replace({"c7": "Other", "c8": "Other"}).groupby(["cluster", "Country"]).size()
    assert mix.set_index(["cluster", "Country"]).n.sort_index().equals(expected.rename("n"))
    assert np.allclose(mix.groupby("cluster").share.sum(), 1)


def test_correlations_with_missing_values(spark):
    rng = np.random.default_rng(2)
    data = pd.DataFrame(rng.normal(1e6, 1, (500, 4)), columns=list("abcd"))
    data["b"] += data.a
    data["e"] = 7.1
    data.loc[rng.random(500) < 0.3, "b"], data.loc[rng.random(500) < 0.5, "c"] = np.nan, np.nan
    data.loc[data.c.notna(), "d"] = 0.3   # constant wherever c is known
    rows = explore.pearson_matrix(spark.createDataFrame(data).repartition(5), list("abcde")).collect()
    for r in rows:
        both = data[[r["feature_a"], r["feature_b"]]].dropna()
        constant = "e" in r[:2] or {*r[:2]} == {"c", "d"}
        assert r["n"] == len(both)
        assert r["r"] is None if constant else r["r"] == pytest.approx(np.corrcoef(both.to_numpy().T)[0, 1], abs=1e-9)


def test_start_points_do_not_depend_on_batches(spark):
    points = spark.range(300).selectExpr("id", "0 as dataset", "rand(1) as x").repartition(3).persist()
    runs = [kmeans.Run(run_id=i, dataset=0, resample=r, start=i, k=4) for i, r in enumerate((-1, -1, 2))]
    whole = kmeans.initial_centroids(points, ["x"], runs, 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        parts = kmeans.initial_centroids(points, ["x"], runs, 1)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert all((whole[i] == parts[i]).all() for i in range(3))
