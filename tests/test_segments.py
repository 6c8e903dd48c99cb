"""Segment reports, rules and the surrogate tree on small built customers, against pandas."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from tillsight.config import MODEL_FEATURES, SegmentationParams
from tillsight.operators import export, quality, segments, tree
from tillsight.plans import ingest, segmentation
from tillsight.plans.workspace import Workspace
from tillsight.sources.schemas import INVOICE_EXPORT, LINE_COLUMNS


@pytest.fixture(scope="module")
def customers(spark):
    rng = np.random.default_rng(6)
    n = 90
    names = {*segments.PROFILE_FEATURES, *segments.BOX_FEATURES, *segments.SIGNATURE_FEATURES, "GrossMonetary"}
    pdf = pd.DataFrame({c: rng.normal(10, 3, n).round(3) for c in sorted(names)})
    pdf["CustomerID"], pdf["raw_cluster"] = np.arange(n), rng.integers(1, 4, n)
    pdf["SinglePurchase"], pdf["Country"] = rng.integers(0, 2, n), rng.choice(list("PQRSTUVW"), n)
    pdf["NetMonetary"] += pdf["raw_cluster"] * 50
    pdf["cluster"] = pdf["raw_cluster"].map({3: "A", 2: "B", 1: "C"})
    return pdf, spark.createDataFrame(pdf)


def by_segment(df):
    return df.toPandas().set_index("cluster").sort_index()


def test_letters_follow_median_spend(customers):
    pdf, df = customers
    labels = segments.label_map(df, df)
    assert {r["raw_cluster"]: r["label"] for r in labels.collect()} == {3: "A", 2: "B", 1: "C"}
    assigned = segments.assignments(df.select("CustomerID", "raw_cluster"), labels, 3).toPandas().set_index("CustomerID")
    assert (assigned["cluster"].sort_index() == pdf.set_index("CustomerID")["cluster"]).all()


def test_headline_and_profile(customers, spark):
    pdf, df = customers
    groups = pdf.groupby("cluster")
    head, profile = by_segment(segments.segment_headline(df)), by_segment(segments.segment_profile(df))
    assert np.allclose(head["revenue_net"], groups["NetMonetary"].sum())
    assert np.allclose(head["median_orders"], groups["Frequency"].median())
    assert np.allclose(head["pct_customers"], groups.size() / 90) and head["pct_revenue"].sum() == pytest.approx(1)
    assert np.allclose(profile["UniqueProducts_med"], groups["UniqueProducts"].median())
    assert np.allclose(profile["ReturnRate_mean"], groups["ReturnRate"].mean())
    personas = spark.createDataFrame([("A", "Invented"), ("B", "Made up")], "cluster string, persona string")
    summary = by_segment(segments.persona_summary(df, personas))
    assert summary["persona"].tolist()[:2] == ["Invented", "Made up"] and pd.isna(summary["persona"].iloc[2])
    assert np.allclose(summary["median_recency_d"], groups["Recency"].median())


def test_boxes_signature_and_countries(customers):
    pdf, df = customers
    for r in segments.segment_boxplots(df).collect():
        v = pdf.loc[pdf["cluster"] == r["cluster"], r["feature"]]
        q1, q3 = v.quantile([0.25, 0.75])
        inside = v[(v >= q1 - 1.5 * (q3 - q1)) & (v <= q3 + 1.5 * (q3 - q1))]
        assert (r["q1"], r["q3"], r["lower_whisker"], r["upper_whisker"]) == pytest.approx((q1, q3, inside.min(), inside.max()))
        assert r["outliers"] == len(v) - len(inside)
    for r in segments.segment_signature(df).collect():
        v = pdf[r["feature"]]
        assert r["z"] == pytest.approx((v[pdf["cluster"] == r["cluster"]].mean() - v.mean()) / v.std())
    mix = segments.segment_country_mix(df).toPandas()
    assert mix["n"].sum() == 90 and np.allclose(mix.groupby("cluster")["share"].sum(), 1)


def test_top_products(spark):
    sales = spark.createDataFrame([("A", "23843", "bulk", 90.0), ("A", "1", "mug", 5.0), ("A", "1", "mug", 4.0), ("A", "2", "jug", 9.0),
                                   ("A", None, "odd", 1.0)], "cluster string, StockCode string, Description string, Amount double")
    got = {(r["variant"], r["StockCode"]): r["product_rank"] for r in segments.segment_top_products(sales, n=3).collect()}
    assert got == {("all", "23843"): 1, ("all", "1"): 2, ("all", "2"): 2,
                   ("without_23843", "1"): 1, ("without_23843", "2"): 1, ("without_23843", None): 3}


def test_tree_finds_a_threshold(spark):
    df = spark.range(400).selectExpr("cast(id as double) as x", "cast(id % 7 as double) as y", "if(id < 250, 'A', 'B') as cluster")
    root, classes = tree.fit_tree(df, "cluster", ["x", "y"], max_bins=400)
    assert [(r[3], r[4]) for r in tree.leaf_rules(root, classes, ["x", "y"])] == [("A", 250), ("B", 150)]
    assert df.where(tree.predict_column(root, classes, ["x", "y"]) != df["cluster"]).count() == 0


def violations(rules):
    return {r["rule"]: r["violations"] for r in rules.collect() if r["violations"]}


def test_broken_rules_are_counted(spark):
    sales = spark.createDataFrame([(1, "5", 0, float("nan")), (1, "6", 2, 1.0)], "CustomerID long, InvoiceNo string, Quantity long, UnitPrice double")
    returns = spark.createDataFrame([("C1", -1), ("7", -1)], "InvoiceNo string, Quantity long")
    assert violations(quality.validate_lines(sales, returns)) == {
        "sales_columns": 2, "sales_quantity": 1, "sales_price": 1, "cancellation_columns": 3, "cancellation_prefix": 1}
    assert violations(quality.validate_lines(sales.drop("Quantity"), returns.drop("InvoiceNo")))["sales_columns"] == 3
    first, *others = MODEL_FEATURES
    requests = spark.createDataFrame([(1, None), (1, 2.0)], f"CustomerID long, {first} double")
    assert violations(quality.validate_scoring_input(requests)) == {
        "missing_columns": len(others), "repeated_ids": 1, "rows_with_repeated_id": 2, f"missing_{first}": 1}
    features = spark.createDataFrame([(1, -1, 0, float("inf"), 1.0), (1, 1, 1, 1.0, 1.0)],
                                     "CustomerID long, Recency long, Frequency long, GrossMonetary double, NetMonetary double")
    assert violations(quality.validate_features(features, [])) == {
        "id_repeated": 1, "frequency_below_1": 1, "recency_negative": 1, "gross_not_finite": 1}
    scores = spark.createDataFrame([(1, None), (2, 1.0)], "CustomerID long, PC1 double")
    assigned = spark.createDataFrame([(1, "A"), (1, None)], "CustomerID long, cluster string")
    assert violations(quality.validate_segment_outputs(scores, assigned, features, 3)) == {
        "scores_incomplete": 1, "scores_id_mismatch": 1, "assign_id_repeated": 1, "assign_label_null": 1, "label_count_off": 2}


def test_export_fields_ignore_white_space_and_time_zone(spark, tmp_path):
    # Made-up export rows; on 10 March 2024 clocks in New York skip from 2:00 to 3:00.
    row = ("1", "A", None, "\t2\n", " 3/10/2024 2:30\t", "1.5\r", "\t12.0", "X", "f", dt.datetime(2024, 3, 11))
    df = spark.createDataFrame([row], INVOICE_EXPORT)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        line = export.parse_export(df).selectExpr("*", "cast(InvoiceDate as string) as at").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (line["Quantity"], line["UnitPrice"], line["CustomerID"], line["at"]) == (2, 1.5, 12, "2024-03-10 02:30:00")
    path, parsed = str(tmp_path / "lines"), export.parse_export(df)
    assert [ingest.append_lines(spark, parsed, path, parsed.limit(0).select(*LINE_COLUMNS)) for _ in range(2)] == [1, 0]


def test_changed_input_and_settings_are_noticed(spark, tmp_path):
    folder = str(tmp_path)
    spark.range(3).write.parquet(f"{folder}/invoice_lines.parquet")
    first = Workspace.of(spark, folder)
    assert Workspace.of(spark, folder) is first
    spark.range(3).write.mode("append").parquet(f"{folder}/invoice_lines.parquet")
    second = Workspace.of(spark, folder)
    assert second is not first
    Workspace.configure(spark, folder, SegmentationParams(k=4))
    assert Workspace.of(spark, folder).params.k == 4


def test_letters_follow_the_label_source(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    Workspace.configure(spark, folder, SegmentationParams(label_source="hclust"))
    try:
        ws = Workspace.of(spark, folder)
        both = segmentation.assignments(ws).join(segmentation.hierarchy_labels(ws), "CustomerID").toPandas()
        assert set(both.cluster_source) == {"hclust"} and (both.raw_cluster == both.ward).all()
        assert both.groupby("ward").cluster.nunique().max() == 1
        own = segmentation.scores(ws).toPandas().merge(both, on="CustomerID").groupby("ward")[segmentation.pc_columns(ws)].mean()
        assert np.allclose(segmentation.final_centroids(ws), own)
    finally:
        Workspace.configure(spark, folder)
    with pytest.raises(ValueError):
        segmentation.final_partition(Workspace(spark, folder, SegmentationParams(label_source="other")))
