"""Tables in parts, refreshed line tables, and stages that outlive the session."""

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillsight.operators import cleaning
from tillsight.plans import data, ingest
from tillsight.plans.workspace import _WORKSPACES, Workspace
from tillsight.sources import parts
from tillsight.sources.parts import TASK, PartedTable, deal, hash_bucket
from tillsight.sources.schemas import INVOICE_LINES


def test_only_replaced_parts_are_written(spark, tmp_path):
    part = hash_bucket("id", 8)
    first = PartedTable.create(spark.range(100).withColumn("v", F.lit(1)), part, str(tmp_path))
    changed = first.read(["3"]).withColumn("v", F.lit(2))
    size = changed.count()
    second = first.replace(changed, part, ["3"])
    assert {p for p in second.commits if second.commits[p] != first.commits[p]} == {"3"}
    assert second.read().agg(F.sum("v")).first()[0] == 100 + size
    assert first.read().agg(F.sum("v")).first()[0] == 100          # readers of the version before see no change
    assert PartedTable.open(spark, str(tmp_path)) == second
    assert len(second.read(["3"]).inputFiles()) < len(second.read().inputFiles())
    empty = second.replace(second.read().limit(0), part, second.commits)
    assert PartedTable.open(spark, str(tmp_path)).read().columns == ["id", "v"] and empty.read().isEmpty()


def test_added_rows_leave_the_others_in_place(spark, tmp_path):
    part = hash_bucket("id", 4)
    first = PartedTable.create(spark.range(100), part, str(tmp_path))
    second = first.add(spark.range(100, 110), part)
    assert sorted(r.id for r in second.read().collect()) == list(range(110)) and first.read().count() == 100
    assert set(first.read().inputFiles()) < set(second.read().inputFiles())
    assert PartedTable.open(spark, str(tmp_path)) == second
    third = second.replace(second.read(["1"]).where("id < 100"), part, ["1"])
    assert third.read(["1"]).where("id >= 100").isEmpty() and third.read(["0", "2", "3"]).count() == second.read(["0", "2", "3"]).count()


def test_a_large_part_is_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(parts, "MIN_TASK_ROWS", 100)
    monkeypatch.setattr(parts, "MAX_TASK_ROWS", 100)
    # part 0 has 1,000 rows, parts 1 to 20 have 10 each
    rows = spark.range(1200).select("id", F.expr("if(id < 1000, 0, 1 + id div 2 % 20)").alias("p"), F.expr("id div 2").alias("pair"))
    dealt = deal(rows, F.col("p"), "pair").withColumn("at", F.spark_partition_id()).toPandas()
    assert sorted(dealt["id"]) == list(range(1200)) and (dealt["at"] == dealt[TASK]).all()
    assert dealt.groupby("pair")["at"].nunique().max() == 1                              # rows alike meet
    assert dealt.loc[dealt["p"] == 0, "at"].nunique() == 10 and dealt["at"].value_counts().max() < 200
    assert dealt.loc[dealt["p"] > 0, "at"].nunique() <= 3                                # small parts share tasks


def test_lines_are_shuffled_once_to_be_cleaned_and_laid_out(spark, monkeypatch):
    monkeypatch.setattr(parts, "MIN_TASK_ROWS", 1)
    line = {"InvoiceNo": "1", "StockCode": "A", "Quantity": 1, "UnitPrice": 1.0, "Country": "X"}
    lines = spark.createDataFrame([line | {"CustomerID": c} for c in range(40)], INVOICE_LINES)
    plan = cleaning.classify_lines(lines, ["POST"], hash_bucket("CustomerID", 16))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("shufflepartitionidpassthrough") == 1 and "hashpartitioning" not in plan


@pytest.fixture
def small_export(spark, data_root, tmp_path):
    """A folder whose export holds the lines of three customers only."""
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "in")
    for name in ("invoice_lines", "non_product_codes", "scoring_requests", "segment_personas"):
        shutil.copytree(f"{source}/{name}.parquet", f"{folder}/{name}.parquet") if os.path.isdir(f"{source}/{name}.parquet") else (
            os.makedirs(folder, exist_ok=True), shutil.copy(f"{source}/{name}.parquet", folder))
    export = spark.read.parquet(f"{source}/invoice_export.parquet")
    few = [r[0] for r in export.where("CustomerId <> ''").select("CustomerId").distinct().orderBy("CustomerId").limit(3).collect()]
    export.where(F.col("CustomerId").isin(few)).write.parquet(f"{folder}/invoice_export.parquet")
    return folder


def test_refresh_leaves_other_buckets_alone(spark, small_export):
    ws = Workspace.of(spark, small_export)
    features = ingest.refresh_customer_features(spark, small_export)
    base, new = ws.line_table(), ws.refreshed().line_table()
    assert {p for p in new.commits if new.commits[p] != base.commits.get(p)} == set(ws.refreshed().touched())
    assert 0 < len(ws.refreshed().touched()) <= 3 < len(new.commits)
    assert ws.refreshed().classified_lines().exceptAll(ws.classified_lines()).select("CustomerID").distinct().count() <= 3
    # other jobs read the refreshed lines once the folder is configured so
    before = data.clean_sales_lines(spark, small_export).count()
    Workspace.configure(spark, small_export, with_exports=True)
    assert data.clean_sales_lines(spark, small_export).count() > before
    assert sorted(map(str, data.customer_features(spark, small_export).collect())) == sorted(map(str, features.collect()))


def test_refresh_keeps_old_lines_in_place_and_merges_those_that_become_equal(spark, small_export):
    ws = Workspace.of(spark, small_export).refreshed()
    # made-up lines: the first equals an old one once its missing description is filled
    line = {"InvoiceNo": "9", "StockCode": "A", "Quantity": 1, "InvoiceDate": datetime(2011, 1, 1), "UnitPrice": 1.0, "Country": "X"}
    old = [line | {"CustomerID": c, "Description": "Unknown Product"} for c in (1, 2)]
    new = [line | {"CustomerID": 1, "Description": None}, line | {"CustomerID": 2, "Description": "Lamp"}]
    ws.base.raw_lines = lambda: spark.createDataFrame(old, INVOICE_LINES)
    ws.appended = lambda: spark.createDataFrame(new, INVOICE_LINES)
    rows = ws.classified_lines().select("CustomerID", "Description", "_copies").collect()
    assert sorted(map(tuple, rows)) == [(1, "Unknown Product", 2), (2, "Lamp", 1), (2, "Unknown Product", 1)]
    assert len(set(ws.base.classified_lines().inputFiles()) & set(ws.classified_lines().inputFiles())) == 1
