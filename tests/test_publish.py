"""Published tables and models, as another session finds them."""

import os

import pytest
from tillsight.sources.stages import latest_version, read_stage, write_stage
from tillsight.sources.tables import read_invoice_lines


def test_readers_take_the_newest_complete_version(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        latest_version(spark, path)
    write_stage(spark.range(1), path)
    second = write_stage(spark.range(2), path)
    third = write_stage(spark.range(3), path)
    os.remove(f"{third}/_SUCCESS")   # as if the job had been stopped
    assert latest_version(spark, path) == second


def test_incomplete_scores_are_refused(spark, tmp_path):
    write_stage(spark.createDataFrame([(1, 0.5, 1.0), (2, 0.1, None)], "CustomerID long, PC1 double, PC2 double"), str(tmp_path / "a"))
    write_stage(spark.createDataFrame([(1, 0.5)], "CustomerID long, x double"), str(tmp_path / "b"))
    for name in "ab":
        with pytest.raises(ValueError):
            read_stage(spark, str(tmp_path / name), "scores")


def test_invoice_lines_from_csv_are_typed(spark, tmp_path):
    # Made-up lines; the second has a quantity that is no number.
    (tmp_path / "lines.csv").write_text("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerId,Country\n"
                                        "1,A,Mug, 2,3/10/2024 2:30,1.5,12.0,X\n2,B,Tin,two,3/10/2024 2:30,1,,X\n")
    lines = read_invoice_lines(spark, str(tmp_path), "csv")
    assert dict(lines.dtypes)["InvoiceDate"] == "timestamp_ntz"
    assert [(r["Quantity"], r["UnitPrice"], r["CustomerID"]) for r in lines.orderBy("InvoiceNo").collect()] == [(2, 1.5, 12), (None, 1.0, None)]
