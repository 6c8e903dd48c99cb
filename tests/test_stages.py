"""Stage tables written and read back with their declared schemas and rules."""

import pytest
from pyspark.sql import functions as F

from tillsight.operators import cleaning, features
from tillsight.plans.workspace import Workspace
from tillsight.sources.stages import read_stage, write_stage

from test_edge_fixture import ROWS
from tillsight.sources.schemas import INVOICE_LINES


@pytest.fixture(scope="module")
def stage_frames(spark):
    raw = spark.createDataFrame(ROWS, INVOICE_LINES)
    sales, canc = cleaning.clean_lines(raw)
    return sales, canc, features.customer_features(sales, canc)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip(spark, tmp_path, stage_frames, fmt):
    sales, canc, feats = stage_frames
    for kind, df in (("sales", sales), ("cancellations", canc), ("features", feats)):
        path = str(tmp_path / f"{kind}_{fmt}")
        write_stage(df, path, fmt)
        back = read_stage(spark, path, kind, fmt)
        assert back.count() == df.count()
        assert back.columns == df.columns


def test_broken_stage_is_refused(spark, tmp_path, stage_frames):
    sales, _, _ = stage_frames
    path = str(tmp_path / "bad_sales")
    write_stage(sales.withColumn("Quantity", -F.col("Quantity")), path)
    with pytest.raises(ValueError):
        read_stage(spark, path, "sales")


def test_jobs_size_tasks_for_packed_lines(spark, sf001):
    fresh, tuned = spark.newSession(), spark.newSession()
    tuned.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    for session in (fresh, tuned):
        Workspace.of(session, sf001)
        assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    assert fresh.conf.get("spark.sql.files.maxPartitionBytes") == "24m"
    assert tuned.conf.get("spark.sql.files.maxPartitionBytes") == "1m"      # the session's own size stays
