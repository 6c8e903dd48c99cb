"""Customer measures from a stream equal the batch features, also after a stop and with late copies."""

import os

import pandas as pd
from pyspark.sql import functions as F

from tillsight.operators import cleaning, features
from tillsight.operators import export as exp
from tillsight.session import run_folder
from tillsight.sources.tables import read_codes, read_table
from tillsight.streaming import customer_state, export_stream


def _catch_up(spark, source, state, codes):
    stream = export_stream.read_export_stream(spark, source)
    for query in customer_state.run_customer_stream(stream, state, codes):
        query.awaitTermination()
        assert query.exception() is None


def _table(df):
    return df.toPandas().sort_values("CustomerID").reset_index(drop=True)


def test_resumed_stream_equals_batch(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    codes, export = read_codes(spark, folder), read_table(spark, folder, "invoice_export")
    source, state = run_folder(spark, "arriving"), run_folder(spark, "customer-stream")
    early = F.pmod(F.xxhash64("InvoiceNo", "StockCode"), F.lit(2)) == 0
    export.where(early).coalesce(2).write.parquet(source)
    _catch_up(spark, source, state, codes)
    # the second delivery repeats every row of the first
    export.coalesce(2).write.mode("append").parquet(source)
    _catch_up(spark, source, state, codes)

    lines = exp.parse_export(export)
    expected = _table(features.customer_features(*cleaning.clean_lines(lines, codes)))
    pd.testing.assert_frame_equal(_table(customer_state.customer_features(spark, state)), expected, rtol=1e-9)
    assert len(expected) > 0
    rejected = spark.read.parquet(f"{state}/quarantine").distinct()
    assert rejected.count() == exp.quarantine(export).distinct().count()
