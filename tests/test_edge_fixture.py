"""Cleaning and customer features on a small hand-computed set of invoice lines."""

import datetime as dt
import math

import pytest

from tillsight.operators import cleaning, explore, features
from tillsight.sources.schemas import INVOICE_LINES


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


# Made-up invoice lines covering duplicates, fills, codes, returns and prices.
ROWS = [
    ("100", "A1", "Mug", 2, ts("2011-01-01 23:00"), 5.0, 1, "France"),
    ("100", "A1", "Mug", 2, ts("2011-01-01 23:00"), 5.0, 1, "France"),
    ("101", "B2", None, 6, ts("2011-01-03 01:00"), 1.0, 1, "Belgium"),
    ("101", "B2", "Unknown Product", 6, ts("2011-01-03 01:00"), 1.0, 1, "Belgium"),
    ("101", "post", "Postage", 1, ts("2011-01-03 01:00"), 18.0, 1, "Belgium"),
    ("C102", "A1", "Mug", -1, ts("2011-01-04 09:00"), 5.0, 1, "France"),
    ("103", "A1", "Mug", 1, ts("2011-01-10 12:00"), 5.0, 2, "Spain"),
    ("C104", "B2", "Tin", -4, ts("2011-01-20 09:00"), 2.0, 2, "Spain"),
    ("C105", "A1", "Mug", -2, ts("2011-01-05 09:00"), 5.0, 3, "Italy"),
    ("106", "A1", "Mug", 3, ts("2011-01-06 10:00"), 5.0, None, "Italy"),
    ("107", "A1", "Mug", 3, ts("2011-01-06 10:00"), 0.0, 4, "Italy"),
    ("108", "A1", "Mug", -3, ts("2011-01-06 10:00"), 5.0, 4, "Italy"),
    ("109", None, "Loose", 1, ts("2011-01-09 13:00"), 100.0, 5, "Norway"),
]


@pytest.fixture(scope="module")
def stages(spark):
    raw = spark.createDataFrame(ROWS, INVOICE_LINES)
    sales, canc = cleaning.clean_lines(raw)
    return raw, sales.cache(), canc.cache()


def test_stage_sizes(stages):
    _, sales, canc = stages
    assert sales.count() == 4
    assert canc.count() == 3
    assert features.snapshot_of(sales) == ts("2011-01-11 12:00")


def test_customer_features(stages):
    _, sales, canc = stages
    f = {r["CustomerID"]: r for r in features.customer_features(sales, canc).collect()}
    assert sorted(f) == [1, 2, 5]
    expected = {
        1: dict(Recency=8, Frequency=2, GrossMonetary=16, NetMonetary=11, UniqueProducts=2, TenureDays=1,
                AvgUnitPrice_winsor=2.0, ReturnRate=1 / 3, log_NetMonetary=2.484907, Country="Belgium"),
        2: dict(Recency=1, Frequency=1, GrossMonetary=5, NetMonetary=-3, UniqueProducts=1, TenureDays=0,
                AvgUnitPrice_winsor=5.0, ReturnRate=0.5, log_NetMonetary=-1.386294, Country="Spain"),
        5: dict(Recency=1, Frequency=1, GrossMonetary=100, NetMonetary=100, UniqueProducts=0, TenureDays=0,
                AvgUnitPrice_winsor=98.1, ReturnRate=0.0, log_NetMonetary=4.615121, Country="Norway"),
    }
    for cid, exp in expected.items():
        for col, val in exp.items():
            got = f[cid][col]
            if isinstance(val, str):
                assert got == val, (cid, col, got)
            else:
                assert math.isclose(got, val, rel_tol=1e-6, abs_tol=1e-6), (cid, col, got, val)


def test_kpi_net_differs_from_customer_sum(stages):
    _, sales, canc = stages
    kpi = {r["metric"]: r["value"] for r in explore.revenue_kpis(sales, canc).collect()}
    assert kpi["net_revenue"] == pytest.approx(98.0)
    net_sum = sum(r["NetMonetary"] for r in features.customer_features(sales, canc).collect())
    assert net_sum == pytest.approx(108.0)


def test_cleaning_counts_chain(stages):
    raw, _, _ = stages
    counts = cleaning.cleaning_counts(raw.count(), cleaning.classify_lines(raw)).orderBy("step_order").collect()
    assert [r["step"] for r in counts] == ["missing_customer", "duplicates", "non_product", "cancellations",
                                           "non_positive"]
    for a, b in zip(counts, counts[1:]):
        assert a["rows_out"] == b["rows_in"]
    assert counts[0]["rows_in"] == 13
    assert counts[-1]["rows_out"] == 4
    assert counts[3]["rows_removed"] == 3


def test_same_result_after_repartition(stages):
    raw, _, _ = stages
    a = sorted(tuple(r) for r in features.customer_features(*cleaning.clean_lines(raw)).collect())
    shuffled = raw.repartition(5)
    b = sorted(tuple(r) for r in features.customer_features(*cleaning.clean_lines(shuffled)).collect())
    assert a == b


def test_features_do_not_depend_on_the_session_time_zone(spark):
    raw = spark.createDataFrame(ROWS, INVOICE_LINES)
    utc = sorted(tuple(r) for r in features.customer_features(*cleaning.clean_lines(raw)).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(tuple(r) for r in features.customer_features(*cleaning.clean_lines(raw)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
