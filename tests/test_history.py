"""Merged line histories and returns matched to purchases."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tillsight.operators import cleaning, history
from tillsight.sources import parts
from tillsight.sources.parts import TASK, hash_bucket
from tillsight.sources.schemas import INVOICE_LINES

START = dt.datetime(2024, 1, 1, 9)


def _line(day, number, **changes):
    return {"InvoiceNo": str(number), "StockCode": "A", "Description": None, "Quantity": 1, "InvoiceDate": START + dt.timedelta(days=day),
            "UnitPrice": float("nan"), "CustomerID": None, "Country": "X", **changes}


def test_only_days_that_gain_lines_are_written(spark, tmp_path):
    table = history.start_history(spark.createDataFrame([_line(d, n) for d in range(4) for n in (1, 1, 2)], INVOICE_LINES), str(tmp_path))
    delivery = spark.createDataFrame([_line(2, 1), _line(3, 2), _line(3, 9), _line(3, 9), _line(5, 1)], INVOICE_LINES)
    merged = history.merge_delivery(table, delivery)
    assert {d for d, c in merged.commits.items() if table.commits.get(d) != c} == {"2024-01-04", "2024-01-06"}
    assert merged.read().count() == 8 + 2 and merged.read().where("delivery = 1").count() == 2
    assert history.merge_delivery(merged, delivery) is merged
    third = history.merge_delivery(merged, spark.createDataFrame([_line(0, 7)], INVOICE_LINES))
    assert third.read().where("delivery = 2").count() == 1


def test_only_days_in_both_tables_are_compared(spark, tmp_path, monkeypatch):
    table = history.start_history(spark.createDataFrame([_line(0, 1), _line(1, 1)], INVOICE_LINES), str(tmp_path))
    dealt = []
    monkeypatch.setattr(history, "deal", lambda rows, *how, deal=history.deal: dealt.append(rows.count()) or deal(rows, *how))
    merged = history.merge_delivery(table, spark.createDataFrame([_line(1, 1), *(_line(d, n) for d in (2, 3) for n in range(5))], INVOICE_LINES))
    assert dealt == [2, 10]    # the day that both hold, then the days that gain lines
    assert merged.read().count() == 12


def test_returns_are_matched_first_come_first_served(spark):
    random.seed(3)
    moves = [(random.randrange(3), random.choice(["A", "B", None]), START + dt.timedelta(days=random.randrange(12)), random.choice([-3, -2, -1, 1, 2, 4]),
              random.choice([1.0, 2.5, float("nan")])) for _ in range(300)]
    df = spark.createDataFrame(moves, "CustomerID long, StockCode string, InvoiceDate timestamp_ntz, Quantity long, UnitPrice double")
    df = df.withColumn("Amount", F.col("Quantity") * F.col("UnitPrice"))
    expected = {}
    for key in {m[:2] for m in moves}:
        own, matched = [m for m in moves if m[:2] == key], 0
        for day in sorted({m[2] for m in own}):
            cancelled = -sum(m[3] for m in own if m[2] == day and m[3] < 0)
            if cancelled:
                sold = sum(m[3] for m in own if m[2] <= day and m[3] > 0)
                now = 0 if key[1] is None else min(cancelled, sold - matched)
                matched += now
                value = sum(-m[3] * m[4] for m in own if m[2] == day and m[3] < 0 and m[4] == m[4])
                expected[*key, day] = (cancelled, now, cancelled - now, value, value * (cancelled - now) / cancelled)
    rows = history.reconcile_returns(df.where("Quantity > 0"), df.where("Quantity < 0")).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert all(abs(a - b) < 1e-9 for a, b in zip(row[3:], expected[tuple(row[:3])])), row


def test_returns_are_matched_in_the_shuffle_that_cleans_the_lines(spark, monkeypatch):
    monkeypatch.setattr(parts, "MIN_TASK_ROWS", 1)
    random.seed(4)
    lines = spark.createDataFrame([_line(random.randrange(9), f"{'C' if sign < 0 else ''}{n}", CustomerID=n % 4, StockCode=random.choice(["A", "B", None]),
                                         Quantity=sign * random.randint(1, 3), UnitPrice=2.0)
                                   for n in range(200) for sign in random.choice([(1,), (-1,), (1, 1, -1)])], INVOICE_LINES)
    plain = cleaning.classify_lines(lines, ["POST"])
    expected = history.reconcile_returns(cleaning.sales_from_classified(plain), cleaning.cancellations_from_classified(plain)).collect()
    dealt = cleaning.classify_lines(lines, ["POST"], hash_bucket("CustomerID", 16), "StockCode", keep_task=True)
    matched = history.match_returns(dealt.withColumn("Amount", F.col("Quantity") * F.col("UnitPrice")), TASK)
    plan = matched._jdf.queryExecution().executedPlan().toString()
    assert plan.count("shufflepartitionidpassthrough") == 1 and "hashpartitioning" not in plan
    assert sorted(map(str, matched.collect())) == sorted(map(str, expected)) and expected
