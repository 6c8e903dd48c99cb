"""Jobs of the data stage: cleaning, customer features and their quality checks.

Each job takes a session and the folder holding the input tables and returns
a DataFrame.  Stage tables are written once per session (see ``workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import MODEL_FEATURES
from tillsight.functions.columns import is_missing
from tillsight.operators import features as feat
from tillsight.operators import quality
from tillsight.plans.workspace import Workspace
from tillsight.sources.tables import table_path


def clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales stage: known customer, de-duplicated, products only, no cancellations,
    positive quantity and price, plus Amount and calendar fields."""
    return Workspace.of(spark, data_dir).sales()


def cancellation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation stage: 'C' invoices after the same customer, duplicate and product cleaning."""
    return Workspace.of(spark, data_dir).cancellations()


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29-column customer feature table; fails on a repeated id or a missing cell."""
    ws = Workspace.of(spark, data_dir)
    df = ws.features()
    data_quality_summary(spark, data_dir)
    return df


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, removed and out of each cleaning step, for auditing data loss."""
    return Workspace.of(spark, data_dir).cleaning_counts()


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality summary of the stages, also written beside them."""
    ws = Workspace.of(spark, data_dir)
    return ws.stage("quality_summary", lambda: quality.quality_summary(
        ws.sales(), ws.cancellations(), ws.features(), ws.price_cap()))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, NULL count and NaN count of every raw invoice-line column."""
    return quality.missing_profile(Workspace.of(spark, data_dir).raw_lines())


def line_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older price and basket features: unweighted means over sales lines."""
    return feat.line_mean_features(Workspace.of(spark, data_dir).sales())


def modelling_matrix(spark: SparkSession, data_dir: str, monetary_source: str = "net") -> DataFrame:
    """Customer id plus the seven model features; fails on any missing value."""
    ws = Workspace.of(spark, data_dir)
    return checked_matrix(ws.features(), monetary_source)


def checked_matrix(features: DataFrame, monetary_source: str = "net", feature_cols=MODEL_FEATURES) -> DataFrame:
    m = feat.modelling_matrix(features, feature_cols, monetary_source)
    bad = m.where(sum([is_missing(c).cast("int") for c in feature_cols], F.lit(0)) > 0).limit(1).count()
    if bad:
        raise quality.ValidationError("modelling matrix has customers with missing model features")
    return m


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per feature-table rule; raises when any is non-zero."""
    rules = quality.validate_features(Workspace.of(spark, data_dir).features())
    return quality.raise_on_violations(rules, "customer features")


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per sales / cancellation stage rule; raises when any is non-zero."""
    ws = Workspace.of(spark, data_dir)
    return quality.raise_on_violations(quality.validate_lines(ws.sales(), ws.cancellations()), "line stages")


def validate_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing columns, repeated ids and missing values of the scoring requests."""
    # the file's own columns: a declared schema would fill absent ones with nulls
    return quality.validate_scoring_input(spark.read.parquet(table_path(data_dir, "scoring_requests")))


def reconcile_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is kept and who vanishes between the line stages and the feature table."""
    ws = Workspace.of(spark, data_dir)
    return quality.reconcile_keys(ws.features(), {"sales": ws.sales(), "cancellations": ws.cancellations()})


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, sd, extremes and quantiles of the price and money columns."""
    cols = ["AvgUnitPrice", "GrossMonetary", "NetMonetary", "ReturnValueAbs"]
    return quality.describe_columns(Workspace.of(spark, data_dir).features(), cols)
