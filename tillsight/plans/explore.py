"""Exploratory revenue and customer reports over the stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import explore as ex
from tillsight.operators import trend as tr
from tillsight.plans.workspace import Workspace

HISTOGRAM_FEATURES = ("Recency", "Frequency", "GrossMonetary", "log_Recency", "log_Frequency", "log_NetMonetary")
PRICE_MONEY_COLUMNS = ("AvgUnitPrice", "GrossMonetary", "NetMonetary", "ReturnValueAbs")


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine headline metrics: customers, invoices, cancelled invoices, products, lines,
    gross, returns, net and the return value rate."""
    ws = Workspace.of(spark, data_dir)
    return ex.revenue_kpis(ws.sales(), ws.cancellations())


def feature_histograms(spark: SparkSession, data_dir: str, features=HISTOGRAM_FEATURES, bins: int = 50,
                       log_axis: bool = False) -> DataFrame:
    """Equal-width histograms of customer features, one row per feature and bin."""
    return ex.histograms(Workspace.of(spark, data_dir).features(), features, bins, log_axis)


def net_spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net spend on a log1p axis in 60 bins; customers at or below -1 are counted as dropped."""
    return ex.net_spend_histogram(Workspace.of(spark, data_dir).features(), 60)


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of thirteen customer features, long form."""
    return ex.pearson_matrix(Workspace.of(spark, data_dir).features())


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Spearman rank correlations of the same features, long form."""
    return ex.spearman_matrix(Workspace.of(spark, data_dir).features())


def sample_customers(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 1) -> DataFrame:
    """A repeatable uniform sample of customers with five log features."""
    return ex.sample_customers(Workspace.of(spark, data_dir).features(), n, seed)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct invoices per calendar day with sales."""
    ws = Workspace.of(spark, data_dir)
    return ws.stage("daily_revenue", lambda: ex.daily_revenue(ws.sales()))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per weekday, Monday = 1."""
    return ex.revenue_by_weekday(Workspace.of(spark, data_dir).sales())


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per hour of the day."""
    return ex.revenue_by_hour(Workspace.of(spark, data_dir).sales())


def top_countries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top countries by gross revenue with their share of all countries, ties kept."""
    return ex.top_countries(Workspace.of(spark, data_dir).sales(), n)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative net revenue share against the ranked share of customers."""
    return ex.revenue_concentration(Workspace.of(spark, data_dir).features())


def top_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net and gross revenue share of the top 5% and 25% of customers by net spend."""
    return ex.top_customer_share(Workspace.of(spark, data_dir).features())


def product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code and description: a display text without broken characters, cut to 35."""
    return ex.product_listing(Workspace.of(spark, data_dir).sales())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quantiles of the price and money columns, for very large tables."""
    return ex.approx_quantiles(Workspace.of(spark, data_dir).features(), PRICE_MONEY_COLUMNS)


def approx_price_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based winsorising cap and the exact number of customers above it."""
    return ex.approx_price_cap(Workspace.of(spark, data_dir).features())


def trend_table(ws: Workspace) -> DataFrame:
    return ws.stage("loess_trend", lambda: tr.daily_trend(daily_revenue(ws.spark, ws.data_dir), 0.2))


def loess_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a local quadratic trend (span 0.2) and the residual."""
    return trend_table(Workspace.of(spark, data_dir))


def spike_days(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The days whose revenue lies furthest above the trend."""
    ws = Workspace.of(spark, data_dir)
    return ws.stage("spike_days", lambda: tr.spike_days(trend_table(ws), n))


def spike_invoices(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The largest invoices on the spike days."""
    ws = Workspace.of(spark, data_dir)
    return tr.spike_invoices(ws.sales(), spike_days(spark, data_dir), n)


def spike_products(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The products with the most revenue on the spike days."""
    ws = Workspace.of(spark, data_dir)
    return tr.spike_products(ws.sales(), spike_days(spark, data_dir), n)
