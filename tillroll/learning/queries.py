"""Named queries for the ML models. Each takes a SparkSession and the directory containing the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.learning import (
    categories,
    clusters,
    demand,
    outlook,
    recommend,
    return_risk,
    unusual,
)
from tillroll.presentation import format_output
from tillroll.sources.tables import read_model


def predict_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lapse probability and actual outcome for Q4 2023."""
    return outlook.predict_lapse(read_model(spark, data_dir))


def predict_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend for Q4 2023."""
    return format_output(outlook.predict_customer_spend(read_model(spark, data_dir)))


def predict_order_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of each Q4 2023 order, and flag whether it had a return."""
    return return_risk.predict_order_returns(read_model(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer as of October 2023, and flag those they later bought."""
    return recommend.recommend_products(read_model(spark, data_dir))


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for October to December 2023."""
    return demand.forecast_product_demand(read_model(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value."""
    return format_output(clusters.customer_clusters(read_model(spark, data_dir)))


def product_categories_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's inferred category, with its net revenue for reporting."""
    return format_output(categories.categorize_products(read_model(spark, data_dir)))


def unusual_invoice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by anomaly score, with the main reason for each score."""
    return format_output(unusual.unusual_invoice_scores(read_model(spark, data_dir)))
