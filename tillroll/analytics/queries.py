"""Named analytics queries. Each takes a SparkSession and the directory containing the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import (
    customers,
    estimates,
    orders,
    prices,
    products,
    quality,
    retention,
    returns,
    revenue,
    rfm,
)
from tillroll.operators.cleaning import clean_lines
from tillroll.presentation import format_output
from tillroll.sources.scratch import materialize, create_scratch_folder
from tillroll.sources.snapshots import publish_table
from tillroll.sources.tables import read_model, read_raw_export

QUARTERLY_SUMMARY_SQL = """
    SELECT country,
           concat(year(CAST(invoice_date AS DATE)), '-Q', quarter(CAST(invoice_date AS DATE))) AS year_quarter,
           count(DISTINCT invoice_no) AS order_count,
           count(DISTINCT nullif(customer_id, -1)) AS buyer_count,
           count(DISTINCT stock_code) AS product_count,
           sum(quantity) AS units,
           sum(line_revenue) AS revenue
    FROM invoice_lines
    JOIN products USING (stock_code)
    JOIN (SELECT * FROM invoices JOIN customers USING (customer_id)) USING (invoice_no)
    WHERE is_product = 1 AND is_cancelled = 0
    GROUP BY ALL
"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's guest, cancellation and fee shares, and its lines without a positive price."""
    return format_output(quality.data_quality_report(read_model(spark, data_dir)))


def monthly_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net product revenue and its running total."""
    return format_output(
        revenue.monthly_revenue_running_total(read_model(spark, data_dir))
    )


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth in net product revenue, skipping months with no data."""
    return format_output(revenue.month_over_month_growth(read_model(spark, data_dir)))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two products in each of the five countries with the most customers."""
    return format_output(products.top_products_by_country(read_model(spark, data_dir)))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM scores and segments for the top 25 customers by spend; recency 1 is the most recent."""
    return format_output(rfm.rfm_segments(read_model(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly cohort's retained customers in each of the following three months."""
    return format_output(retention.cohort_retention(read_model(spark, data_dir)))


def lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highest-value customers with no orders in Q4 2023."""
    return format_output(customers.lapsed_customers(read_model(spark, data_dir)))


def orders_above_customer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 largest orders that exceed twice the customer's average order value."""
    return format_output(
        orders.orders_above_customer_average(read_model(spark, data_dir))
    )


def cancellation_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate per country and overall."""
    return format_output(
        returns.cancellation_rate_by_country(read_model(spark, data_dir))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gross, net and total revenue by month."""
    return format_output(revenue.revenue_bridge(read_model(spark, data_dir)))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net product revenue with moving averages and a 52-week lag."""
    return format_output(revenue.daily_revenue_trend(read_model(spark, data_dir)))


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, running total and growth per product."""
    return format_output(revenue.product_monthly_growth(read_model(spark, data_dir)))


def price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly sales changes into volume, price and product entry/exit effects."""
    return format_output(revenue.price_volume_split(read_model(spark, data_dir)))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes using cumulative revenue thresholds of 80% and 95%."""
    return format_output(products.product_abc_classes(read_model(spark, data_dir)))


def best_seller_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two products per country and month, with their previous rank."""
    return format_output(products.best_seller_moves(read_model(spark, data_dir)))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate per product."""
    return format_output(returns.product_return_rates(read_model(spark, data_dir)))


def match_returns_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to its most likely original purchase."""
    return format_output(
        returns.match_returns_to_orders(read_model(spark, data_dir)).drop("return_date")
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile row per identified customer."""
    return format_output(customers.customer_summary(read_model(spark, data_dir)))


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all lapsed customers with no orders in Q4 2023, with their top product."""
    return format_output(customers.win_back_list(read_model(spark, data_dir)))


def rfm_scores_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM scores and segments for all customers; recency 5 is the most recent."""
    return format_output(rfm.rfm_scores(read_model(spark, data_dir)))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between RFM segments during Q4 2023."""
    return format_output(rfm.rfm_segment_migration(read_model(spark, data_dir)))


def cohort_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by cohort and month offset."""
    return format_output(retention.cohort_value_matrix(read_model(spark, data_dir)))


def customer_lifecycle_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned customers per month."""
    return format_output(
        retention.customer_lifecycle_by_month(read_model(spark, data_dir))
    )


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repurchase intervals per repeat customer and flag those who are overdue."""
    return format_output(retention.repurchase_intervals(read_model(spark, data_dir)))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of 30-day active, 90-day active and lapsed customers."""
    return format_output(
        retention.rolling_active_customers(read_model(spark, data_dir))
    )


def orders_above_prior_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders that exceed twice the average of the customer's prior orders."""
    return format_output(orders.orders_above_prior_average(read_model(spark, data_dir)))


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders resubmitted under a new invoice number within ten minutes."""
    return format_output(orders.double_submitted_orders(read_model(spark, data_dir)))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product lines with outlier prices that are likely errors."""
    return format_output(prices.price_outliers(read_model(spark, data_dir)))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per product."""
    return format_output(prices.price_elasticity(read_model(spark, data_dir)))


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly like-for-like price index."""
    return format_output(prices.monthly_price_index(read_model(spark, data_dir)))


def profile_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank, padded and distinct values per export field."""
    return format_output(
        quality.profile_export_fields(read_raw_export(spark, data_dir))
    )


def invoice_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported invoices whose lines have conflicting header values."""
    return format_output(
        quality.invoice_header_conflicts(clean_lines(read_raw_export(spark, data_dir)))
    )


def contested_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return description frequencies for stock codes with conflicting descriptions in the export."""
    return format_output(
        quality.contested_descriptions(clean_lines(read_raw_export(spark, data_dir)))
    )


def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate export lines that differ only in spelling."""
    return format_output(
        quality.near_duplicate_lines(clean_lines(read_raw_export(spark, data_dir)))
    )


def country_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue that the model would attribute to a different country than the export does."""
    return format_output(
        quality.country_attribution_gap(clean_lines(read_raw_export(spark, data_dir)))
    )


def late_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving export lines by month."""
    return format_output(
        quality.late_lines_by_month(clean_lines(read_raw_export(spark, data_dir)))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value."""
    return format_output(
        estimates.approx_order_value_quantiles(read_model(spark, data_dir))
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: stock codes, customers and countries in at least 0.5% of export rows."""
    return format_output(
        estimates.approx_dominant_keys(read_raw_export(spark, data_dir))
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish buyer sketches per country and month, then estimate distinct buyers for every subtotal."""
    sketches = estimates.buyer_sketches(read_model(spark, data_dir))
    published_sketches = publish_table(
        sketches, location or create_scratch_folder(spark, "sketches"), "buyer_sketches"
    )
    return estimates.approx_distinct_buyers(published_sketches)


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish approximate quintile boundaries and score every customer against them."""
    measures = materialize(rfm.compute_rfm_measures(read_model(spark, data_dir)))
    cut_points = publish_table(
        estimates.compute_rfm_cut_points(measures),
        location or create_scratch_folder(spark, "rfm"),
        "cut_points",
    )
    return format_output(estimates.score_against_cut_points(measures, cut_points))


def revenue_rollup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish and return a rollup of revenue, invoices and buyers by country and period, with all subtotals."""
    rollup = revenue.revenue_rollup(read_model(spark, data_dir))
    return format_output(
        publish_table(
            rollup, location or create_scratch_folder(spark, "rollup"), "revenue_rollup"
        )
    )


def adhoc_sql_over_model(
    spark: SparkSession, data_dir: str, statement: str = QUARTERLY_SUMMARY_SQL
) -> DataFrame:
    """Run SQL against the four model tables; defaults to a sales summary by country and quarter."""
    return format_output(read_model(spark, data_dir).sql(statement))
