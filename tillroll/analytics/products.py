"""Product revenue rankings and ABC classification."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.clock import format_month_number, month_number
from tillroll.functions.numbers import safe_divide
from tillroll.model import Model
from tillroll.operators.combine import join_summary
from tillroll.operators.ordering import as_of, with_preceding_aggregates
from tillroll.sources.scratch import materialize


def _aggregate_sales_by_country(
    model: Model, customers: DataFrame, *periods: Column
) -> DataFrame:
    """Sum sales revenue by country, period and product. Guest sales use the guest customer row's country."""
    return (
        model.product_lines()
        .join(model.sales().join(customers, "customer_id"), "invoice_no")
        .groupBy("country", *periods, "stock_code")
        .agg(F.sum("line_revenue").alias("revenue"))
    )


def _rank_top_products(revenues: DataFrame, keys: list[str], ranks: int) -> DataFrame:
    """Return each group's top ``ranks`` products by revenue, including ties.

    Spark applies the rank limit both before and after the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("revenue")))
    top_products = revenues.withColumn("rank_in_country", rank).filter(
        F.col("rank_in_country") <= ranks
    )
    return top_products.withColumn(
        "rank_in_country", F.col("rank_in_country").cast("long")
    )


def get_top_countries(model: Model, count: int) -> DataFrame:
    """Return the top ``count`` countries by ``customer_count``, breaking ties by country name."""
    customer_counts = model.customers.groupBy("country").agg(
        F.count("*").alias("customer_count")
    )
    return customer_counts.orderBy(F.desc("customer_count"), "country").limit(count)


def top_products_by_country(
    model: Model, ranks: int = 2, countries: int = 5
) -> DataFrame:
    """Return the top products by revenue in the countries with the most customers. Ties share a rank."""
    customers = model.customers.join(
        F.broadcast(get_top_countries(model, countries)), "country", "left_semi"
    )
    return (
        _rank_top_products(
            _aggregate_sales_by_country(model, customers), ["country"], ranks
        )
        .join(model.products, "stock_code")
        .orderBy("country", "rank_in_country", "stock_code")
        .select("country", "rank_in_country", "description", "revenue")
    )


def best_seller_moves(model: Model, ranks: int = 2) -> DataFrame:
    """Return the top products per country and month with their prior-month rank, which may exceed ``ranks``."""
    group_keys = ["country", "month"]
    revenues = materialize(
        _aggregate_sales_by_country(
            model, model.customers, month_number("invoice_date").alias("month")
        )
    )
    prior_month = revenues.select(
        "country",
        (F.col("month") + 1).alias("month"),
        "stock_code",
        (-F.col("revenue")).alias("standing"),
    )
    top_products = materialize(
        _rank_top_products(revenues, group_keys, ranks).join(
            prior_month, [*group_keys, "stock_code"], "left"
        )
    )

    # Only products that outranked a current top product last month affect prior ranks, so avoid sorting the rest.
    cutoffs = top_products.groupBy(*group_keys).agg(F.max("standing").alias("hindmost"))
    higher_ranked = join_summary(prior_month, cutoffs, group_keys).filter(
        F.col("standing") < F.col("hindmost")
    )
    ranked = as_of(
        top_products,
        higher_ranked.withColumn("ahead", F.lit(1)),
        group_keys,
        "standing",
        "stock_code",
        sums=["ahead"],
    )
    return ranked.select(
        "country",
        format_month_number("month").alias("month"),
        "stock_code",
        "revenue",
        "rank_in_country",
        F.when(F.isnotnull("standing"), F.col("ahead") + 1).alias("prior_rank"),
    )


def product_abc_classes(model: Model, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Rank products with positive net revenue and assign each an ABC class.

    The class is based on the cumulative revenue share of higher-ranked products, excluding the product itself.
    """
    revenue = F.col("net_revenue")
    revenues = materialize(
        model.invoice_lines.groupBy("stock_code")
        .agg(F.sum("line_revenue").alias("net_revenue"))
        .filter(revenue > 0)
        .join(model.goods().select("stock_code"), "stock_code")
    )
    ranked = with_preceding_aggregates(
        revenues,
        [],
        [revenue.desc(), "stock_code"],
        sums={"ahead": F.lit(1), "revenue_ahead": revenue},
    ).withColumn("total", revenues.agg(F.sum(revenue)).scalar())
    preceding_revenue = F.col("revenue_ahead")
    total = F.col("total")
    abc_class = (
        F.when(preceding_revenue * 100 < total * a_pct, "A")
        .when(preceding_revenue * 100 < total * b_pct, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        revenue,
        (F.col("ahead") + 1).alias("revenue_rank"),
        safe_divide(preceding_revenue + revenue, total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
