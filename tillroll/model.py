"""The four normalized tables and the filtered views that analyses share.

Analyses differ in whether they include cancellations, fees and guests, so each selects the view it needs:

* a *sale* is an invoice that isn't a cancellation;
* an *order* is a sale to an identified (non-guest) customer;
* a *product line* is an invoice line for goods, not for postage or a fee.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.clock import clock_time
from tillroll.functions.numbers import zero_if_null
from tillroll.operators.combine import look_up_flag, union_by_name
from tillroll.schema import GUEST_ID, MODEL_SCHEMAS
from tillroll.sources.scratch import materialize


@dataclass(frozen=True)
class Model:
    """Normalized data model: customers have invoices, invoices have lines, and lines reference a product or fee."""

    customers: DataFrame
    products: DataFrame
    invoices: DataFrame
    invoice_lines: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.invoices.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by name, parent tables first."""
        return {name: getattr(self, name) for name in MODEL_SCHEMAS}

    def row_counts(self) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of each table."""
        tagged_rows = union_by_name(
            table.select(F.lit(name).alias("table"))
            for name, table in self.tables().items()
        )
        counts = tagged_rows.agg(
            *(F.count_if(F.col("table") == name).alias(name) for name in MODEL_SCHEMAS)
        )
        return counts.unpivot([], None, "table_name", "row_count")

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the four tables. They remain registered as temp views in the session."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def before(self, cutoff: str) -> "Model":
        """Return a model with only invoices dated before ``cutoff``. Other lines drop out when joined to invoices."""
        return replace(
            self,
            invoices=self.invoices.filter(F.col("invoice_date") < clock_time(cutoff)),
        )

    def latest_invoice_date(self) -> Column:
        """Return the timestamp of the latest invoice of any type, which analyses use as the as-of date."""
        return self.invoices.agg(F.max("invoice_date")).scalar()

    def sales(self) -> DataFrame:
        """Return invoices that aren't cancellations, including guest invoices."""
        return self.invoices.filter(F.col("is_cancelled") == 0)

    def orders(self) -> DataFrame:
        """Return sales to identified customers."""
        return exclude_guests(self.sales())

    def goods(self) -> DataFrame:
        """Return ``products`` excluding fees."""
        return self.products.filter(F.col("is_product") == 1)

    @cached_property
    def flagged_lines(self) -> DataFrame:
        """Invoice lines with the product's ``is_product`` flag, which is null for unknown products."""
        return look_up_flag(
            self.invoice_lines,
            self.products.select("stock_code", "is_product"),
            usual=1,
        )

    def product_lines(self) -> DataFrame:
        """Return invoice lines for goods."""
        return self.flagged_lines.filter(F.col("is_product") == 1).drop("is_product")

    def line_totals(self) -> DataFrame:
        """Return ``revenue`` and ``line_count`` for each ``invoice_no`` that has lines.

        Joining these totals instead of the lines shuffles one row per invoice, regardless of its line count.
        """
        return self.invoice_lines.groupBy("invoice_no").agg(*_total_aggregates())

    def product_totals(self) -> DataFrame:
        """Return the same totals as ``line_totals``, for product lines only."""
        return self.product_lines().groupBy("invoice_no").agg(*_total_aggregates())

    def invoice_values(self, invoices: DataFrame | None = None) -> DataFrame:
        """Add ``line_count`` and ``invoice_value`` to ``invoices`` (default: all). Both are 0 if there are no lines."""
        invoices = self.invoices if invoices is None else invoices
        return invoices.join(self.line_totals(), "invoice_no", "left").select(
            *invoices.columns,
            zero_if_null("line_count").alias("line_count"),
            zero_if_null("revenue").alias("invoice_value"),
        )

    def summed(self) -> "Model":
        """Return a model with line and product totals materialized in a single pass, for reuse across analyses."""
        is_product = F.col("is_product") == 1
        totals = self.flagged_lines.groupBy("invoice_no").agg(
            *_total_aggregates(),
            F.sum(F.when(is_product, F.col("line_revenue"))).alias("product_revenue"),
            F.count_if(is_product).alias("product_lines"),
        )
        return _PreaggregatedModel(**self.tables(), totals=materialize(totals))


@dataclass(frozen=True)
class _PreaggregatedModel(Model):
    totals: DataFrame

    def line_totals(self) -> DataFrame:
        return self.totals.select("invoice_no", "revenue", "line_count")

    def product_totals(self) -> DataFrame:
        totals = self.totals.select("invoice_no", "product_revenue", "product_lines")
        return totals.toDF(*self.line_totals().columns).filter(F.col("line_count") > 0)


def _total_aggregates() -> list[Column]:
    return [F.sum("line_revenue").alias("revenue"), F.count("*").alias("line_count")]


def exclude_guests(df: DataFrame) -> DataFrame:
    """Keep only rows that belong to an identified customer."""
    return df.filter(F.col("customer_id") != GUEST_ID)
