"""Historical updates from a new export: monthly revenue restatement and customer country history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics import revenue
from tillroll.functions.clock import format_month
from tillroll.functions.fields import flag_product
from tillroll.functions.numbers import zero_if_null
from tillroll.model import Model, exclude_guests
from tillroll.operators.combine import union_by_name
from tillroll.operators.normalize import first_row_aggregates
from tillroll.operators.ordering import with_preceding_aggregates
from tillroll.sources.scratch import materialize
from tillroll.sources.snapshots import Snapshot


def restate_monthly_revenue(
    lines: DataFrame, stored: Model, location: str
) -> DataFrame:
    """Add new and late-arriving invoices from the clean lines to the published ``monthly_revenue``.

    The first run at a location publishes a baseline from the stored model. Invoices added after that are
    tracked in ``restated_invoices`` to prevent double counting. Returns each month's revenue before and
    after, with a ``status`` of new, restated or unchanged.
    """
    snapshot = Snapshot.latest(stored.spark, location)
    if "monthly_revenue" not in snapshot:
        snapshot.replace(
            "monthly_revenue", revenue.monthly_revenue_running_total(stored)
        )
        snapshot.publish()

    product_revenue = F.when(
        flag_product(F.col("stock_code")) == 1, F.col("line_revenue")
    )
    new_invoices = (
        lines.groupBy("invoice_no")
        .agg(
            *first_row_aggregates("invoice_date"),
            F.sum(product_revenue).alias("revenue")
        )
        .filter(F.isnotnull("revenue"))
        .select("invoice_no", format_month("invoice_date").alias("month"), "revenue")
        .join(stored.invoices, "invoice_no", "left_anti")
    )
    if "restated_invoices" in snapshot:
        new_invoices = new_invoices.join(
            snapshot.read("restated_invoices"), "invoice_no", "left_anti"
        )
    added_revenue = (
        snapshot.append("restated_invoices", new_invoices)
        .groupBy("month")
        .agg(F.sum("revenue").alias("added"))
    )

    published = snapshot.read("monthly_revenue").select(
        "month", F.col("monthly_revenue").alias("before")
    )
    months = published.join(added_revenue, "month", "full").withColumn(
        "monthly_revenue", zero_if_null("before") + zero_if_null("added")
    )
    status = (
        F.when(F.isnull("before"), "new")
        .when(F.isnull("added"), "unchanged")
        .otherwise("restated")
    )
    restated = revenue.with_running_total(months).select(
        "month",
        F.col("before").alias("revenue_before"),
        zero_if_null("added").alias("revenue_added"),
        "monthly_revenue",
        "running_total_revenue",
        status.alias("status"),
    )
    written = snapshot.replace("monthly_revenue", restated)
    snapshot.publish()
    return written


def customer_country_history(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 country history for non-guest customers. The load itself keeps only the first-seen country.

    The stored country is the first version, with a null ``valid_from``. The first line of each exported invoice is
    then one observation, ordered by invoice date. Returning to an earlier country starts a new version.
    """
    observation_cols = ["customer_id", "invoice_date", "country"]
    header_candidates = lines.groupBy("invoice_no", *observation_cols).agg(
        *first_row_aggregates()
    )
    invoice_headers = (
        header_candidates.groupBy("invoice_no")
        .agg(*first_row_aggregates(*observation_cols))
        .drop("invoice_no")
    )
    observations = exclude_guests(union_by_name([invoice_headers, customers])).filter(
        F.col("country") != ""
    )

    order_by = ["invoice_date", "src_seq"]
    with_previous = with_preceding_aggregates(
        observations,
        ["customer_id"],
        order_by,
        maxima={"previous": F.struct(*order_by, "country")},
    )
    country_changes = with_previous.filter(
        ~F.col("country").eqNullSafe(F.col("previous.country"))
    ).drop("previous")
    versions = materialize(
        with_preceding_aggregates(
            country_changes, ["customer_id"], order_by, sums={"earlier": F.lit(1)}
        )
    )
    version_starts = versions.select(
        "customer_id",
        (F.col("earlier") + 1).alias("version_no"),
        "country",
        F.col("invoice_date").alias("valid_from"),
    )
    version_ends = versions.select(
        "customer_id",
        F.col("earlier").alias("version_no"),
        F.col("invoice_date").alias("valid_to"),
    )
    return version_starts.join(version_ends, ["customer_id", "version_no"], "left")
